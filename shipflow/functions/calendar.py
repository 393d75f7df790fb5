"""Calendar fields, forecast dummies and the event calendar, as native date expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .cells import col_

# Lockdown window flagged as an event (inclusive bounds).
LOCKDOWN_START = "2020-02-20"
LOCKDOWN_END = "2020-05-31"
# Months of the moving season and of new school terms.
MOVE_SEASON_MONTHS = [3, 4, 5, 8, 9, 10]
NEW_TERM_MONTHS = [3, 9]


def ten_day_period(d) -> Column:
    """start for days 1 to 10, mid for 11 to 20, end otherwise."""
    day = F.dayofmonth(col_(d))
    return F.when(day <= 10, "start").when(day <= 20, "mid").when(day.isNotNull(), "end")


def iso_weekday(d) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(col_(d)) + 1).cast("int")


def with_time_dims(df: DataFrame, date_col: str = "ship_date") -> DataFrame:
    """Year, month, ISO week, ten-day period and Monday-1 weekday of a date column."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "week": F.weekofyear(d).cast("int"),
        "period": ten_day_period(d),
        "weekday": iso_weekday(d),
    })


def season(month) -> Column:
    m = col_(month)
    return (F.when(m.between(3, 5), "spring").when(m.between(6, 8), "summer")
             .when(m.between(9, 11), "autumn").otherwise("winter"))


def calendar_dummies(d) -> dict[str, Column]:
    """One-hot weekday (Monday 0), ten-day period and season flags as 0/1 ints."""
    d = col_(d)
    wd = F.weekday(d)
    day = F.dayofmonth(d)
    m = F.month(d)
    out = {f"dow_{i}": (wd == i).cast("int") for i in range(7)}
    out["period_1"] = (day <= 10).cast("int")
    out["period_2"] = ((day > 10) & (day <= 20)).cast("int")
    out["period_3"] = (day > 20).cast("int")
    s = season(m)
    for name in ("spring", "summer", "autumn", "winter"):
        out[f"season_{name}"] = (s == name).cast("int")
    return out


def event_flags(d) -> dict[str, Column]:
    """move_season, new_term, covid_lockdown and no_event (none of the three) as 0/1 ints."""
    d = col_(d)
    m = F.month(d)
    move = m.isin(MOVE_SEASON_MONTHS).cast("int")
    term = m.isin(NEW_TERM_MONTHS).cast("int")
    lock = d.between(F.lit(LOCKDOWN_START).cast("date"), F.lit(LOCKDOWN_END).cast("date")).cast("int")
    return {"move_season": move, "new_term": term, "covid_lockdown": lock,
            "no_event": ((move + term + lock) == 0).cast("int")}


def event_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from start to end with the four event flags (a bounded date spine)."""
    days = spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end}')) AS ds")
    return days.withColumns(event_flags("ds"))


# Fixed-date public holidays of Korea (month, day, name); lunar and substitute holidays come from a
# caller's holiday table.
FIXED_HOLIDAYS = [(1, 1, "신정"), (3, 1, "삼일절"), (5, 5, "어린이날"), (6, 6, "현충일"), (8, 15, "광복절"),
                  (10, 3, "개천절"), (10, 9, "한글날"), (12, 25, "성탄절")]


def fixed_date_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """(holiday_date, holiday) for the fixed-date holidays of every year in the range."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("y"))
    days = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(d).alias("d"), F.lit(n).alias("holiday"))
                     for m, d, n in FIXED_HOLIDAYS])
    return years.select("y", F.inline(days)).select(
        F.make_date("y", "m", "d").alias("holiday_date"), "holiday")
