"""Keyed tables from landed sheet pulls: mirror sync, cumulative upsert, stale keys, checks.

Source order of a landed row is (pulled_at, src_file, row_no). "Last row wins" is computed as a
grouped ``max_by`` on that order with map-side partial aggregation, so a hot key (a counter polled
every few minutes) is reduced inside every map task before the shuffle instead of landing whole in one
reducer, as a ``row_number`` window would. Shipment exports hardly repeat a key and are shuffled first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import (INVENTORY_DATE_FORMATS, SHIPMENT_DATE_FORMATS, blank_to_null, is_blank,
                               parse_amount, parse_date, parse_digits, parse_number)
from ..functions.latest import at_latest, latest

ORDER_COLS = ["pulled_at", "src_file", "row_no"]
SHIPMENT_KEY = ["ship_date", "item", "category"]
SHIPMENT_VALUES = ["boxes", "units", "amount", "seq_no", "tiers"]
SHIPMENT_COLUMNS = SHIPMENT_KEY + SHIPMENT_VALUES
INVENTORY_KEY = ["snap_date", "snap_time", "location", "barcode"]
INVENTORY_COLUMNS = ["snap_date", "snap_time", "location", "category", "item", "barcode",
                     "stock", "avg_daily_out", "tiers"]

# Sheet headers of the shipment export and the column each one lands in.
SHIPMENT_HEADERS = {"일자": "ship_date", "품목": "item", "분류": "category", "수량(박스)": "boxes",
                    "수량(낱개)": "units", "판매금액": "amount", "순번": "seq_no", "단수": "tiers"}
# Sheet headers of the inventory export; 미입고 수량 (pending receipts) is dropped by the sync.
INVENTORY_HEADERS = {"일자": "snap_date", "시간": "snap_time", "로케이션": "location", "분류": "category",
                     "품명": "item", "바코드": "barcode", "전산 재고 수량": "stock",
                     "일 평균 출고 수량": "avg_daily_out", "미입고 수량": "pending_in", "단수": "tiers"}


# ---------------------------------------------------------------- pulls

def newest_pull(raw: DataFrame) -> DataFrame:
    """Rows of the pull with the largest pulled_at."""
    return at_latest(raw, "pulled_at")


def second_newest_pull(raw: DataFrame) -> DataFrame:
    """Rows of the pull just before the newest one."""
    return newest_pull(raw.where(F.col("pulled_at") < latest(raw, "pulled_at")))


def last_in_source_order(df: DataFrame, key: list[str], values: list[str],
                         order: list[str] = ORDER_COLS, keep_order: bool = False) -> DataFrame:
    """One row per key (null equal to null): the values of the row last in source order."""
    carried = values + (order if keep_order else [])
    packed = F.struct(*[F.col(c) for c in carried])
    best = df.groupBy(*key).agg(F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("_w"))
    return best.select(*key, *[F.col("_w")[c].alias(c) for c in carried])


# ---------------------------------------------------------------- shipments

def last_shipments(parsed: DataFrame, key: list[str] = SHIPMENT_KEY, **options) -> DataFrame:
    """``last_in_source_order`` of shipment rows, which move to the task of their shipment key first.

    An export hardly repeats a key. Reducing each file split before the shuffle would sort nearly all of its
    rows in memory and drop hardly any.
    """
    return last_in_source_order(parsed.repartition(*SHIPMENT_KEY), key, SHIPMENT_VALUES, **options)


def parse_shipment_cells(raw: DataFrame) -> DataFrame:
    """Typed shipment columns from the all-text sheet, keeping the source order columns."""
    return raw.select(
        *ORDER_COLS,
        parse_date("ship_date", SHIPMENT_DATE_FORMATS).alias("ship_date"),
        blank_to_null("item").alias("item"),
        blank_to_null("category").alias("category"),
        parse_number("boxes").alias("boxes"),
        parse_number("units").alias("units"),
        parse_amount("amount").alias("amount"),
        parse_digits("seq_no").alias("seq_no"),
        parse_digits("tiers").alias("tiers"),
    )


def shipment_sync(raw: DataFrame) -> DataFrame:
    """The shipments table: a keyed mirror of the newest pull, last row per key winning."""
    parsed = parse_shipment_cells(newest_pull(raw))
    return last_shipments(parsed).select(*SHIPMENT_COLUMNS)


def sync_pull(raw_pull: DataFrame) -> DataFrame:
    """shipment_sync of rows already restricted to one pull."""
    return last_shipments(parse_shipment_cells(raw_pull)).select(*SHIPMENT_COLUMNS)


def upsert_all_pulls(raw: DataFrame) -> DataFrame:
    """Every pull merged in order with no deletes.

    Applying pulls one by one with last-row-wins and no deletes ends in the same state as one
    last-row-wins pass over all pulls, so the merge is a single grouped aggregate.
    """
    parsed = parse_shipment_cells(raw)
    return last_shipments(parsed).select(*SHIPMENT_COLUMNS)


def upsert_into(stored: DataFrame, incoming_raw: DataFrame) -> DataFrame:
    """Merge landed rows into a stored table that carries its winning rows' source order."""
    parsed = parse_shipment_cells(incoming_raw)
    both = stored.select(*SHIPMENT_COLUMNS, *ORDER_COLS).unionByName(parsed)
    return last_shipments(both, keep_order=True)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> list[Column]:
    return [left[c].eqNullSafe(right[c]) for c in cols]


def stale_keys(raw: DataFrame) -> DataFrame:
    """Keys of the previous export missing from the newest one: what the newest sync deletes."""
    prev = parse_shipment_cells(second_newest_pull(raw)).select(*SHIPMENT_KEY).distinct()
    new = parse_shipment_cells(newest_pull(raw)).select(*SHIPMENT_KEY).distinct()
    return prev.join(new, _null_safe_on(prev, new, SHIPMENT_KEY), "left_anti")


def shipment_change_log(raw: DataFrame) -> DataFrame:
    """Every key that a pull added, removed or changed against the pull before it, with the values before and after.

    Each pull's table is reduced by key first. The history of a key then has a row for each pull that holds it, and a gap
    in it is a removal and a later addition, so one window over all pulls finds the changes between every two of them.
    """
    times = raw.select("pulled_at").distinct().withColumn("_pull", F.row_number().over(Window.orderBy("pulled_at")))
    pulls = times.select("pulled_at", "_pull", F.lead("pulled_at").over(Window.orderBy("_pull")).alias("_following"))
    tables = last_shipments(parse_shipment_cells(raw), [*SHIPMENT_KEY, "pulled_at"], order=["src_file", "row_no"])
    history = Window.partitionBy(*SHIPMENT_KEY).orderBy("pulled_at")  # the order that the tables already have
    held = tables.join(F.broadcast(pulls), "pulled_at").withColumn("_values", F.struct(*SHIPMENT_VALUES))
    held = held.withColumns({"_before": F.lag(F.struct("_pull", "_values")).over(history), "_next": F.lead("_pull").over(history)})
    nothing = F.lit(None).cast(held.schema["_values"].dataType)
    follows = F.coalesce(F.col("_before._pull") == F.col("_pull") - 1, F.lit(False))

    def change(when: Column, at: str, kind: str, before: Column, after: Column) -> Column:
        return F.when(when, F.struct(F.col(at).alias("pulled_at"), F.lit(kind).alias("change"), before.alias("before"), after.alias("after")))

    changes = F.array_compact(F.array(
        change(~follows & (F.col("_pull") > 1), "pulled_at", "added", nothing, F.col("_values")),
        change(follows & ~F.col("_before._values").eqNullSafe(F.col("_values")), "pulled_at", "changed", F.col("_before._values"), F.col("_values")),
        change(F.col("_following").isNotNull() & ~F.coalesce(F.col("_next") == F.col("_pull") + 1, F.lit(False)), "_following", "removed",
               F.col("_values"), nothing)))
    return held.select(*SHIPMENT_KEY, F.explode(changes).alias("_c")).select(
        "_c.pulled_at", *SHIPMENT_KEY, "_c.change", "_c.before", "_c.after")


def sheet_reconcile(raw: DataFrame) -> DataFrame:
    """Daily boxes of the newest export, row by row, against the table synced from the pull before it."""
    sheet_rows = parse_shipment_cells(newest_pull(raw).dropDuplicates(["src_file", "row_no"]))
    sheet = (sheet_rows.where(F.col("ship_date").isNotNull()).groupBy("ship_date")
             .agg(F.sum(F.coalesce("boxes", F.lit(0.0))).alias("sheet_boxes")))
    store = (sync_pull(second_newest_pull(raw)).where(F.col("ship_date").isNotNull()).groupBy("ship_date")
             .agg(F.sum(F.coalesce("boxes", F.lit(0.0))).alias("db_boxes")))
    joined = sheet.join(store, "ship_date", "full_outer").select(
        "ship_date",
        F.coalesce("sheet_boxes", F.lit(0.0)).alias("sheet_boxes"),
        F.coalesce("db_boxes", F.lit(0.0)).alias("db_boxes"))
    return joined.withColumn("diff", F.col("db_boxes") - F.col("sheet_boxes")).where(F.col("diff") != 0)


def _unreadable(text: str, parsed: Column) -> Column:
    return ~is_blank(text) & parsed.isNull()


def shipment_row_checks(raw: DataFrame) -> DataFrame:
    """Rows of the newest export whose date, quantities or item cannot be read, with the reasons."""
    rows = newest_pull(raw).dropDuplicates(["src_file", "row_no"])
    checks = [
        ("no_date", is_blank("ship_date")),
        ("bad_date", _unreadable("ship_date", parse_date("ship_date", SHIPMENT_DATE_FORMATS))),
        ("bad_boxes", _unreadable("boxes", parse_number("boxes"))),
        ("bad_units", _unreadable("units", parse_number("units"))),
        ("bad_amount", _unreadable("amount", parse_amount("amount"))),
        ("no_item", is_blank("item")),
    ]
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (rows.select("src_file", "row_no", F.col("ship_date").alias("ship_date_text"),
                        problems.alias("problems"))
                .where(F.size("problems") > 0))


# ---------------------------------------------------------------- inventory

def parse_inventory_cells(raw: DataFrame) -> DataFrame:
    """Typed inventory columns; text columns keep their exact text, blanks become null."""
    return raw.select(
        *ORDER_COLS,
        parse_date("snap_date", INVENTORY_DATE_FORMATS).alias("snap_date"),
        *[blank_to_null(c).alias(c) for c in ["snap_time", "location", "category", "item", "barcode"]],
        parse_number("stock").alias("stock"),
        parse_number("avg_daily_out").alias("avg_daily_out"),
        parse_digits("tiers").alias("tiers"),
    )


def inventory_sync(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """The inventory table: a keyed mirror of the newest inventory pull."""
    parsed = parse_inventory_cells(newest_pull(raw))
    values = [c for c in INVENTORY_COLUMNS if c not in INVENTORY_KEY]
    out = last_in_source_order(parsed, INVENTORY_KEY, values, keep_order=keep_order)
    return out.select(*INVENTORY_COLUMNS, *(ORDER_COLS if keep_order else []))


def rename_headers(sheet: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Trim header names and map sheet headers to column names; unknown headers keep their name."""
    renamed = [headers.get(c.strip(), c.strip()) for c in sheet.columns]
    return sheet.toDF(*renamed)

