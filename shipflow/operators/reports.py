"""Report and insight jobs: one row per report, day or period, so a fleet of reports is one job."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import AMOUNT_TYPE, shortest_text, sum0
from .sales import daily_totals, filter_shipments, kpi_columns, sales_summary

# Sentence templates of the growth summary (Korean), filled with the category and item lists.
GROWTH_SENTENCE = "이번 기간 수량이 가장 크게 증가한 상위 5개 분류는 {C}입니다. 세부 품목별 상위 5개는 {T}입니다."
NO_GROWTH_SENTENCE = "이번 기간 급격한 증가를 보인 분류가 없습니다."
# Context template of a daily insight: day, per-item boxes, per-item amounts.
CONTEXT_TEMPLATE = ("조회 기간 ", "의 품목별 출고량 합계: ", ". 판매금액 합계: ", ".")


def _ordered_join(pairs_col: str, sep: str) -> F.Column:
    """Join the text of (sort key, text) structs in key order."""
    return F.array_join(F.transform(F.array_sort(F.col(pairs_col)), lambda x: x["t"]), sep)


def insight_context(shipments: DataFrame) -> DataFrame:
    """Per day: per-item boxes and amounts rendered as the context text insights summarise."""
    rows = shipments.where(F.col("ship_date").isNotNull() & F.col("item").isNotNull())
    per = rows.groupBy("ship_date", "item").agg(sum0("boxes").alias("boxes"), sum0("amount", AMOUNT_TYPE).alias("amount"))
    per = per.select("ship_date",
                     F.struct(F.col("item").alias("k"), F.concat("item", F.lit(": "), shortest_text("boxes")).alias("t")).alias("bx"),
                     F.struct(F.col("item").alias("k"), F.concat("item", F.lit(": "), F.col("amount").cast("string")).alias("t")).alias("am"))
    day = per.groupBy("ship_date").agg(F.collect_list("bx").alias("_b"), F.collect_list("am").alias("_a"))
    a, b, c, d = CONTEXT_TEMPLATE
    text = F.concat(F.lit(a), F.date_format("ship_date", "yyyy-MM-dd"), F.lit(b), _ordered_join("_b", ", "),
                    F.lit(c), _ordered_join("_a", ", "), F.lit(d))
    return day.select("ship_date", text.alias("context"))


Summariser = Callable[[pd.DataFrame], pd.DataFrame]


def insight_backfill(shipments: DataFrame, notes: DataFrame, summariser: Summariser | None = None) -> DataFrame:
    """Insights for shipment days with none stored yet.

    The default summary is the day's context text. A caller's ``summariser`` receives pandas
    batches of (note_date, context) and returns (note_date, summary); it runs in ``mapInPandas``.
    """
    stored = notes.select(F.col("note_date").alias("ship_date")).distinct()
    days = shipments.where(F.col("ship_date").isNotNull() & F.col("item").isNotNull())
    missing = insight_context(days).join(stored, "ship_date", "left_anti")
    missing = missing.select(F.col("ship_date").alias("note_date"), "context")
    if summariser is None:
        return missing.select("note_date", F.col("context").alias("summary"))

    def run(batches):
        for pdf in batches:
            yield summariser(pdf)[["note_date", "summary"]]
    return missing.mapInPandas(run, "note_date date, summary string")


def store_insights(notes: DataFrame, new: DataFrame, created_at=None) -> DataFrame:
    """Stored insights plus new rows, keyed by date: a date already stored is never added again."""
    ts = F.current_timestamp().cast("timestamp_ntz") if created_at is None else F.lit(created_at).cast("timestamp_ntz")
    fresh = new.join(notes.select("note_date").distinct(), "note_date", "left_anti")
    return notes.unionByName(fresh.select("note_date", "summary", ts.alias("created_at")))


def insight_table(shipments: DataFrame, notes: DataFrame, added: DataFrame | None = None, summariser: Summariser | None = None) -> DataFrame:
    """One summary per date: the latest note, or else an insight for a shipment day without one (``is_new``).

    ``added`` (note_date, summary) holds insights of earlier runs; their days are not summarised again.
    """
    noted = notes.where("note_date IS NOT NULL").groupBy("note_date").agg(F.max_by(F.struct("summary"), "created_at").alias("_s"))
    table = noted.select("note_date", "_s.summary", F.lit(False).alias("is_new"))
    if added is not None:
        table = table.union(added.join(noted, "note_date", "left_anti").select("note_date", "summary", F.lit(True)))
    return table.union(insight_backfill(shipments, table, summariser).select("note_date", "summary", F.lit(True)))


def _sales_array(summary: DataFrame, level: str, limit: int | None = None) -> DataFrame:
    rows = summary.where(F.col("level") == level)
    if limit is not None:
        rows = rows.where(F.col("rank") <= limit)
    entry = F.struct(F.col("rank").alias("r"),
                     F.struct(F.col("name").alias("name"), F.col("boxes").alias("boxes"),
                              F.col("amount").alias("amount")).alias("v"))
    return rows.agg(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["v"]).alias("arr"))


def detailed_report(shipments: DataFrame, items=None, categories=None, from_date=None, to_date=None) -> DataFrame:
    """One nested record: headline figures, the daily series, sales by item and category, top 10 items."""
    kept = filter_shipments(shipments, items, categories, from_date, to_date).where(F.col("ship_date").isNotNull())
    daily = daily_totals(kept)
    head = daily.agg(F.min("ship_date").alias("from_date"), F.max("ship_date").alias("to_date"),
                     F.struct(*kpi_columns()).alias("kpis"),
                     F.transform(F.array_sort(F.collect_list(F.struct("ship_date", "boxes", "amount"))),
                                 lambda x: x).alias("daily"))
    summary = sales_summary(kept)
    by_item = _sales_array(summary, "item").withColumnRenamed("arr", "by_item")
    by_cat = _sales_array(summary, "category").withColumnRenamed("arr", "by_category")
    top = _sales_array(summary, "item", 10).withColumnRenamed("arr", "top_items")
    return head.crossJoin(by_item).crossJoin(by_cat).crossJoin(top)


def growth_summary(top_growth: DataFrame) -> DataFrame:
    """One Korean sentence naming the top growing categories and their top items."""
    cats = (top_growth.select("cat_rank", "category", "cat_pct").distinct()
                      .agg(F.array_sort(F.collect_list(F.struct(
                          "cat_rank", F.concat("category", F.lit("("), F.format_string("%+.1f", "cat_pct"),
                                               F.lit("%↑)")).alias("t")))).alias("_c"),
                           F.count(F.lit(1)).alias("_n")))
    items = (top_growth.where(F.col("item").isNotNull())
                       .groupBy("cat_rank", "category")
                       .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("item_rank", "item"))),
                                                     lambda x: x["item"]), ", ").alias("_items"))
                       .agg(F.array_sort(F.collect_list(F.struct(
                           "cat_rank", F.concat("category", F.lit(": "), "_items").alias("t")))).alias("_t")))
    c_text = F.array_join(F.transform("_c", lambda x: x["t"]), ", ")
    t_text = F.coalesce(F.array_join(F.transform("_t", lambda x: x["t"]), "; "), F.lit(""))
    before_c, rest = GROWTH_SENTENCE.split("{C}")
    between, after_t = rest.split("{T}")
    sentence = F.concat(F.lit(before_c), c_text, F.lit(between), t_text, F.lit(after_t))
    return cats.crossJoin(items).select(
        F.when(F.col("_n") > 0, sentence).otherwise(F.lit(NO_GROWTH_SENTENCE)).alias("summary"))


def markdown_report(shipments: DataFrame, items=None, categories=None, from_date=None, to_date=None,
                    narrative: tuple[str, str] = ("", "")) -> DataFrame:
    """A Markdown report: period, filters, headline figures, two narrative slots and a daily table."""
    kept = filter_shipments(shipments, items, categories, from_date, to_date).where(F.col("ship_date").isNotNull())
    daily = daily_totals(kept)

    def fmt(c, d=0):
        return F.format_number(F.col(c).cast("double"), d)
    line = F.format_string("| %s | %s | %s |", F.date_format("ship_date", "yyyy-MM-dd"), fmt("boxes"), fmt("amount"))
    agg = daily.agg(*kpi_columns(), F.min("ship_date").alias("_from"), F.max("ship_date").alias("_to"),
                    F.array_sort(F.collect_list(F.struct("ship_date", line.alias("l")))).alias("_lines"))
    filters = f"items: {', '.join(items) if isinstance(items, list) else (items or 'all')}; " \
              f"categories: {', '.join(categories) if isinstance(categories, list) else (categories or 'all')}"
    md = F.concat_ws("\n",
        F.lit("# 출고 보고서"),
        F.concat(F.lit("기간: "), F.date_format("_from", "yyyy-MM-dd"), F.lit(" ~ "), F.date_format("_to", "yyyy-MM-dd")),
        F.lit("필터: " + filters),
        F.lit(""),
        F.lit("## 주요 지표"),
        F.concat(F.lit("- 총 출고량(박스): "), fmt("boxes")),
        F.concat(F.lit("- 총 판매금액: "), fmt("amount")),
        F.concat(F.lit("- 출고일수: "), F.col("days").cast("string")),
        F.concat(F.lit("- 일평균 출고량: "), fmt("mean_boxes", 2)),
        F.concat(F.lit("- 일평균 판매금액: "), fmt("mean_amount", 2)),
        F.concat(F.lit("- 최대 출고일: "), F.date_format("peak_boxes_day", "yyyy-MM-dd")),
        F.lit(""), F.lit("## 분석"), F.lit(narrative[0]), F.lit(""), F.lit("## 제안"), F.lit(narrative[1]),
        F.lit(""), F.lit("## 일별 상세"), F.lit("| 일자 | 출고량(박스) | 판매금액 |"), F.lit("|---|---:|---:|"),
        F.array_join(F.transform("_lines", lambda x: x["l"]), "\n"))
    return agg.select(F.col("_from").alias("from_date"), F.col("_to").alias("to_date"), md.alias("markdown"))


def report_cache_key(name: str, params: dict) -> str:
    """Stable key of a report request."""
    import hashlib
    import json
    text = json.dumps({"report": name, **{k: params[k] for k in sorted(params)}}, ensure_ascii=False, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:32]


def cached_report(spark, build: Callable[[], DataFrame], cache_dir: str, name: str, params: dict,
                  max_age_hours: float = 24.0) -> DataFrame:
    """Reuse the stored JSON document of the same request while it is younger than max_age_hours.

    Each stored document lives in its own folder named by its creation time, so a refresh writes a
    new folder and nothing that readers may hold open is replaced.
    """
    import time

    root = f"{cache_dir.rstrip('/')}/{name}/{report_cache_key(name, params)}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(conf)
    now_ms = int(time.time() * 1000)
    if fs.exists(hroot):
        stamps = sorted(int(st.getPath().getName()) for st in fs.listStatus(hroot)
                        if st.getPath().getName().isdigit()
                        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
        if stamps and now_ms - stamps[-1] < max_age_hours * 3600 * 1000:
            return spark.read.schema(build().schema).json(f"{root}/{stamps[-1]}")
    report = build()
    path = f"{root}/{now_ms}"
    report.write.option("ignoreNullFields", "false").json(path)
    return spark.read.schema(report.schema).json(path)
