"""Physical plans: filters reach the scan, only named steps run Python, rankings are not single-task."""

import pytest

from shipflow.operators import intraday, sync
from shipflow.plans import sales, shipments
from shipflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [sync.newest_pull, sync.second_newest_pull])
def test_newest_pull_is_a_filter_of_the_scan(spark, small_dir, rows):
    """The newest time is looked up first; its equality is then a filter of the Parquet reader, not a join."""
    found = rows(read_table(spark, small_dir, "ship_rows"))
    plan = _plan(found)
    assert "HashJoin" not in plan and "EqualTo(pulled_at,ScalarSubquery#" in plan
    times = sorted(r[0] for r in read_table(spark, small_dir, "ship_rows").select("pulled_at").distinct().collect())
    assert [r[0] for r in found.select("pulled_at").distinct().collect()] == [times[-1 if rows is sync.newest_pull else -2]]


def test_oldest_needed_day_is_a_filter_of_the_stored_hourly_table(spark, small_dir, run_dir):
    hourly = intraday.hourly_table(read_table(spark, small_dir, "hour_sheet"))
    hourly.write.parquet(f"{run_dir}/hourly")
    plan = _plan(intraday.intraday_projection(spark.read.parquet(f"{run_dir}/hourly")))
    assert "GreaterThanOrEqual(day,ScalarSubquery#" in plan


def test_filters_and_column_pruning_reach_the_scan(spark, small_dir):
    rows = read_table(spark, small_dir, "ship_rows").where("pulled_at > '2025-06-29'").select("pulled_at", "boxes")
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(pulled_at), GreaterThan(pulled_at" in text
    assert "ReadSchema: struct<pulled_at:timestamp_ntz,boxes:string>" in text


@pytest.mark.parametrize("job", [sales.overview, sales.trend_view, sales.period_kpis, sales.sales_summary,
                                 sales.due_period_kpis, sales.top_growth])
def test_no_python_in_sales_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_distributed_numbering_matches_a_global_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from shipflow.functions.ranking import number_rows

    df = spark.range(0, 5000, numPartitions=8).select(
        (F.col("id") % 37).alias("g"), ((F.col("id") * 7919) % 1000).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = number_rows(df, order, name="pos", group_by=["g"])
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.select("id", "pos").exceptAll(want.select("id", "pos")).count() == 0
    flat = number_rows(df, order, name="pos")
    assert sorted(r.pos for r in flat.collect()) == list(range(1, 5001))


def test_trend_view_date_bounds_reach_the_stored_table_scan(spark, small_dir):
    plan = _plan(sales.trend_view(spark, small_dir, from_date="2025-01-01", to_date="2025-03-31"))
    assert "GreaterThanOrEqual(ship_date,2024-01-01)" in plan and "LessThanOrEqual(ship_date," in plan


def test_last_row_wins_combines_map_side(spark, small_dir):
    plan = _plan(shipments.shipment_sync(spark, small_dir))
    assert "partial_max_by" in plan


def test_hot_key_is_reduced_before_the_shuffle(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    # a third of the rows share one key; the winner must be its last row in source order
    n = 3000
    raw = spark.range(n, numPartitions=8).select(
        F.lit("f.csv").alias("src_file"), F.lit(dt.datetime(2025, 6, 30)).cast("timestamp_ntz").alias("pulled_at"),
        (F.col("id") + 2).alias("row_no"),
        F.when(F.col("id") % 3 == 0, F.lit("2025-05-01"))
         .otherwise(F.date_format(F.date_add(F.lit("2024-01-01"), (F.col("id") % 400).cast("int")), "yyyy-MM-dd"))
         .alias("ship_date"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("i"), F.col("id").cast("string"))).alias("item"),
        F.lit("c").alias("category"), F.col("id").cast("string").alias("boxes"),
        *[F.lit(None).cast("string").alias(c) for c in ("units", "amount", "seq_no", "tiers")])
    out = sync.shipment_sync(raw)
    hot = out.where("item = 'hot'").collect()
    assert len(hot) == 1 and hot[0].boxes == float(max(i for i in range(n) if i % 3 == 0))
    assert out.count() == 1 + sum(1 for i in range(n) if i % 3)


def test_shipment_rows_are_shuffled_once_and_not_sorted_before(spark, small_dir):
    rows = read_table(spark, small_dir, "ship_rows")
    for job in (sync.upsert_all_pulls, sync.shipment_change_log):
        tables, _, splits = _plan(job(rows)).partition("Exchange hashpartitioning(ship_date")
        assert "SortAggregate" in tables and "SortAggregate" not in splits and "hashpartitioning(ship_date" not in splits
