"""Sales analytics jobs over the shipments table synced from the newest export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports, sales
from .shipments import shipments_table


def trend_view(spark: SparkSession, base_dir: str, items=None, categories=None, from_date=None,
               to_date=None) -> DataFrame:
    return sales.trend_view(shipments_table(spark, base_dir), items, categories, from_date, to_date)


def daily_category_trend(spark: SparkSession, base_dir: str, items=None, categories=None, from_date=None,
                         to_date=None) -> DataFrame:
    return sales.daily_category_trend(shipments_table(spark, base_dir), items, categories, from_date, to_date)


def overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.overview(shipments_table(spark, base_dir))


def item_calendar_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.item_calendar_totals(shipments_table(spark, base_dir))


def monthly_totals(spark: SparkSession, base_dir: str, measure: str = "boxes") -> DataFrame:
    return sales.period_totals(shipments_table(spark, base_dir), "month", measure)


def weekly_totals(spark: SparkSession, base_dir: str, measure: str = "boxes") -> DataFrame:
    return sales.period_totals(shipments_table(spark, base_dir), "week", measure)


def period_kpis(spark: SparkSession, base_dir: str, items=None, categories=None, from_date=None,
                to_date=None) -> DataFrame:
    return sales.period_kpis(shipments_table(spark, base_dir), items, categories, from_date, to_date)


def due_period_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.due_period_kpis(shipments_table(spark, base_dir))


def sales_summary(spark: SparkSession, base_dir: str, items=None, categories=None) -> DataFrame:
    return sales.sales_summary(shipments_table(spark, base_dir), items, categories)


def item_list(spark: SparkSession, base_dir: str, categories=None) -> DataFrame:
    return sales.distinct_members(shipments_table(spark, base_dir), "item", "category", categories)


def category_list(spark: SparkSession, base_dir: str, items=None) -> DataFrame:
    return sales.distinct_members(shipments_table(spark, base_dir), "category", "item", items)


def category_day_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.category_day_pivot(shipments_table(spark, base_dir))


def trend_line(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = sales.daily_category_trend(shipments_table(spark, base_dir))
    return sales.trend_line(daily.select("category", "ship_date", "boxes"))


def preset_range_totals(spark: SparkSession, base_dir: str, end=None) -> DataFrame:
    return sales.preset_range_totals(shipments_table(spark, base_dir), end)


def yoy_growth(spark: SparkSession, base_dir: str, from_date=None, to_date=None, items=None,
               categories=None) -> DataFrame:
    return sales.yoy_growth(shipments_table(spark, base_dir), from_date, to_date, items, categories)


def top_growth(spark: SparkSession, base_dir: str, from_date=None, to_date=None, items=None,
               categories=None) -> DataFrame:
    return sales.top_growth(shipments_table(spark, base_dir), from_date, to_date, items, categories)


def growth_summary(spark: SparkSession, base_dir: str, from_date=None, to_date=None) -> DataFrame:
    return reports.growth_summary(top_growth(spark, base_dir, from_date, to_date))


def top_item(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.top_item_per_day(shipments_table(spark, base_dir))


def top_items(spark: SparkSession, base_dir: str, items=None, categories=None) -> DataFrame:
    return sales.top_items(shipments_table(spark, base_dir), 10, items, categories)


def edge_days(spark: SparkSession, base_dir: str, items=None, categories=None, from_date=None,
              to_date=None) -> DataFrame:
    return sales.edge_days(shipments_table(spark, base_dir), items, categories, from_date, to_date)
