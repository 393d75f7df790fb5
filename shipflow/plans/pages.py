"""Stored product page jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import pages
from ..sources.tables import read_table


def product_page_extract(spark: SparkSession, base_dir: str, selectors=None) -> DataFrame:
    return pages.product_page_extract(read_table(spark, base_dir, "product_pages"), selectors)


def extract_reviews(spark: SparkSession, base_dir: str, selectors=None) -> DataFrame:
    return pages.extract_reviews(read_table(spark, base_dir, "product_pages"), selectors)


def product_report(spark: SparkSession, base_dir: str, selectors=None, review_selectors=None) -> DataFrame:
    return pages.product_report(read_table(spark, base_dir, "product_pages"), selectors, review_selectors)
