"""Prepare a document corpus for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the documents its predecessor kept and writes what it keeps, so a failed run can go on
from the last written stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm import bpe, fuzzy_lines, near_documents, quality
from shipflow.llm.common import shared_root
from shipflow.llm.decontaminate import decontaminate


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the corpus labels, scores below its threshold."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(False))
    scored = quality.score_quality(docs.select(F.struct(*docs.columns).alias("_row"), "text"), model)
    return scored.where(F.col("score") >= quality.THRESHOLD).select("_row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all nearly equal lines; ``n_chars`` follows the shorter text."""
    found = fuzzy_lines.drop_similar_lines(docs).select(docs.columns)
    return found.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else found


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_documents.drop_near_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    ids = bpe.encode(docs.select("doc_id", "text"))
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("benchmarks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written to the shared folder and read again."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
