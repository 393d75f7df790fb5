"""The corpus operators applied to the tables of a corpus folder, with production parameters.

``base_dir`` holds ``documents``, ``benchmark``, ``labels`` and ``pages`` as Parquet. Each job covers its
whole table and returns one row per document or page with compact digests of the operator's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, decontaminate, fuzzy_lines, host_lines, passages, quality, sharding, suffixes, token_links, toxicity, warc
from . import near_documents as near
from .labelled import held_out


#: Shards of equal weight that the documents are spread over.
SHARDS = 16


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which benchmark items each document quotes, and how many of its words they cover."""
    found = decontaminate.find_benchmark_passages(
        table(spark, base_dir, "documents").select("doc_id", "text"), table(spark, base_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("bigint")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all pages to web archives and reads every record back."""
    records = warc.read_records(warc.write_archive(table(spark, base_dir, "pages")))
    full = F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return records.select("page_id", "payload_bytes", full.alias("payload_digest"), "record_type", "refers_to")


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    encoded = bpe.encode(table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    return bpe.decode(encoded).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def host_line_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules on words and on lines that many documents of a source share."""
    return host_lines.apply_quality_rules(table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document by a model fitted without the held-out quarter of the labels."""
    docs, fold = table(spark, base_dir, "documents").select("doc_id", "text"), held_out(4, 2)
    model = quality.fit_quality(docs, table(spark, base_dir, "labels"), fold)
    return quality.score_quality(docs, model).select(
        "doc_id", fold.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by a grammar learned without the held-out fifth of the labels."""
    docs, fold = table(spark, base_dir, "documents").select("doc_id", "text"), held_out(5, 0)
    grammar = toxicity.fit_toxicity(docs, table(spark, base_dir, "labels"), fold)
    return toxicity.score_toxicity(docs, grammar).select(
        "doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that earlier documents hold."""
    found = passages.remove_repeated_passages(table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without lines that nearly equal an earlier line of the corpus."""
    found = fuzzy_lines.drop_similar_lines(table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", "text")


def near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class and number of near documents of every document."""
    return near.near_documents(table(spark, base_dir, "documents")).select("doc_id", "class_id", "n_links")


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without byte strings of 400 or more that occur anywhere else."""
    found = suffixes.remove_repeated_bytes(table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common its token pairs are in the corpus."""
    return token_links.align_tokens(table(spark, base_dir, "documents"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document by its doc_id, and its shard once another one is added."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("bigint")).alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.shard_records(docs, ["doc_id"], dict.fromkeys(range(SHARDS), 1), added={SHARDS: 1})
