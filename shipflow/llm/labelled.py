"""Bounded samples of labelled documents for models that are fitted on one machine."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold kept away from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, fold: Column, per_class: int) -> pd.DataFrame:
    """Texts with label 0 or 1 outside ``fold``, at most ``per_class`` of each, chosen by a hash of the id.

    The ids are chosen from the narrow label table first, so only the chosen texts move. Documents
    with contradicting labels are left out; of rows that repeat a doc_id one is taken.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~fold)
                   .groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("_most")).where("y = _most"))
    order = F.xxhash64("doc_id", F.lit(17))
    chosen = known.where("y = 0").orderBy(order).limit(per_class).union(known.where("y = 1").orderBy(order).limit(per_class))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen.select("doc_id", "y")), "doc_id").toPandas()
    return sample.sort_values(["doc_id", "text"]).drop_duplicates("doc_id").reset_index(drop=True)
