"""Remove passages that earlier documents already hold, by seed and extend.

Each document gives winnowed anchors: 8 words that equal 20-word passages choose alike. Only anchors that occur
again are looked at, together with the words around them. Each occurrence is extended to the left and right, word by
word, against the earliest one. What differs from that one may still repeat a third document, so the remaining
20-word passages meet once more on a digest of their words. Matched passages that touch or overlap join into maximal
repeats, and all but the first occurrence goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .anchors import anchor_runs, run_hashes, word_hashes, word_spans
from .common import identified, may_match, stored

WINDOW, SEED = 20, 8
#: An anchor with more occurrences than this, and over a thousandth of all, is spread over tasks.
CROWD = 10_000
#: Parts that the occurrences of such an anchor are spread over.
PARTS = 256


def anchors_of(text: str, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Of each anchor of a text in UTF-8: its hash, first word, and first and last window; then where words start and end."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_spans(data)
    seeds = run_hashes(word_hashes(data, starts, ends), seed)
    at, first, last = anchor_runs(seeds, len(starts) - window + 1, window - seed + 1)
    return seeds[at].view(np.int64), at, first, last, starts, ends


def gathered(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``rows``, since each batch costs time of its own."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def repeated_anchors(texts: DataFrame, window: int, seed: int) -> DataFrame:
    """``seed``, the hash of each anchor that occurs more than once, and its number of occurrences ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                hashes = anchors_of(text.as_py().encode("utf-8", "surrogatepass"), window, seed)[0]
                if len(hashes):
                    yield pa.RecordBatch.from_arrays([pa.array(hashes)], ["seed"])

    return texts.select("text").mapInArrow(lambda batches: gathered(count(batches)), "seed bigint").groupBy("seed").agg(F.count("*").alias("n")).where("n > 1")


def occurrences(texts: DataFrame, window: int, seed: int) -> DataFrame:
    """Each anchor with the words of all windows that chose it.

    ``place`` holds the first window and the tag, ``lead`` the number of words before the anchor.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, doc, tag in zip(*(batch.column(c) for c in ("text", "id", "tag"))):
                data = text.as_py().encode("utf-8", "surrogatepass")
                hashes, at, first, last, starts, ends = anchors_of(data, window, seed)
                for i in range(0, len(hashes), 20_000):
                    own = slice(i, i + 20_000)
                    words = [data[a:b] for a, b in zip(starts[first[own]].tolist(), ends[last[own] + window - 1].tolist())]
                    place = (first[own] << 32) | (tag.as_py() & 0xFFFFFFFF)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[own]), pa.array(np.full(len(words), doc.as_py())), pa.array(place),
                         pa.array((at - first)[own].astype(np.int32)), pa.array(words, pa.binary())],
                        ["seed", "id", "place", "lead", "words"])

    return texts.mapInArrow(lambda batches: gathered(cut(batches)), "seed bigint, id bigint, place bigint, lead int, words binary")


def matched_windows(words: list[bytes], lead: int, other: list[bytes], other_lead: int, window: int, seed: int) -> tuple[int, int]:
    """First and end of the windows in ``words`` that the match around the anchor covers, extended both ways."""
    if words[lead:lead + seed] != other[other_lead:other_lead + seed]:
        return 0, 0
    left, right = 0, seed
    while left < min(lead, other_lead) and words[lead - left - 1] == other[other_lead - left - 1]:
        left += 1
    while right < min(len(words) - lead, len(other) - other_lead) and words[lead + right] == other[other_lead + right]:
        right += 1
    return lead - left, max(lead - left, lead + right - window + 1)


def extended(found: DataFrame, window: int, seed: int) -> DataFrame:
    """Matches with the earliest occurrence of each anchor, and the windows that differ from it.

    A match has its ``span`` (first word * 2^32 + end word). Other windows have the first word in ``span``
    and a digest of their words in ``key``. Rows come sorted, so a task holds one earlier occurrence only.
    """
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = earliest = None
        for batch in batches:
            rows = []
            for anchor, part, doc, place, lead, text in zip(*(batch.column(c).to_pylist() for c in ("seed", "part", "id", "place", "lead", "words"))):
                start, tag = place >> 32, place & 0xFFFFFFFF
                if (anchor, part) != group:
                    group, earliest, same, other = (anchor, part), (doc, place), (lead, text), None
                    matched, rest = (0, 0), part >= 0  # the parts of one anchor have yet to meet
                elif (doc, place) == earliest:
                    continue  # a repeated row
                else:
                    rest = True
                    if (lead, text) == same:
                        matched = None
                    else:
                        other = other or same[1].split()
                        matched = matched_windows(text.split(), lead, other, same[0], window, seed)
                if matched is None:
                    rows.append((doc, tag, start << 32 | start + len(text.split()), None))
                    continue
                if matched[1] > matched[0]:
                    rows.append((doc, tag, start + matched[0] << 32 | start + matched[1] + window - 1, None))
                if rest:
                    words = text.split()
                    for i in range(len(words) - window + 1):
                        if not matched[0] <= i < matched[1]:
                            rows.append((doc, tag, start + i, blake2b(b" ".join(words[i:i + window]), digest_size=12).digest()))
            if rows:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["id", "tag", "span", "key"])

    return (found.repartition("seed", "part").sortWithinPartitions("seed", "part", "id", "place")
                 .mapInArrow(extend, "id bigint, tag bigint, span bigint, key binary"))


def spread(anchors: DataFrame, crowd: int) -> Column:
    """The part of a crowded anchor that an occurrence belongs to; -1 for all other anchors.

    At most a thousand anchors can each hold over a thousandth of all occurrences, so their list stays short.
    """
    total = anchors.agg(F.sum("n")).first()[0] or 0
    crowded = [r["seed"] for r in anchors.where((F.col("n") > crowd) & (F.col("n") * 1000 > total)).select("seed").collect()]
    return F.when(F.col("seed").isin(crowded), F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")).otherwise(-1)


def repeated_spans(docs: DataFrame, window: int = WINDOW, seed: int = SEED, crowd: int = CROWD) -> DataFrame:
    """id, tag and ``spans`` array<bigint> (first word * 2^32 + end word) of passages that also start earlier."""
    texts = identified(docs).select("text", "id", "tag")
    anchors = stored(repeated_anchors(texts, window, seed), "passage-anchors")
    found = may_match(occurrences(texts, window, seed), "seed", anchors.select("seed")).withColumn("part", spread(anchors, crowd))
    matches = stored(extended(found, window, seed), "passage-matches")
    rest = matches.where("key IS NOT NULL")
    own = F.struct("id", "span", "tag")
    first = rest.groupBy("key").agg(F.min(own).alias("first"), F.max(own).alias("last")).where("first != last").drop("last")
    first = stored(first, "passage-firsts")
    later = may_match(rest, "key", first.select("key")).join(first, "key").where(own != F.col("first"))
    spans = matches.where("key IS NULL").select("id", "tag", "span").union(
        later.select("id", "tag", F.shiftleft("span", 32) + F.col("span") + window))
    signed = F.when(F.col("tag") >= 2 ** 31, F.col("tag") - 2 ** 32).otherwise(F.col("tag")).cast("int")
    return spans.groupBy("id", signed.alias("tag")).agg(F.sort_array(F.collect_list("span")).alias("spans"))


def removed_mask(spans, size: int) -> np.ndarray:
    """Which of ``size`` positions the spans cover."""
    spans = np.asarray([] if spans is None else spans, dtype=np.int64)
    edges = np.bincount(spans >> 32, minlength=size + 1) - np.bincount(spans & 0xFFFFFFFF, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Each document row without the words inside windows of ``window`` words that also start earlier.

    Earlier means in a document with a smaller doc_id (null is smallest) or further ahead in the same
    one; rows that repeat doc_id and text are one occurrence, and all keep it. Words are runs of
    characters other than ASCII white space; null text has none. Returns doc_id, n_words, n_removed
    and text (the kept words joined by one space).
    """
    @F.pandas_udf("n_words bigint, n_removed bigint, text string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, of in zip(texts, spans):
            words = text.encode("utf-8", "surrogatepass").split()
            gone = removed_mask(of, len(words))
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if gone.any() else b" ".join(words)
            rows.append((len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    return (identified(docs).join(repeated_spans(docs, window, seed), ["id", "tag"], "left")
                            .select("doc_id", cut("text", "spans").alias("x")).select("doc_id", "x.*"))
