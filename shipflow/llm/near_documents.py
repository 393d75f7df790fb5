"""Join documents whose sets of five-word shingles overlap, with Bayesian pruning of candidates.

MinHash bands propose candidates. Their MinHash values are compared a few at a time, and a pair is dropped
as soon as it is improbable, given the matches so far, that its similarity reaches the threshold. The
surviving pairs form groups, in which blocks of documents are compared exactly. Blocks count links without
writing pairs down, so a group of thousands of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .anchors import PRIME, mix, run_hashes, word_hashes, word_spans
from .common import connected, send_package, stored

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 6
STEP = 20
#: A pair is dropped when the probability of reaching the threshold is below this.
TOLERANCE = 1e-4
BLOCK = 200
SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(PRIME)) | np.uint64(1)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the different runs of ``words`` lower-case words; a shorter text is one run."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    found = word_hashes(data, *word_spans(data))
    return np.unique(run_hashes(found, min(words, len(found)))) if len(found) else np.empty(0, dtype=np.uint64)


def signature(own: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    out = np.full(len(SEEDS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(own), 4096):
        np.minimum(out, ((own[at:at + 4096, None] * SEEDS) >> np.uint64(32)).min(axis=0).astype(np.uint32), out=out)
    return out


@lru_cache
def least_matches(compared: int, similarity: float, tolerance: float) -> int:
    """Matches among ``compared`` values from which on a pair stays.

    With a uniform prior, the posterior probability of reaching the threshold after m of n matches is
    that of at most m successes in n + 1 trials with the threshold's probability.
    """
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * similarity ** m * (1 - similarity) ** (compared + 1 - m)
        if below >= tolerance:
            return m
    return compared


def probable(signatures: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float, tolerance: float) -> np.ndarray:
    """Which pairs of rows survive the incremental comparison."""
    left, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for at in range(0, signatures.shape[1], STEP):
        part = slice(at, at + STEP)
        matches = matches + (signatures[a[left], part] == signatures[b[left], part]).sum(axis=1)
        stay = matches >= least_matches(at + STEP, similarity, tolerance)
        left, matches = left[stay], matches[stay]
    return left


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest connected row of each row."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def candidate_links(found: DataFrame, similarity: float, tolerance: float) -> DataFrame:
    """Links (a, b) that connect the nodes of all pairs that share a band and survive the pruning."""
    bands = found.select("node", F.posexplode("bands").alias("band", "value")).select(
        "node", F.xxhash64("band", "value").alias("key")).distinct()
    shared = bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = bands.join(shared, "key").join(found.select("node", "signature").dropDuplicates(["node"]), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            end = int(np.searchsorted(keys == keys[-1], True))  # the last group may go on in the next batch
            held.append(batch.slice(0, end))
            if end or (held[0].num_rows and held[0].column("key")[0].as_py() != keys[0]):
                yield from links(held)
                held = []
            held.append(batch.slice(end))
        yield from links(held)

    def links(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held) if held else None
        if not rows:
            return
        keys, nodes = rows["key"].to_numpy(), rows["node"].to_numpy()
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), dtype=np.uint32).reshape(len(keys), -1)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        a, b, size = [], [], 0
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            for row in range(start, end - 1):
                a.append(np.full(end - row - 1, row))
                b.append(np.arange(row + 1, end))
                size += end - row - 1
                if size > 200_000:
                    yield from surviving(nodes, signatures, a, b)
                    a, b, size = [], [], 0
        if size:
            yield from surviving(nodes, signatures, a, b)

    def surviving(nodes, signatures, a: list, b: list) -> Iterator[pa.RecordBatch]:
        a, b = np.concatenate(a), np.concatenate(b)
        left = probable(signatures, a, b, similarity, tolerance)
        root = roots(len(nodes), a[left], b[left])
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])

    return members.repartition("key").sortWithinPartitions("key").select("key", "node", "signature").mapInArrow(
        compare, "a bigint, b bigint")


def exact_links(left: list, right: list, same: bool, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (sets of shingle hashes) with at least the given Jaccard similarity."""
    sets = [np.frombuffer(s, dtype=np.uint64) for s in (*left, *right)]
    sizes = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), count > 1
    order = np.argsort(column, kind="stable")
    order = order[shared[column[order]]]
    row, column = row[order], (np.cumsum(shared) - 1)[column[order]]
    both = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, int(shared.sum()), 8192):
        part = slice(*np.searchsorted(column, [at, at + 8192]))
        matrix = np.zeros((len(sets), 8192), dtype=np.float32)
        matrix[row[part], column[part] - at] = 1
        both += matrix[:len(left)] @ matrix[len(left):].T
    union = sizes[:len(left), None] + sizes[None, len(left):] - both
    linked = both.astype(np.float64) / np.maximum(union, 1) >= similarity
    return np.nonzero(np.triu(linked, 1) if same else linked)


def near_documents(docs: DataFrame, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> DataFrame:
    """Class and number of links of each document row.

    Two documents are linked if their sets of five-word shingles (lower case, words separated by white
    space) have a Jaccard similarity of at least ``similarity``, or if their texts are equal. A class holds
    all documents that links connect; ``class_id`` is its smallest doc_id and ``node`` the same for equal
    texts. Texts without words, null included, are linked if equal (null counts as empty); texts of
    fewer than five words have one shingle. Returns doc_id, node, component, class_id, n_links.
    """
    node = F.xxhash64(F.coalesce("text", F.lit("")))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, signatures, bands = [], [], []
            for n, text in zip(batch.column("node"), batch.column("text")):
                own = shingles(text.as_py())
                if len(own):
                    nodes.append(n.as_py())
                    signatures.append((s := signature(own)).tobytes())
                    bands.append(run_keys(s))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["node", "signature", "bands"])

    def run_keys(s: np.ndarray) -> np.ndarray:
        return mix((mix(s.reshape(BANDS, ROWS).astype(np.uint64)) * SEEDS[:ROWS]).sum(axis=1)).view(np.int64)

    send_package(docs.sparkSession)
    texts = docs.select("doc_id", "text", node.alias("node"))
    copies = stored(texts.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")), "near-copies")
    found = stored(texts.select("node", "text").mapInArrow(sketch, "node bigint, signature binary, bands array<bigint>"), "near-sketches")
    groups = connected(candidate_links(found, similarity, tolerance)).select(F.col("id").alias("node"), F.col("component").alias("g"))
    sizes = groups.groupBy("g").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "g").join(copies, "node")

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).tobytes() for t in texts], dtype=object)

    one = F.struct("node", "copies", "shingles")
    blocks = stored(
        texts.join(members, "node").where(texts["doc_id"].eqNullSafe(F.col("first"))).dropDuplicates(["node"])
             .select("node", "copies", "g", "blocks", packed("text").alias("shingles"))
             .groupBy("g", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
             .agg(F.collect_list(one).alias("rows")), "near-blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sides = blocks.select("g", "block", "rows", other.alias("other"))
    left = sides.where("block <= other").select("g", F.col("block").alias("i"), F.col("other").alias("j"), F.col("rows").alias("left"))
    right = sides.where("block >= other").select("g", F.col("other").alias("i"), F.col("block").alias("j"), F.col("rows").alias("right"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, a, b in zip(*(batch.column(c) for c in ("i", "j", "left", "right"))):
                a, b, same = a.as_py(), b.as_py(), i.as_py() == j.as_py()
                x, y = exact_links([r["shingles"] for r in a], [r["shingles"] for r in b], same, similarity)
                nodes = np.array([r["node"] for r in (a if same else a + b)], dtype=np.int64)
                number = np.array([r["copies"] for r in (a if same else a + b)], dtype=np.int64)
                y = y if same else y + len(a)
                links = np.bincount(x, number[y], minlength=len(nodes)) + np.bincount(y, number[x], minlength=len(nodes))
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[roots(len(nodes), x, y)]),
                                                  pa.array(links.astype(np.int64))], ["a", "b", "links"])

    exact = stored(left.join(right, ["g", "i", "j"]).select("i", "j", "left", "right").mapInArrow(
        count, "a bigint, b bigint, links bigint"), "near-links")
    linked = exact.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = connected(exact).withColumnRenamed("id", "node")
    nodes = (copies.join(classes, "node", "left").join(linked, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")))
    firsts = nodes.groupBy("component").agg(F.min("first").alias("class_id"))
    nodes = nodes.join(firsts, "component").select(
        "node", "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return texts.select("doc_id", "node").join(nodes, "node").select("doc_id", "node", "component", "class_id", "n_links")


def drop_near_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class of near documents: that with the smallest doc_id, with the columns of ``docs``."""
    first = near_documents(docs, similarity).where("doc_id <=> class_id").groupBy("component", "class_id").agg(F.min("node").alias("_node"))
    rows = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("_node"), F.struct(*docs.columns).alias("_row"))
    kept = rows.join(first, "_node").where("_row.doc_id <=> class_id").groupBy("_node").agg(F.first("_row").alias("_row"))
    return kept.select("_row.*")
