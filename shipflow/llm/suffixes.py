"""Remove byte strings that occur more than once, by a distributed merge sort of suffixes.

Only suffixes at content-defined anchors are sorted, since equal strings have equal anchors. Tasks sort their
suffixes into runs and send them front-coded: of each suffix only what differs from the one before. A loser
tree merges the runs. It keeps how many bytes each waiting suffix shares with the last one put out, so bytes
known to be equal are never compared again, and the merged order comes with the shared prefix of neighbours.
These prefixes, with the bytes to the left of the anchors, tell which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .anchors import joined_anchor_runs
from .common import identified, may_match, pieces, stored
from .passages import removed_mask

LENGTH = 400
RUN_BYTES = 8 << 20  # of suffixes sorted into one run
HEAD = 8  # bytes of the anchor's hash in front of each suffix
JOINED = 1 << 16  # bytes of texts whose anchors are found together
ANCHORS = "array<struct<seed: bigint, at: int, first: int, last: int>>"
RUN = "bucket int, shared array<int>, rest array<binary>, before array<binary>, low array<int>, id array<bigint>, place array<bigint>"


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    size = min(len(a), len(b))
    x, y = a[known:size], b[known:size]
    if x == y:
        return size
    differ = int.from_bytes(x, "big") ^ int.from_bytes(y, "big")
    return size - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, tuple]]:
    """Merge sorted runs of (bytes shared with the one before, string, data) into one, with a loser tree."""
    count = len(runs)
    strings: list = [None] * count
    data: list = [None] * count
    shared = [0] * count

    def advance(run: int) -> None:
        shared[run], strings[run], data[run] = next(runs[run], (0, None, None))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if strings[a] is None or strings[b] is None:
            return (b, a) if strings[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        size = shared_prefix(strings[a], strings[b], shared[a])
        a, b = (a, b) if strings[a][size:size + 1] <= strings[b][size:size + 1] else (b, a)
        shared[b] = size
        return a, b

    for run in range(count):
        advance(run)
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    while strings[best] is not None:
        yield shared[best], data[best]
        advance(best)
        node = (best + count) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_in_group(group: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """Of suffixes with one anchor hash, in order, (id, place, span) covering their repeated strings.

    A string starts ``left`` bytes before its anchor. It repeats if another suffix shares the other
    ``length - left`` bytes, and the same bytes before the anchor.
    """
    backwards = sorted(g[1][::-1] for g in group)
    ends = {length + HEAD - g[0] for g in group[1:]} | {shared_prefix(a, b, 0) for a, b in zip(backwards, backwards[1:])}
    least, most = [length] * len(group), [-1] * len(group)
    for left in ends:  # the first and the last repeated string start where two members begin or cease to agree
        seen, part = {}, 0
        for i, (shared, before, lowest, _, _) in enumerate(group):
            part += shared - HEAD < length - left
            if lowest <= left <= len(before):
                other = seen.setdefault((part, before[len(before) - left:]), i)
                if other != i:
                    for k in (i, other):
                        least[k], most[k] = min(least[k], left), max(most[k], left)
    for i, (_, before, _, doc, place) in enumerate(group):
        if most[i] >= 0:  # the strings of one anchor overlap, so they cover all between the first and the last
            anchor = (place >> 32) + len(before)
            yield doc, place & 0xFFFFFFFF, (anchor - most[i]) << 32 | (anchor - least[i] + length)


def repeated_byte_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """id, tag and ``spans`` array<bigint> (first byte * 2^32 + end byte) of strings that occur more than once."""
    head = length // 2

    @F.arrow_udf(ANCHORS)
    def anchors(texts: pa.Array) -> pa.Array:
        parts, counts = [], []
        for run in pieces(texts.to_pylist(), JOINED) if len(texts) else [[b""]]:
            of, *found = joined_anchor_runs(run, length, head)
            parts.append(found)
            counts.append(np.bincount(of, minlength=len(run)))
        seed, *places = (np.concatenate(c) for c in zip(*parts))
        columns = [pa.array(seed.view(np.int64)), *(pa.array(p.astype(np.int32)) for p in places)]
        ends = np.cumsum(np.concatenate([[0], *counts]))[:len(texts) + 1].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, ["seed", "at", "first", "last"]))

    texts = identified(docs).select("id", "tag", F.col("text").cast("binary").alias("text"))
    seeds = (texts.select(F.explode(anchors("text")).alias("a")).groupBy("a.seed").agg(F.count("*").alias("n"))
                  .where("n > 1").select("seed"))
    places = texts.select("*", F.explode(anchors("text")).alias("a")).select("id", "tag", "text", "a.*")
    found = may_match(places, "seed", stored(seeds, "repeated-anchors")).select(
        "seed", "id", F.shiftleft(F.col("first").cast("bigint"), 32).bitwiseOR(F.col("tag").cast("bigint").bitwiseAND(0xFFFFFFFF)).alias("place"),
        F.substring("text", F.col("first") + 1, F.col("at") - F.col("first")).alias("before"),
        F.substring("text", F.col("at") + 1, F.col("last") + length - F.col("at")).alias("suffix"))
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for seed, *rest, suffix in zip(*(batch.column(c).to_pylist() for c in ("seed", "id", "place", "before", "suffix"))):
                held.append((seed % buckets, (seed & (1 << 64) - 1).to_bytes(HEAD, "big") + suffix, *rest))
                size += len(suffix)
            if size > RUN_BYTES:
                yield runs(held)
                held, size = [], 0
        if held:
            yield runs(held)

    def runs(held: list[tuple]) -> pa.RecordBatch:
        held.sort()
        out, bucket, last = [], None, b""
        for own, key, doc, place, before in held:
            if own != bucket:
                bucket, last = own, b""
                out.append((own, [], [], [], [], [], []))
            size = shared_prefix(last, key, 0)
            for column, value in zip(out[-1][1:], (size, key[size:], before, length - len(key) + HEAD, doc, place)):
                column.append(value)
            last = key
        schema = pa.schema([("bucket", pa.int32()), *((n, pa.list_(t)) for n, t in (
            ("shared", pa.int32()), ("rest", pa.binary()), ("before", pa.binary()), ("low", pa.int32()), ("id", pa.int64()), ("place", pa.int64())))])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    def unpack(run: dict) -> Iterator[tuple[int, bytes, tuple]]:
        last = b""
        for shared, rest, *data in zip(*(run[c] for c in ("shared", "rest", "before", "low", "id", "place"))):
            last = last[:shared] + rest
            yield shared, last, tuple(data)

    def merge(table: pa.Table) -> pa.Table:
        spans, group = [], []
        for shared, data in merge_runs([unpack(run) for run in table.to_pylist()]):
            if shared < HEAD:
                if len(group) > 1:
                    spans += repeated_in_group(group, length)
                group = []
            group.append((shared, *data))
        if len(group) > 1:
            spans += repeated_in_group(group, length)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*spans) if spans else ([], [], []))], ["id", "tag", "span"])

    spans = found.mapInArrow(sort_runs, RUN).groupBy("bucket").applyInArrow(merge, "id bigint, tag bigint, span bigint")
    signed = F.when(F.col("tag") >= 2 ** 31, F.col("tag") - 2 ** 32).otherwise(F.col("tag")).cast("int")
    return spans.groupBy("id", signed.alias("tag")).agg(F.sort_array(F.collect_list("span")).alias("spans"))


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document row without the bytes inside any string of ``length`` bytes that also starts elsewhere.

    All occurrences go, in other documents and in the same one, overlapping ones too; rows that repeat
    doc_id and text are occurrences of each other. Null text is empty. Returns doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs) and kept (binary, since a cut can split a character).
    """
    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, of in zip(texts, spans):
            data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
            gone = removed_mask(of, len(data))
            begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), begins, data[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return (identified(docs).join(repeated_byte_spans(docs, length), ["id", "tag"], "left")
                            .select("doc_id", cut("text", "spans").alias("x")).select("doc_id", "x.*"))
