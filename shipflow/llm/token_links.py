"""Align the tokens of two tokenizers over a corpus and count which token pairs go together.

A byte-level vocabulary (A) and a sentence-piece vocabulary (B) cut the same bytes. Tokens that overlap are
linked. For every id pair an inverted index keeps compressed bitmaps of the documents that link it: one bitmap
of presence and one for each binary digit of the further links in a document (multiplicity planes). Merged
bitmaps are counted for document and link counts, and the same postings carry the counts back to the documents.

Both tokenizers always cut between a visible character and a space or line break, so no group of tokens and no link
reaches over such a place. Text between two of them is aligned once and then looked up, which leaves little work for
common words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from .bpe import byte_characters
from .common import stored

SPACE_MARK = "▁"
#: How byte-level vocabularies split text into words before merging.
BYTE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BREAK = re.compile(r"(?<=\S)(?=[ \n].)", re.DOTALL)
#: Text pieces that a task remembers, and the longest of them in characters.
CACHE_PIECES, CACHE_LENGTH = 400_000, 64
#: Characters of text that are split and learned together.
RUN = 2_000_000
#: A block of the index ends at so many documents or links.
BLOCK_DOCUMENTS, BLOCK_LINKS = 1 << 16, 2_000_000

INDEX = ("doc bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
         "pair bigint, plane int, block bigint, n bigint, bits binary")


#: What is known of text that a vocabulary does not give back byte for byte.
ALTERED = -1, -1, 0, "", b""


def flattened(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and how many each list has."""
    sizes = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    return np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=sizes.sum()), sizes


class Aligner:
    """Groups and links of the tokens of both vocabularies."""

    def __init__(self, description: str, model: bytes):
        plain = {c: i for i, c in enumerate(byte_characters())}
        spec = json.loads(description)
        special = {t["content"] for t in spec["added_tokens"]}
        self.bytes_a = {i: bytes(map(plain.__getitem__, entry)) for entry, i in spec["model"]["vocab"].items()}
        # ids follow the order of the merges, so they serve as ranks
        self.a = Encoding("bytes", pat_str=BYTE_WORDS, special_tokens={}, mergeable_ranks={
            self.bytes_a[i]: i for entry, i in spec["model"]["vocab"].items() if entry not in special})
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = self.b.id_to_piece(list(range(self.b.piece_size())))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                        for i, p in enumerate(pieces)]
        self.length_a = np.array([len(self.bytes_a[i]) for i in range(len(self.bytes_a))])
        self.length_b = np.array(list(map(len, self.bytes_b)))
        self.names = np.array([[f"{i},", f"{i}|", f"{i};"] for i in range(max(len(self.bytes_a), len(pieces)))], dtype=object)
        self.cuts_at_breaks = not any(SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p for p in pieces)
        self.known: dict[str, tuple] = {}

    def learn(self, parts: list[str]) -> dict[str, tuple]:
        """Of each part of a text: its tokens A and B, groups, the groups as text, and its links as packed pair codes.

        Sentence pieces add a leading space themselves, also before a line break.
        """
        of_a = list(map(self.a.encode_ordinary, parts))
        of_b = [ids[p[0] != " ":] for p, ids in zip(parts, self.b.encode([p[p[0] == " ":] for p in parts], num_threads=1))]
        data = [p.encode("utf-8", "surrogatepass") for p in parts]
        spelled = lambda ids, table: b"".join(map(table.__getitem__, ids))
        altered = set()
        if not spelled(chain(*of_a), self.bytes_a) == spelled(chain(*of_b), self.bytes_b) == b"".join(data):
            altered = {p for p, a, b, d in zip(parts, of_a, of_b, data) if not spelled(a, self.bytes_a) == spelled(b, self.bytes_b) == d}
        if altered:
            return self.learn([p for p in parts if p not in altered]) | dict.fromkeys(altered, ALTERED)
        if not parts:
            return {}
        (a, n_a), (b, n_b) = map(flattened, (of_a, of_b))
        ends_a, ends_b, ends = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]), np.cumsum(list(map(len, data)))
        both = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        twice = both[1:] == both[:-1]
        cuts, common = both[np.append(~twice, True)], both[1:][twice]
        links = (a[np.searchsorted(ends_a, cuts)] * len(self.bytes_b) + b[np.searchsorted(ends_b, cuts)]).tobytes()
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        closes = lambda group: np.append(group[1:] != group[:-1], True)
        said = np.concatenate([self.names[a, closes(group_a).astype(int)], self.names[b, 2 * closes(group_b)]])
        said = said[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        tokens, to_link, to_group = np.cumsum(n_a + n_b).tolist(), (8 * np.searchsorted(cuts, ends, "right")).tolist(), np.searchsorted(common, ends, "right")
        return {p: (x, y, g, "".join(said[t - x - y:t]), links[l0:l]) for p, x, y, g, t, l0, l in zip(
            parts, n_a.tolist(), n_b.tolist(), np.diff(to_group, prepend=0).tolist(), tokens, [0, *to_link], to_link)}

    def documents(self, texts: list[str | None]) -> Iterator[tuple[list[int], str, np.ndarray]]:
        """Of each whole text: counts, digest of the groups, and links. One that a vocabulary alters has none."""
        split = [(BREAK.split(" " + t) if self.cuts_at_breaks else [" " + t]) if t else [] for t in texts]
        different = set().union(*split)
        if len(self.known) + len(different) > CACHE_PIECES:
            self.known = {}
        self.known |= self.learn(list(different - self.known.keys()))
        for parts in split:
            a, b, groups, said, links = zip(*map(self.known.__getitem__, parts)) if parts else [[-1]] * 5
            if min(a) < 0:
                yield [0, 0, 0], "", np.empty(0, dtype=np.int64)
            else:
                digest = hashlib.sha256("".join(said)[:-1].encode()).hexdigest()
                yield [sum(a), sum(b), sum(groups)], digest, np.frombuffer(b"".join(links), dtype=np.int64)
        for part in different:
            if len(part) > CACHE_LENGTH:
                del self.known[part]


def runs(rows: Iterator[tuple[int, str | None]]) -> Iterator[list[tuple[int, str | None]]]:
    """Rows of id and text in lists of about ``RUN`` characters."""
    run, size = [], 0
    for row in rows:
        run.append(row)
        size += len(row[1] or "")
        if size > RUN:
            yield run
            run, size = [], 0
    yield run


def bitmaps(offsets: np.ndarray, codes: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Of entries sorted by pair and document: the pairs, their numbers of documents, and a compressed bitmap of each.

    A bitmap is a list of 16-bit positions, or plain bits where these are shorter.
    """
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.empty(0, dtype=np.int64)
    ends = np.append(starts[1:], len(codes))
    packed, plain = offsets.astype(np.uint16).tobytes(), (documents + 7) // 8
    rows = [packed[2 * s:2 * e] for s, e in zip(starts.tolist(), ends.tolist())]
    for i in np.flatnonzero(2 * (ends - starts) > plain).tolist():
        bits = np.zeros(plain * 8, dtype=bool)
        bits[offsets[starts[i]:ends[i]]] = True
        rows[i] = np.packbits(bits).tobytes()
    return codes[starts], ends - starts, rows


def positions(n: int, bits: bytes) -> np.ndarray:
    """Documents in a compressed bitmap of ``n``."""
    if len(bits) == 2 * n:
        return np.frombuffer(bits, dtype=np.uint16)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, dtype=np.uint8)))


def postings(links: list[np.ndarray], documents: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[bytes]]]:
    """Plane by plane the bitmaps of a block's links, each given as pair * 2^16 + document."""
    entries, times = np.unique(np.concatenate(links), return_counts=True)
    more, plane = times - 1, 0
    yield plane, *bitmaps(entries & 0xFFFF, entries >> 16, documents)
    while (more := more >> (plane > 0)).any():
        plane += 1
        held = entries[(more & 1) > 0]
        yield plane, *bitmaps(held & 0xFFFF, held >> 16, documents)


def index_links(docs: DataFrame, folder: str | None = None, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Stored index of ``docs`` (doc_id, text): a row for each document, and the postings of each id pair.

    Document rows have ``doc``; postings have ``pair`` (id in A times the size of B, plus id in B), ``plane``,
    ``block``, ``n`` documents and their ``bits``. ``folder`` holds both tokenizer files and defaults to
    TOKENIZER_DIR; they are read where the job starts. Null and empty texts, and texts that a vocabulary does not
    give back byte for byte, have no tokens.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    schema = pa.schema([(x.split()[0], {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[x.split()[1]])
                        for x in INDEX.split(", ")])

    def rows(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema],
                                          schema=schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        block, documents, links, size = TaskContext.get().partitionId() << 24, 0, [], 0
        for run in runs((i.as_py(), t.as_py()) for batch in batches for i, t in zip(*batch.columns)):
            facts = []
            for (doc_id, _), (counts, digest, pairs) in zip(run, aligner.documents([text for _, text in run])):
                facts.append((block << 16 | documents, doc_id, *counts, len(pairs), digest))
                links.append(pairs << 16 | documents)
                documents, size = documents + 1, size + len(pairs)
                if documents == BLOCK_DOCUMENTS or size >= block_links:
                    yield from close(block, documents, links)
                    block, documents, links, size = block + 1, 0, [], 0
            if facts:
                yield rows(**dict(zip(schema.names, zip(*facts))))
        if size:
            yield from close(block, documents, links)

    def close(block: int, documents: int, links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for plane, pairs, n, bits in postings(links, documents):
            yield rows(pair=pairs, plane=np.full(len(n), plane), block=np.full(len(n), block), n=n, bits=bits)

    return stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(index, INDEX), "token-links")


def pair_counts(index: DataFrame, size_b: int = 32_000) -> DataFrame:
    """pair, a, b, n_docs, n_links and ``best``: whether no other pair of its B token has more links.

    Blocks hold different documents, so their merged bitmaps count what the single ones add up to.
    """
    weight = F.when(F.col("plane") == 0, 1).otherwise(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("plane") - 1))
    counts = index.where("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n")).otherwise(0)).alias("n_docs"), F.sum(F.col("n") * weight).alias("n_links"))
    counts = counts.select("pair", F.expr(f"pair div {size_b}").cast("int").alias("a"), (F.col("pair") % size_b).cast("int").alias("b"),
                           "n_docs", "n_links")
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b")))


def return_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """doc, n_best and count_sum: over the links of a document, how many are best and the sum of their counts."""
    def score(table: pa.Table) -> pa.Table:
        sums = np.zeros((2, BLOCK_DOCUMENTS), dtype=np.int64)
        columns = [table.column(c).to_numpy() for c in ("plane", "n", "n_links", "best")]
        for plane, n, links, best, bits in zip(*(c.tolist() for c in columns), table.column("bits")):
            at, times = positions(n, bits.as_py()), 1 << max(plane - 1, 0)
            sums[1, at] += times * links
            if best:
                sums[0, at] += times
        at = np.flatnonzero(sums[1])
        return pa.table({"doc": (table.column("block")[0].as_py() << 16) + at, "n_best": sums[0, at], "count_sum": sums[1, at]})

    found = index.where("pair IS NOT NULL").select("pair", "plane", "block", "n", "bits").join(counts.select("pair", "n_links", "best"), "pair")
    return found.groupBy("block").applyInArrow(score, "doc bigint, n_best bigint, count_sum bigint")


def align_tokens(docs: DataFrame, folder: str | None = None, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Alignment of both tokenizers for each row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_a and n_b (tokens), n_groups (runs of bytes between places where both vocabularies cut),
    n_links (overlapping token pairs), n_best (links whose pair is the commonest of its B token in the corpus, ties
    included), count_sum (corpus-wide counts of its links, added up) and groups_sha256, all zero or empty for a text
    without tokens. Rows that repeat count each; a null doc_id stays null.
    """
    index = index_links(docs, folder, block_links)
    scores = return_scores(index, pair_counts(index))
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return (index.where("doc IS NOT NULL").select("doc", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
                 .join(scores, "doc", "left")
                 .select("doc_id", "n_a", "n_b", "n_groups", "n_links", count("n_best"), count("count_sum"), "groups_sha256"))
