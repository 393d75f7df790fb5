"""Find passages of benchmark items in documents by Wu-Manber multi-pattern search over words.

The patterns are windows of consecutive item words. For the pair of words under the end of the
search position, a shift table tells how far the search can jump without missing an occurrence: all
the way past a pair that no pattern holds. A pair that ends some pattern selects a bucket of
patterns, and each of these is compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

WINDOW = 10
#: Bytes of benchmark text searched for at once; larger benchmarks take several passes.
BLOCK_BYTES = 2 << 20

#: Letters in lower case, digits and all non-ASCII bytes stay; every other byte separates words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return [] if text is None else text.encode("utf-8", "surrogatepass").translate(FOLD).split()


class Patterns:
    """Shift table and suffix buckets of all patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple, set]):
        self.length = length
        self.known = {w for p in patterns for w in p}
        self.shift: dict[tuple, int] = {}
        self.buckets = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(1, length):
                pair = pattern[end - 1:end + 1]
                self.shift[pair] = min(self.shift.get(pair, length), length - 1 - end)
            self.buckets[pattern[-2:]].append((list(pattern), items))

    def search(self, text: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and items of every occurrence."""
        length, known, shift, buckets = self.length, self.known, self.shift, self.buckets
        end, last = length - 1, len(text)
        while end < last:
            if text[end] not in known:
                end += length
                continue
            if length > 1:
                jump = shift.get((text[end - 1], text[end]), length - 1)
                if jump:
                    end += jump
                    continue
            start = end - length + 1
            for pattern, items in buckets[tuple(text[max(start, end - 1):end + 1])]:
                if text[start:end + 1] == pattern:
                    yield start, items
            end += 1


def item_patterns(items: list[tuple[str, str]], window: int) -> list[Patterns]:
    by_length = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        found = words(text)
        size = min(window, len(found))
        for start in range(len(found) - size + 1 if size else 0):
            by_length[size][tuple(found[start:start + size])].add(item_id)
    return [Patterns(size, patterns) for size, patterns in by_length.items()]


def blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size; one empty block if there are none."""
    block, size, some = [], 0, False
    for item_id, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if block and size + len(text or "") > limit:
            yield block
            block, size, some = [], 0, True
        block.append((item_id, text))
        size += len(text or "")
    if block or not some:
        yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document row with the words that belong to a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words`` bigint, ``hit_words`` array<int> (positions of words inside occurrences) and
    ``hit_items`` array<string> (sorted item ids) to the columns of ``docs``; equally named columns
    are replaced. Null and empty texts have no words; repeated rows each get their own result; items
    without words match nothing; a null item id counts as the empty string.
    """
    spark = docs.sparkSession
    found = docs.withColumns({"hit_words": F.array().cast("array<int>"), "hit_items": F.array().cast("array<string>")})
    for number, block in enumerate(blocks(benchmark, block_bytes)):
        shared = spark.sparkContext.broadcast(block)
        if number:
            found = stored(found, "benchmark-hits")

        @F.pandas_udf("n_words bigint, hits array<int>, items array<string>")
        def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            matchers = item_patterns(shared.value, window)
            for texts in batches:
                rows = []
                for text in texts:
                    doc = words(text)
                    hits, items = set(), set()
                    for matcher in matchers:
                        for start, of in matcher.search(doc):
                            hits.update(range(start, start + matcher.length))
                            items |= of
                    rows.append((len(doc), sorted(hits), sorted(items)))
                yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

        found = (found.withColumn("_scan", scan("text"))
                      .withColumns({"n_words": F.col("_scan.n_words"),
                                    "hit_words": F.array_union("hit_words", "_scan.hits"),
                                    "hit_items": F.array_sort(F.array_union("hit_items", "_scan.items"))})
                      .drop("_scan"))
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no passage of a benchmark item, with their own columns."""
    plain = docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "text")
    return find_benchmark_passages(plain, benchmark, window).where(F.size("hit_words") == 0).select("_row.*")
