"""Keep one of all nearly equal lines of a corpus, in DataFrame functions only.

Lines are compared by their shingles of 8 characters. A one-permutation MinHash (the smallest hash in each of
36 bins) is banded so that lines of similarity 0.8 almost surely share a band. Lines that share one are
verified by their exact Jaccard similarity, and a distributed union-find turns links into components.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import connected, identified, let, may_match, stored, stored_during

SHINGLE, BANDS, ROWS = 8, 12, 3
SIMILARITY = 0.8
#: Words of 64 bits in the sketch of a line.
WORDS = 16
#: Each pass compares a group with about so many of its lines; the last has to take all.
PASSES = (16, 64, None)
WORD = r"[^\s]"


def lines_of(texts: DataFrame) -> DataFrame:
    """The lines with a word: the text's id and tag, position, line and its hash."""
    return (texts.select("id", "tag", F.posexplode(F.split("text", "\n")).alias("at", "line"))
                 .where(F.col("line").rlike(WORD)).withColumn("line_id", F.xxhash64("line")))


def shingle_set(line: Column) -> Column:
    """Hashes of the different shingles of a line; characters are UTF-16 units."""
    return let(F.encode(line, "UTF-16BE"), lambda b: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length(b) - (2 * SHINGLE - 1), F.lit(2)),
        lambda i: F.xxhash64(F.substring(b, i, F.lit(2 * SHINGLE))))))


def band_keys(lines: DataFrame) -> DataFrame:
    """line_id and key of each band of each different line.

    Equal lines meet first, which deals the lines by line_id. Their shingles then stay in one task, and only lines are
    shuffled, which are shorter than their bands.
    """
    texts = lines.groupBy("line_id").agg(F.min("line").alias("line"))
    found = (texts.select("line_id", F.encode("line", "UTF-16BE").alias("b")).where(F.length("b") >= 2 * SHINGLE)
                  .select("line_id", "b", F.explode(F.sequence(F.lit(1), F.length("b") - (2 * SHINGLE - 1), F.lit(2))).alias("i"))
                  .select("line_id", F.hash(F.substring("b", F.col("i"), F.lit(2 * SHINGLE))).alias("h"))
                  .select("line_id", F.pmod("h", F.lit(BANDS * ROWS)).alias("bin"),
                          F.shiftright(F.col("h").bitwiseAND(0x7FFFFFFF), 15).alias("v")))  # 16 bits tell smallest hashes apart
    least = [F.min(F.when(F.col("bin") % ROWS == row, F.col("v"))).alias(f"m{row}") for row in range(ROWS)]
    bands = found.groupBy("line_id", F.floor(F.col("bin") / ROWS).cast("int").alias("band")).agg(*least)
    return bands.select("line_id", F.xxhash64("band", *[F.coalesce(f"m{row}", F.lit(-1)) for row in range(ROWS)]).alias("key"))


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) and whether their exact similarity reaches the threshold.

    The joins move lines, which are eight times shorter than their sets of hashes.
    """
    left, right = (texts.select(F.col("line_id").alias(c), F.col("line").alias(f"l{c}")) for c in "ab")
    similar = let(shingle_set(F.col("la")), lambda a: let(shingle_set(F.col("lb")), lambda b: let(
        F.size(F.array_intersect(a, b)), lambda shared: shared / (F.size(a) + F.size(b) - shared) >= similarity)))
    return pairs.join(left, "a").join(right, "b").select("a", "b", similar.alias("linked"))


def sketches(texts: DataFrame) -> DataFrame:
    """line_id, number of different shingles and a sketch of each line: for each of 1,024 bits, whether an odd
    number of its shingles falls on it."""
    one = F.lit(1).cast("bigint")
    bit = F.call_function("shiftleft", one, F.pmod(F.shiftright("h", 8), F.lit(64)).cast("int"))
    words = [F.coalesce(F.bit_xor(F.when(F.pmod("h", F.lit(WORDS)) == i, bit)), F.lit(0).cast("bigint")).alias(f"w{i}") for i in range(WORDS)]
    return (texts.select("line_id", F.explode(shingle_set(F.col("line"))).alias("h"))
                 .groupBy("line_id").agg(F.count("*").alias("size"), *words))


def may_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether two sketches allow this similarity.

    Each bit in which they differ needs a shingle that only one of the lines has, so no similar pair is lost.
    """
    most = (F.col(f"{a}.size") + F.col(f"{b}.size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    differ = [F.bit_count(F.col(f"{a}.w{i}").bitwiseXOR(F.col(f"{b}.w{i}"))) for i in range(WORDS)]
    return (F.abs(F.col(f"{a}.size") - F.col(f"{b}.size")) <= most) & (reduce(add, differ) <= most)


def open_groups(members: DataFrame, found: DataFrame) -> DataFrame:
    """The lines of groups that still have several components, with the group's size ``n`` and whether the line
    ``failed`` to join the component of the group's leader."""
    held = members.where("n > 2").join(found, "line_id", "left").withColumn("component", F.coalesce("component", "line_id"))
    led = F.min(F.when(F.col("line_id") == F.col("leader"), F.col("component"))).alias("led")
    groups = held.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), led).where("least != most")
    return (held.where("line_id != leader").join(groups.select("key", "led"), "key")
                .select("key", "line_id", "component", "n", (F.col("component") != F.col("led")).alias("failed")))


def open_pairs(held: DataFrame, sketched: DataFrame, most: int | None, similarity: float, done: int = 0) -> DataFrame:
    """Pairs (a, b) of lines in different components of one group that their sketches allow to be similar.

    ``a`` or ``b`` failed to join the group's leader, and is compared with about ``most`` of the other lines, or all,
    without pairs that include one of the first ``done``.
    """
    share = F.pmod(F.xxhash64("line_id"), F.lit(1 << 30)) / (1 << 30)  # the same in all groups, so their pairs coincide
    held = held.join(sketched, "line_id").withColumn("place", share * F.col("n"))
    others = held.where(F.col("place") >= done)
    others = others.where(F.col("place") < most) if most else others
    compared = F.col("y.failed") & (F.col("x.place") < done)
    different = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
    return (held.where("failed").alias("x").join(others.alias("y"), different & ~compared & may_be_similar("x", "y", similarity))
                .select(F.least("x.line_id", "y.line_id").alias("a"), F.greatest("x.line_id", "y.line_id").alias("b")).distinct())


def similar_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """line_id and component of every line with a nearly equal other line.

    In each band's group all lines are verified against one leader, and links are joined to components. Where a
    group then still has several components, each line outside its leader's component is compared with the lines
    of the other components by sketches, and only pairs that these allow are verified. The first passes take a few
    lines of each group, however large it is, and join components with many links between them; the last one covers
    all lines. No pass repeats the comparisons of an earlier one. So large groups move and store few pairs, and still
    no link between two components of a group is missed.
    """
    with stored_during(band_keys(lines), "line-bands") as bands:
        groups = bands.groupBy("key").agg(F.min("line_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
        with stored_during(groups, "line-leaders") as led:
            members = stored(may_match(bands, "key", led.select("key")).join(led, "key").select("key", "line_id", "leader", "n"), "line-groups")
    wanted = members.select("line_id").distinct()
    texts = may_match(lines, "line_id", wanted).join(wanted, "line_id").groupBy("line_id").agg(F.min("line").alias("line"))
    texts = stored(texts, "line-texts")
    pairs = members.where("line_id != leader").select(F.col("line_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = stored(verified(pairs, texts, similarity).where("linked").select("a", "b"), "line-links")
    found = stored(connected(links).withColumnRenamed("id", "line_id"), "line-components")

    sketched = None
    for done, most in zip((0, *PASSES), PASSES):
        held = stored(open_groups(members.where(F.col("n") > done), found), "line-open-groups")
        if held.isEmpty():
            break
        if sketched is None:  # later passes have fewer open groups
            sketched = stored(sketches(texts.join(held.select("line_id").distinct(), "line_id")), "line-sketches")
        more = stored(verified(open_pairs(held, sketched, most, similarity, done), texts, similarity), "line-links").where("linked")
        if not more.isEmpty():
            edges = found.select(F.col("line_id").alias("a"), F.col("component").alias("b")).union(more.select("a", "b"))
            found = connected(edges).withColumnRenamed("id", "line_id")
    return found


def drop_similar_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without lines that equal or nearly equal a line further ahead in the corpus.

    Of each component of similar lines the first line stays, by doc_id (null first) and position. Lines
    shorter than 8 characters are only compared for equality, and lines without a word always stay.
    ``text`` loses the other lines; ``n_lines`` and ``n_dropped`` (bigint) are added, and replace columns
    of these names. Null text stays null. Rows that repeat doc_id and text keep the same lines.
    """
    lines = lines_of(identified(docs))
    places = stored(lines.select("id", "tag", "at", "line_id").distinct(), "line-places")
    similar = similar_lines(lines, similarity)
    grouped = places.join(similar, "line_id", "left").withColumn("component", F.coalesce("component", "line_id"))
    first = grouped.groupBy("component").agg(F.min(F.struct("id", "at", "tag")).alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = (grouped.join(first, "component").where("struct(id, at, tag) != first")
                      .groupBy("id", "tag").agg(F.collect_set("at").alias("_gone")))
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumns({"_id": F.coalesce("doc_id", F.lit(-2 ** 63)).cast("bigint"), "_tag": F.hash(text)})
    gone = F.coalesce("_gone", F.array().cast("array<int>"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains(gone, i)), "\n")
    return (keyed.join(dropped.withColumnsRenamed({"id": "_id", "tag": "_tag"}), ["_id", "_tag"], "left")
                 .withColumns({"n_lines": F.size(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))).cast("bigint"),
                               "n_dropped": F.size(gone).cast("bigint"),
                               "text": F.when(F.size(gone) > 0, kept).otherwise(F.col("text"))})
                 .drop("_id", "_tag", "_gone"))
