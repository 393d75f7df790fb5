"""Near-duplicate documents and lines, against comparisons of all pairs on small tables."""

import os
import random
from collections import Counter, defaultdict

import pytest

from shipflow.llm import fuzzy_lines, near_documents
from shipflow.llm.common import connected, shared_root


def components(size, pairs):
    root = list(range(size))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(size)]


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0


def test_connected(spark):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(0, 200)] + [(rng.randrange(300, 900), rng.randrange(300, 900)) for _ in range(300)] + [(7, 7)]
    got = {r["id"]: r["component"] for r in connected(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    want = components(900, pairs)
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert got == {x: want[x] for x in linked}
    assert connected(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def word_sets(texts, n=5):
    for t in texts:
        w = (t or "").lower().split()
        yield {tuple(w[i:i + min(n, len(w))]) for i in range(len(w) - min(n, len(w)) + 1)} if w else set()


def check_documents(spark, rows):
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id bigint, text string, node int")
    got = near_documents.near_documents(docs).collect()
    sets, texts = list(word_sets(t for _, t in rows)), [t or "" for _, t in rows]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if texts[i] == texts[j] or jaccard(sets[i], sets[j]) >= 0.8]
    of, degree = components(len(rows), pairs), Counter(x for p in pairs for x in p)
    first = defaultdict(list)
    for i, (d, _) in enumerate(rows):
        first[of[i]].append(d)
    least = {k: min((d for d in v if d is not None), default=None) for k, v in first.items()}
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r["doc_id"], r["class_id"], r["n_links"]) for r in got), key=key) == sorted(
        ((d, least[of[i]], degree[i]) for i, (d, _) in enumerate(rows)), key=key)
    kept = near_documents.drop_near_documents(docs)
    assert kept.columns == docs.columns and kept.count() == len(first)
    return pairs


def variants(rng, words, changes, copies):
    """Made-up copies of a text with a few words replaced in each."""
    for _ in range(copies):
        w = list(words)
        for _ in range(rng.randrange(changes + 1)):
            w[rng.randrange(len(w))] = f"new{rng.randrange(10 ** 6)}"
        yield " ".join(w)


def test_documents_of_large_groups_and_odd_texts(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "one", "One", "a b c", "a b c d e", "z " * 9000, "z " * 20, "日本 語"]
    for size, copies in ((200, 450), (120, 30), (40, 5)):
        texts += variants(rng, [f"w{rng.randrange(10 ** 6)}" for _ in range(size)], 4, copies)
    rows = [(i, t) for i, t in enumerate(texts)] + [(500, texts[100]), (500, texts[100]), (None, "alone"), (None, "a b c")]
    assert len(check_documents(spark, rows)) > 10_000
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_documents.near_documents(empty).count() == near_documents.drop_near_documents(empty).count() == 0


def test_near_documents_of_a_table(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text").collect()
    assert check_documents(spark, [tuple(r) for r in rows])


def kept_lines(rows):
    """Per row, the positions of the lines that stay, and the similar pairs of different lines."""
    lines = [(d is not None, d or 0, i, row, x) for row, (d, t) in enumerate(rows) for i, x in enumerate((t or "").split("\n")) if x.strip()]
    lines.sort()
    different = list(dict.fromkeys(x for *_, x in lines))
    sets = [{x[i:i + 8] for i in range(len(x) - 7)} for x in different]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and jaccard(sets[i], sets[j]) >= 0.8]
    of = dict(zip(different, components(len(sets), pairs)))
    seen, stay = set(), defaultdict(list)
    for _, _, i, row, x in lines:
        if of[x] not in seen:
            seen.add(of[x])
            stay[row].append(x)
    return stay, pairs


def test_similar_lines(spark):
    rng = random.Random(2)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(70))
    texts = [None, "", "short", "short\nshort\nsho", " \n\t\n", "x" * 5000 + "\n" + "x" * 4000]
    for _ in range(12):
        texts.append("\n".join(variants(rng, line().split(), 2, rng.randrange(1, 25))))
    rows = list(enumerate(texts)) + [(None, texts[-1].split("\n")[0])]
    docs = spark.createDataFrame([(d, t, "s") for d, t in rows], "doc_id bigint, text string, at string")
    got = {r["doc_id"]: [x for x in (r["text"] or "").split("\n") if x.strip()] for r in fuzzy_lines.drop_similar_lines(docs).collect()}
    stay, pairs = kept_lines(rows)
    want = {d: stay[i] for i, (d, _) in enumerate(rows)}
    extra = [x for d in want for x in got[d] if x not in want[d]]
    assert len(pairs) > 500 and len(extra) <= 2, (len(extra), sum(map(len, want.values())))
    assert all(x in got[d] for d in want for x in want[d])
    assert fuzzy_lines.drop_similar_lines(docs.limit(0)).count() == 0


def dropped_of_pairs(spark, pairs):
    """How many pairs of similar lines keep only their first line."""
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(x for pair in pairs for x in pair)], "doc_id bigint, text string")
    gone = {r["doc_id"] for r in fuzzy_lines.drop_similar_lines(docs).where("n_dropped = 1").collect()}
    assert all(i % 2 for i in gone)
    return len(gone)


def test_lines_around_a_common_passage_need_few_exact_comparisons(spark, monkeypatch):
    """Lines made up for the test: all share a passage, and most pairs lie just below the threshold."""
    rng, counts, verified = random.Random(6), [], fuzzy_lines.verified
    text = lambda size: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
    common = text(370)
    docs = spark.createDataFrame([(i, common + text(rng.randrange(10, 120))) for i in range(600)], "doc_id bigint, text string")
    monkeypatch.setattr(fuzzy_lines, "verified", lambda pairs, *rest: counts.append(pairs.count()) or verified(pairs, *rest))
    found = {r["doc_id"]: r["text"] for r in fuzzy_lines.drop_similar_lines(docs).collect()}
    stay, _ = kept_lines([tuple(r) for r in docs.collect()])
    assert sum(x != "" for x in found.values()) == sum(map(len, stay.values()))
    assert sum(counts) < 600 * 20, counts


def test_first_comparisons_grow_with_a_group_and_not_with_its_square(spark):
    """All lines may be similar by their sketches, and none is linked yet."""
    words = [f"0L w{i}" for i in range(fuzzy_lines.WORDS)]
    for size in (500, 4000):
        lines = spark.range(size).withColumnRenamed("id", "line_id")
        held = lines.selectExpr("1L key", "line_id", "line_id component", f"{size}L n", "true failed")
        most = fuzzy_lines.PASSES[0]
        pairs = fuzzy_lines.open_pairs(held, lines.selectExpr("line_id", "100L size", *words), most, 0.8).count()
        assert 0 < pairs < 2 * most * size
    assert fuzzy_lines.PASSES[-1] is None


def test_later_passes_compare_only_new_pairs(spark):
    lines = spark.range(90).withColumnRenamed("id", "line_id")
    held = lines.selectExpr("1L key", "line_id", "line_id component", "90L n", "line_id % 3 > 0 failed")
    sketched = lines.selectExpr("line_id", "100L size", *[f"0L w{i}" for i in range(fuzzy_lines.WORDS)])
    passes = fuzzy_lines.PASSES
    found = [tuple(r) for done, most in zip((0, *passes), passes)
             for r in fuzzy_lines.open_pairs(held, sketched, most, 0.8, done).collect()]
    assert sorted(found) == [(a, b) for a in range(90) for b in range(a + 1, 90) if a % 3 or b % 3]


def test_bands_of_lines_are_made_in_one_shuffle_and_not_kept(spark):
    docs = spark.createDataFrame([(i, f"a line of some length, number {i}") for i in range(20)], "id bigint, text string")
    bands = fuzzy_lines.band_keys(docs.selectExpr("id line_id", "text line"))
    assert bands._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    folders = lambda: {f for f in os.listdir(shared_root(spark).removeprefix("file:")) if f.startswith(("line-bands", "line-leaders"))}
    before = folders()
    assert fuzzy_lines.drop_similar_lines(docs.selectExpr("id doc_id", "text")).count() == 20
    assert folders() == before


def test_lines_that_repeat_one_passage_from_different_starts(spark):
    rng = random.Random(3)
    pairs = []
    for size, times in [(400, 4), (400, 10), (1000, 30)] * 10:
        passage, start = "".join(rng.choices("abcdefgh ", k=size)), rng.randrange(100, size - 100)
        pairs.append((passage * times, (passage[start:] + passage[:start]) * times))
    assert dropped_of_pairs(spark, pairs) == len(pairs)


def test_lines_at_the_threshold(spark):
    """Each pair shares 160 of 200 shingles."""
    rng = random.Random(4)
    text = lambda size: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
    pairs = [(same + "a" + text(19), same + "b" + text(19)) for same in (text(167) for _ in range(400))]
    assert dropped_of_pairs(spark, pairs) == len(pairs)


def test_similar_lines_of_a_table(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    found = fuzzy_lines.drop_similar_lines(docs)
    assert set(found.columns) == {*docs.columns, "n_lines", "n_dropped"}
    stay, _ = kept_lines(rows)
    got = {r["doc_id"]: [x for x in r["text"].split("\n") if x.strip()] for r in found.collect()}
    wrong = [d for i, (d, _) in enumerate(rows) if got[d] != stay[i]]
    assert len(wrong) <= 0.01 * len(rows), wrong
