"""Repeated passages of words and of bytes, against plain Python."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from shipflow.llm import anchors, jobs, passages, suffixes


def texts_with_repeats():
    """Made-up texts that share passages around the length limits, overlap themselves, or copy each other."""
    words = [f"w{i}é" for i in range(400)]
    line = lambda a, b: " ".join(words[a:b])
    return [line(0, 60), "x " + line(10, 30) + " y", "x " + line(10, 29) + " y", line(0, 60), None, "", " \t", "a " * 300, "a " * 70,
            "b c " * 40, line(100, 125) + " " + line(100, 125), line(90, 110) + "\n" + line(105, 130), line(0, 60).replace("w30é", "z"),
            "x" * 3000, "x" * 399, "x" * 400, line(0, 400) * 2, "é" * 500]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, id string")


def folder_texts(spark, data_root, name):
    rows = spark.read.parquet(os.path.join(data_root, name, "documents.parquet")).select("doc_id", "text").collect()
    return [(r["doc_id"], r["text"]) for r in rows]


def repeated_words(docs, window=20):
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    first = {}
    for d, w in split:
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            first[key] = min(first.get(key, (d, i)), (d, i))
    for d, w in split:
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < (d, i) for j in range(i, i + window)}
        yield d, len(w), len(gone), hashlib.sha256(" ".join(x for j, x in enumerate(w) if j not in gone).encode()).hexdigest()


def test_repeated_passages_of_odd_texts(spark):
    texts = texts_with_repeats()
    got = passages.remove_repeated_passages(documents(spark, texts)).collect()
    want = {d: x for d, *x in repeated_words(list(enumerate(texts)))}
    assert {r["doc_id"]: [r["n_words"], r["n_removed"], hashlib.sha256(r["text"].encode()).hexdigest()] for r in got} == want
    assert passages.remove_repeated_passages(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_passages_around_one_very_common_phrase(spark, crowd):
    """Made-up texts share a phrase of 8 words; what surrounds it is new, copied from the first text, or from a later one."""
    phrase, words = "all of it was gone by the morning", lambda n, k: " ".join(f"{n}x{i}" for i in range(k))
    texts = [f"{words(i % 40 if i % 3 else i, 15)} {phrase} {words(i % 25 if i % 4 else i, 15)}" for i in range(400)]
    docs = documents(spark, texts)
    spans = {r["id"]: r["spans"] for r in passages.repeated_spans(docs, crowd=crowd).collect()}
    for d, n, gone, _ in repeated_words(list(enumerate(texts))):
        assert passages.removed_mask(spans.get(d), n).sum() == gone
    assert len(spans) > 100


def test_passages_with_partly_equal_hashes_stay(spark):
    """The hashes of each pair of 20 words agree in their lower 5 bytes, and so do their anchors."""
    shared = "the harbour master wrote down every ship that came in before noon and then closed the heavy book"
    texts = [f"{shared} {end}" for end in ("a30 b666", "a366 b589", "a189 b1195", "a1303 b554", "a470 b1191", "a765 b1634")]
    got = passages.remove_repeated_passages(documents(spark, texts)).collect()
    assert sorted((r["n_removed"], r["text"]) for r in got) == sorted((0, t) for t in texts)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_repeated_passages(spark, data_root, name):
    got = jobs.repeated_passages(spark, os.path.join(data_root, name)).collect()
    assert sorted(map(tuple, got)) == sorted(repeated_words(folder_texts(spark, data_root, name)))


def repeated_bytes(docs, length=400):
    data, count = [(d, (t or "").encode()) for d, t in docs], Counter()
    for _, b in data:
        count.update(hash(b[i:i + length]) for i in range(len(b) - length + 1))
    for d, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if count[hash(b[i:i + length])] > 1:
                gone[i:i + length] = b"\1" * length
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        yield d, len(b), sum(gone), spans, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()


def test_anchors_of_joined_texts():
    """Each window's anchor is its first smallest hash, and no window lies across two texts."""
    texts = [t.encode() for t in ["ab" * 60, "", "x" * 99, "x" * 100, "y" * 130, "".join(chr(97 + i * i % 23) for i in range(700))]]
    got = {(of, w): (seed, at) for of, seed, at, first, last in zip(*(x.tolist() for x in anchors.joined_anchor_runs(texts, 100, 50)))
           for w in range(first, last + 1)}
    want = {}
    for of, text in enumerate(texts):
        hashes = anchors.run_hashes(np.frombuffer(text, dtype=np.uint8), 50).tolist()
        for w in range(len(text) - 99):
            seed = min(hashes[w:w + 51])
            want[of, w] = seed, hashes.index(seed, w)
    assert got == want


def test_members_of_a_small_group_are_compared_few_times():
    class Counted(bytes):
        def __getitem__(self, at):
            cuts.append(at)
            return bytes.__getitem__(self, at)

    cuts, head = [], suffixes.HEAD
    group = [(0, Counted(b"a" * 50 + b"c" * 150), 100, 1, 0), (head + 300, Counted(b"b" * 50 + b"c" * 150), 100, 2, 0)]
    assert list(suffixes.repeated_in_group(group, 400)) == [(1, 0, 50 << 32 | 500), (2, 0, 50 << 32 | 500)]
    assert len(cuts) < 20


def test_repeated_bytes_of_odd_texts(spark):
    texts = texts_with_repeats()
    got = suffixes.remove_repeated_bytes(documents(spark, texts), length=100).collect()
    want = {d: tuple(x) for d, *x in repeated_bytes(list(enumerate(texts)), 100)}
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in got} == want
    assert suffixes.remove_repeated_bytes(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_repeated_bytes(spark, data_root, name):
    got = jobs.repeated_bytes(spark, os.path.join(data_root, name)).collect()
    assert sorted(map(tuple, got)) == sorted(repeated_bytes(folder_texts(spark, data_root, name)))
