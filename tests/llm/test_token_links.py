"""Token alignment against both libraries on whole texts and a plain search for overlaps."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shipflow.llm import jobs, token_links

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

# Texts made up for the test: runs of white space of several kinds, separators, a space mark, special tokens, rare letters.
ODD_TEXTS = [None, "", " ", "  ", "a", "a ", "a  ", " a", "  a   b    c", "a\n\n  b \n c\n", "a\t  b\t c\x1c d\x1c  e\x85 f\xa0 g\xa0  h", "x▁y z",
             "<|endoftext|> hi <s>there</s> <unk>", "don't it's WE'LL 'tis", "日本語 한국어 😀😀 é", "x" * 5000, "\n", "\n a", "a\n", "a \n\n\n b",
             "!!\n?? ..\n.. \x00 \x0b  y", "same words here", "same words here", "𝔘𝔫𝔦 ﬁ Å  Å"]


def expected(docs):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    bytes_a = lambda i: bytes(byte_of[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for doc_id, text in docs:
        ids_a, ids_b, links, groups = [], [], [], []
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            data_a, data_b = list(map(bytes_a, ids_a)), list(map(bytes_b, ids_b))
            if not b"".join(data_a) == b"".join(data_b) == (" " + text).encode():
                ids_a, ids_b = [], []
        if ids_a:
            ends_a, ends_b = np.cumsum(list(map(len, data_a))).tolist(), np.cumsum(list(map(len, data_b))).tolist()
            both, i, j = set(ends_a) & set(ends_b), 0, 0
            for x, end in enumerate(ends_a):
                while ends_b[j] <= end - len(data_a[x]):
                    j += 1
                k = j
                while k < len(ends_b) and ends_b[k] - len(data_b[k]) < end:
                    links.append((ids_a[x], ids_b[k]))
                    k += 1
            group = lambda ids, ends: [[str(i) for i, e in zip(ids, ends) if lo < e <= hi] for lo, hi in zip([0, *sorted(both)], sorted(both))] \
                if len(ids) < 300 else slow_groups(ids, ends, both)
            groups = [f"{','.join(x)}|{','.join(y)}" for x, y in zip(group(ids_a, ends_a), group(ids_b, ends_b))]
        counts.update(links)
        found.append((doc_id, ids_a, ids_b, groups, links))
    top = {}
    for (_, y), n in counts.items():
        top[y] = max(top.get(y, 0), n)
    return [(doc_id, len(x), len(y), len(g), len(k), sum(counts[p] == top[p[1]] for p in k), sum(counts[p] for p in k),
             hashlib.sha256(";".join(g).encode()).hexdigest() if x else "") for doc_id, x, y, g, k in found]


def slow_groups(ids, ends, both):
    out = [[]]
    for i, end in zip(ids, ends):
        out[-1].append(str(i))
        if end in both:
            out.append([])
    return out[:-1]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_aligned_tokens(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()
    got = jobs.aligned_tokens(spark, f"{data_root}/{name}").select(COLUMNS).collect()
    assert Counter(map(tuple, got)) == Counter(expected(docs))


def test_odd_texts_in_small_blocks(spark):
    rows = [(i if i else None, t, 5) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_links int")
    want = Counter(expected([r[:2] for r in rows]))
    for size in (1, 50, token_links.BLOCK_LINKS):
        assert Counter(map(tuple, token_links.align_tokens(docs, block_links=size).select(COLUMNS).collect())) == want
    assert token_links.align_tokens(docs.limit(0)).count() == 0


def test_pair_counts_and_dense_bitmaps(spark):
    docs = spark.createDataFrame([(i, "red red blue" if i % 2 else "red") for i in range(200)], "doc_id bigint, text string").coalesce(1)
    counts = token_links.pair_counts(token_links.index_links(docs)).orderBy("n_links").collect()
    assert [(r.n_docs, r.n_links, r.best) for r in counts] == [(100, 100, True), (200, 300, True)]
    assert token_links.positions(3, token_links.bitmaps(np.array([1, 5, 6]), np.zeros(3, dtype=int), 8)[2][0]).tolist() == [1, 5, 6]
