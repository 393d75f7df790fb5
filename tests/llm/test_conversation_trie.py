"""The prefix trie against one built turn by turn in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

from shipflow.llm.conversation_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(x) for x in children[node]]
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return sum(x for x, _ in below) or 1, own + sum(x for _, x in below)

    for node, who in members.items():
        ends = ",".join(map(str, sorted(c for c in who if len(conversations[c]) == len(node))))
        yield (min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(children[node]), *totals(node),
               hashlib.sha256(ends.encode()).hexdigest())


def test_trie_of_odd_conversations(spark):
    # Turns made up for the test: shared beginnings, equal conversations, null roles and texts, repeated and unnumbered turns.
    said = {3: [("user", "hi there you"), ("bot", "a b  c\n d")], 1: [("user", "hi there you")], 9: [("user", "hi there you"), ("bot", "a b  c\n d")],
            70_000: [("user", "hi there you"), ("bot", "a b  c\n d")], 5: [("", ""), ("", "")], 6: [("", "")], 7: [("userh", "i there you")],
            8: [("x", "w " * 20_000)] * 4, 12: []}
    rows = [(c, None if c == 1 else i, r or None, t or None, 0) for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 0)], "conv_id bigint, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(12,), (3,)], "conv_id bigint")
    for id_range in (2, 1 << 16):
        got = prefix_trie(turns.repartition(7), ids, id_range)
        assert got.columns == COLUMNS and Counter(map(tuple, got.collect())) == Counter(expected(said))
    assert prefix_trie(turns.limit(0)).count() == 0


def test_deep_trie_over_many_tasks(spark):
    # Turns made up for the test: two conversations of 300 turns that part late, among many short ones.
    said = {i: [("u", f"t{j if j < 290 else i * j}") for j in range(300)] for i in (1, 2)}
    said |= {i: [("u", f"t{(i % 7) * (i % d or 1)} a b") for d in range(1, 2 + i % 5)] for i in range(3, 400)}
    rows = [(c, i, r, t) for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert Counter(map(tuple, prefix_trie(turns).collect())) == Counter(expected(said))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_trie_of_stored_conversations(spark, data_root):
    turns = spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet")
    said = defaultdict(dict)
    for r in turns.collect():
        said[r.conv_id][r.turn] = (r.role, r.text)
    want = expected({c: [t for _, t in sorted(turns.items())] for c, turns in said.items()})
    assert Counter(map(tuple, prefix_trie(turns).collect())) == Counter(want)
