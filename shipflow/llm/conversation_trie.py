"""Prefix trie of conversations, built from the leaves by truncation peeling.

Conversations that begin with the same turns share these turns when they are trained on or served together. Sorted by
their turns, the conversations of a branch follow each other. Each branch is peeled from its greatest depth: its deepest
node hands its totals to the node without the last turn, where they merge with the conversations that end there. So one
pass finds every node and its totals, whatever the depth. Nodes at the ends of a task's share may have members in the
next one; only these go through a second, small pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .host_lines import words

#: Characters that stand for a turn in a path: 20 for 120 bits of a digest of role and text, 8 for the number of words.
STEP, WORDS = 28, 8
#: Conversation ids are joined in ranges of so many before a node's digest is taken over all of them.
ID_RANGE = 1 << 16
#: Stands for the smallest member of a node that has none yet.
NOBODY = (1 << 63) - 1


def turn_code(role: Column, text: Column) -> Column:
    """``STEP`` characters that are equal for equal turns and end in the number of words."""
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.base64(F.unhex(F.substring(digest, 1, 30))), F.lpad(F.hex(F.size(words(text))), WORDS, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and ``path``, the codes of its turns in a row; texts themselves are not moved.

    Null turn numbers come first; turns of equal number follow in the order of their codes.
    """
    code = turn_code(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    found = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", code.alias("code")).alias("at"))
    if conversations is not None:
        found = found.union(conversations.select("conv_id", F.lit(None)))
    return (found.where("conv_id IS NOT NULL").groupBy("conv_id")
                 .agg(F.array_join(F.transform(F.array_sort(F.collect_list("at")), lambda x: x["code"]), "").alias("path")))


class Node:
    """Totals of the conversations seen so far that begin with the same turns."""

    __slots__ = ("key", "parent", "conv_id", "totals", "ends")

    def __init__(self, key: bytes, parent: bytes | None):
        self.key, self.parent, self.conv_id, self.totals, self.ends = key, parent, NOBODY, [0, 0, 0, 0], None

    def merge(self, conv_id: int, totals: Iterable[int]) -> None:
        self.conv_id, self.totals = min(self.conv_id, conv_id), list(map(add, self.totals, totals))


def peel(rows: Iterator[tuple], shared_ends: bool) -> Iterator[tuple]:
    """Nodes of sorted (path, conv_id, n_convs, n_children, n_leaves, saved_tokens, ids, digest).

    With ``shared_ends``, nodes that rows before the first or after the last one may also belong to come out with their
    path and what is known of them so far.
    """
    branch, at, first = [Node(b"", None)], "", None

    def strip(depth: int, last: bool = False) -> Iterator[tuple]:
        while len(branch) > depth + 1 or (last and branch):
            node, path = branch.pop(), at[:STEP * (len(branch))]
            ends = node.ends.hexdigest() if hasattr(node.ends, "hexdigest") else node.ends
            if shared_ends and (last or len(path) < len(first) and first.startswith(path)):
                yield path, node.key, node.parent, len(branch), node.conv_id, *node.totals, ends
                continue
            n, children, leaves, saved = node.totals
            leaves, saved = leaves or 1, saved + (n - 1) * int(path[-WORDS:] or "0", 16)
            if branch:
                branch[-1].merge(node.conv_id, (n, 1, leaves, saved))
            yield None, node.key, node.parent, len(branch), node.conv_id, n, children, leaves, saved, ends

    for path, conv_id, *totals, ids, digest in rows:
        first = path if first is None else first
        depth = 0
        while depth < len(branch) - 1 and path.startswith(at[depth * STEP:(depth + 1) * STEP], depth * STEP):
            depth += 1
        yield from strip(depth)
        for i in range(depth * STEP, len(path), STEP):
            key = branch[-1].key
            branch.append(Node(hashlib.blake2b(key + path[i:i + STEP].encode(), digest_size=16).digest(), key))
        at, node = path, branch[-1]
        node.merge(conv_id, totals)
        if ids is None:
            node.ends = node.ends or digest
        elif node.ends:
            node.ends.update(b"," + ids.encode())
        else:
            node.ends = hashlib.sha256(ids.encode())
    if first is not None:
        yield from strip(0, last=True)


def peeled(sorted_rows: DataFrame, shared_ends: bool) -> DataFrame:
    """``peel`` applied to each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = peel((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), shared_ends)
        while rows := list(islice(nodes, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    numbers = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    schema = pa.schema([("path", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), *[(c, pa.int64()) for c in numbers],
                        ("ends_sha256", pa.string())])
    return sorted_rows.mapInArrow(run, f"path string, node binary, parent binary, {' bigint, '.join(numbers)} bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_range: int = ID_RANGE) -> DataFrame:
    """Nodes of the trie of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    A node is a different sequence of first turns; its members are the conversations that begin with it, and all
    begin with the root. ``conversations`` (conv_id) may name some that have no turns. Null roles and texts count as
    empty, repeated rows are turns of their own, and rows without conv_id belong to no conversation. No conversations
    give no nodes.

    Returns conv_id (smallest member), depth, parent_conv_id (the parent's conv_id, null for the root), n_convs,
    n_children, n_leaves (childless nodes of the subtree), saved_tokens (words that the subtree's members need not
    repeat) and ends_sha256 (SHA-256 of the conv_ids that end here, ascending and comma-joined). The turns of a node are
    the first ``depth`` ones of its conv_id.
    """
    none = F.lit(0).cast("bigint")
    ended = stored(conversation_paths(turns, conversations).groupBy("path", F.floor(F.col("conv_id") / id_range).alias("range")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")),
        "trie-ends")
    branches = ended.repartitionByRange("path").sortWithinPartitions("path", "range").select(
        "path", "conv_id", "n_convs", *[none.alias(c) for c in ("n_children", "n_leaves", "saved_tokens")], "ids",
        F.lit(None).cast("string").alias("ends_sha256"))
    found = stored(peeled(branches, shared_ends=True), "trie-nodes")
    shared = found.where("path IS NOT NULL").select(
        "path", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ids"), "ends_sha256")
    joined = stored(peeled(shared.repartition(1).sortWithinPartitions("path"), shared_ends=False), "trie-nodes")
    nodes = found.where("path IS NULL").union(joined)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
