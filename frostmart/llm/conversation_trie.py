"""Merge conversations that begin alike into one tree of turns.

Conversations of a training set often share their first turns, such as a
system prompt or the history before several answers. In a prefix tree each
distinct beginning is one node, so shared turns are read once, and the tree
tells how much that saves.

Conversations are ordered by their turns and dealt to range shards. A shard
numbers its distinct turns and keeps its conversations in a ternary search
tree of these numbers: a node has one link to turns with a smaller number, one
to those with a larger, and one to the turns that may follow. Inserting the
middle conversation first, then the middle of each half, keeps it balanced.

All below a node lies in one shard unless the node begins the first or last
conversation of the shard. These boundary nodes, at most two conversations per
shard, are merged afterwards.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from frostmart.llm.shared import sized, written

#: Turns in one shard, about. Its conversations and their tree take a few hundred bytes per turn.
SHARD_TURNS = 100_000

_ROOT = 1


class TurnTree:
    """Ternary search tree of numbered turns; node 0 is the root, before any turn.

    Every list has one entry per node. A node comes after its parent.
    """

    def __init__(self):
        self.turn, self.low, self.next, self.high = [-1], [0], [0], [0]
        self.parent, self.depth, self.size = [0], [0], [0]
        self.members, self.least = [0], [None]

    def insert(self, turns: list[int], sizes: list[int], members: int, least: int) -> int:
        """Add `members` equal conversations, the smallest id of which is `least`; their last node."""
        at = 0
        self._count(at, members, least)
        for turn, size in zip(turns, sizes):
            holder, links, node = at, self.next, self.next[at]
            while node and self.turn[node] != turn:
                holder, links = node, self.low if turn < self.turn[node] else self.high
                node = links[node]
            if not node:
                node = links[holder] = len(self.turn)
                for column, value in (
                    (self.turn, turn), (self.low, 0), (self.next, 0), (self.high, 0), (self.parent, at),
                    (self.depth, self.depth[at] + 1), (self.size, size), (self.members, 0), (self.least, None),
                ):
                    column.append(value)
            at = node
            self._count(at, members, least)
        return at

    def _count(self, node: int, members: int, least: int) -> None:
        self.members[node] += members
        if self.least[node] is None or least < self.least[node]:
            self.least[node] = least

    def path(self, last: int) -> list[int]:
        """The nodes from the root to `last`."""
        found = [last]
        while found[-1]:
            found.append(self.parent[found[-1]])
        return found[::-1]

    def totals(self, boundary: dict[int, int]) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves below and savings below every node, itself included.

        Those in `boundary` get what their other nodes below add up to.
        """
        children, leaves, saved = ([0] * len(self.turn) for _ in range(3))
        for node in range(len(self.turn) - 1, -1, -1):
            if node in boundary:
                continue
            leaves[node] += children[node] == 0
            saved[node] += (self.members[node] - 1) * self.size[node]
            above = self.parent[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        return children, leaves, saved


def middle_first(n: int) -> Iterator[int]:
    """0 to n-1: the middle, then the middles of both halves, and so on."""
    parts = deque([(0, n)])
    while parts:
        first, end = parts.popleft()
        if first < end:
            middle = (first + end) // 2
            yield middle
            parts += (first, middle), (middle + 1, end)


_PART = (
    "path long, above long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, size long, first_end long, ends string, ends_sha256 string"
)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, whose rows come in order of turns and conv_id.

    Boundary nodes have a `path`, a hash of all turns up to them, and the ids
    of their `ends`, the conversations that end there; others have its digest.
    """
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    ids = table.column("conv_id").to_numpy()
    codes, sizes = (table.column(name).combine_chunks() for name in ("codes", "sizes"))
    first = codes.offsets.to_numpy() - codes.offsets[0].as_py()
    code, size = codes.flatten().to_numpy(), sizes.flatten().to_numpy().tolist()
    number, known = pd.factorize(code, sort=True)
    number = number.tolist()
    sequences, begins = [], []
    for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if not sequences or number[a:b] != sequences[-1][0]:
            sequences.append((number[a:b], size[a:b]))
            begins.append(row)
    begins.append(len(ids))
    tree, ends = TurnTree(), {}
    for i in middle_first(len(sequences)):
        own = ids[begins[i] : begins[i + 1]]
        ends[tree.insert(*sequences[i], len(own), int(own[0]))] = i
    boundary = {}
    for last in (0, len(sequences) - 1):
        path = _ROOT
        for node in tree.path(next(n for n, i in ends.items() if i == last)):
            if node:
                path = _followed(path, int(known[tree.turn[node]]))
            boundary[node] = path
    children, leaves, saved = tree.totals(boundary)
    found = []
    for node, above in enumerate(tree.parent):
        at = ends.get(node)
        own = ids[begins[at] : begins[at + 1]] if at is not None else ids[:0]
        text = ",".join(map(str, own.tolist()))
        inside = node not in boundary
        found.append((
            boundary.get(node), boundary.get(above) if node else None, tree.least[node], tree.depth[node],
            tree.least[above] if inside and above not in boundary else None, tree.members[node],
            children[node], leaves[node], saved[node], tree.size[node],
            int(own[0]) if len(own) else None, None if inside else text,
            sha256(text.encode()).hexdigest() if inside else None,
        ))
    names = [column.split()[0] for column in _PART.split(", ")]
    kinds = [pa.string() if column.endswith("string") else pa.int64() for column in _PART.split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], names=names)


def _followed(path: int, turn: int) -> int:
    """Hash of a path with one more turn."""
    return int.from_bytes(sha256(f"{path},{turn}".encode()).digest()[:8], "big", signed=True)


_MERGED = "path long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _merge_boundary(nodes: pa.Table) -> pa.Table:
    """Add up the boundary nodes, one row each, from the deepest to the root."""
    rows = {node["path"]: node for node in nodes.sort_by([("depth", "descending")]).to_pylist()}
    for path, node in rows.items():
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if path != _ROOT:
            above = rows[node["above"]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    for path, node in rows.items():
        node["parent_conv_id"] = None if path == _ROOT else rows[node["above"]]["conv_id"]
    return pa.Table.from_pylist(list(rows.values()), schema=pa.schema([(c.split()[0], pa.int64()) for c in _MERGED.split(", ")]))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's lists of ids, which come in order, as one list. Holds one list at a time."""
    path, digest = None, sha256()
    row = lambda: pa.RecordBatch.from_arrays([pa.array([path], pa.int64()), pa.array([digest.hexdigest()])], names=["path", "ends_sha256"])
    for batch in batches:
        for own, ends in zip(batch.column("path"), batch.column("ends")):
            if own.as_py() != path:
                if path is not None:
                    yield row()
                path, digest = own.as_py(), sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_buffer())
    if path is not None:
        yield row()


def _turn_code() -> Column:
    return F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of all conversations, the root included.

    `turns` has conv_id (a whole number), turn, role and text. A conversation is
    its turns ordered by `turn`, null first; turns of equal number are ordered by role and a hash
    of their text, and repeated rows are turns of their own. A null role
    or text counts as empty. Rows without a conv_id belong to no conversation.
    `conversations` may list further conv_ids, which have no turns. Other columns are not read.

    Columns, all long but the last: conv_id, the smallest of the conversations
    that begin with the node's turns; depth, its number of turns;
    parent_conv_id; n_convs, the number of these conversations; n_children;
    n_leaves, nodes without children at or below it; saved_tokens, bytes of text that sharing the
    nodes at or below it saves; ends_sha256, digest of the sorted ids of the
    conversations that end here, joined by commas. Without conversations there is no node.

    Turns are compared by 64-bit hashes. One task holds the hashes of a
    conversation, not its texts. Very many equal conversations are dealt to several shards.
    """
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), _turn_code().alias("code"),
            F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"),
        ).alias("turn"),
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        narrow = narrow.unionByName(ids, allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn"))
    sequences = written(
        narrow.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", F.col("turns.code").alias("codes"), F.col("turns.size").alias("sizes")),
        "turn-sequences",
    )
    n_turns = sequences.agg(F.sum(F.size("codes"))).first()[0] or 0
    shards = n_turns // SHARD_TURNS + turns.sparkSession.sparkContext.defaultParallelism
    parts = written(
        sequences.repartitionByRange(shards, "codes", "conv_id").sortWithinPartitions("codes", "conv_id")
        .mapInArrow(_shard_nodes, _PART),
        "shard-nodes",
    )
    boundary = parts.where("path is not null")
    total = lambda *names: [F.sum(name).alias(name) for name in names]
    merged = (
        boundary.groupBy("path").agg(
            F.first("above").alias("above"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
            F.first("size").alias("size"), *total("n_convs", "n_children", "n_leaves", "saved_tokens"),
        )
        .withColumn("tree", F.lit(0)).groupBy("tree").applyInArrow(_merge_boundary, _MERGED)
    )
    digests = (
        boundary.where("first_end is not null").select("path", "first_end", "ends")
        .repartition("path").sortWithinPartitions("path", "first_end")
        .mapInArrow(_digest_ends, "path long, ends_sha256 string")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    outer = written(
        merged.join(digests, "path", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))),
        "boundary-nodes",
    )
    parents = outer.select(F.col("path").alias("above"), F.col("conv_id").alias("above_conv_id"))
    inner = (
        parts.where("path is null").join(sized(parents), "above", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    )
    return inner.select(*columns).unionByName(outer.select(*columns))
