"""Common beginnings of conversations, as a prefix tree.

Conversations that start with the same turns share them as nodes of a tree, and a
model that keeps its state at a node need not read those turns again.

A turn is written as a key of fixed width, so a conversation is a string of keys and
its beginnings are that string's prefixes. The strings are sorted over all partitions.
Each stretch of them (a shard) becomes a ternary search tree over the shard's own
numbering of keys. Only nodes on the first and last path of a shard can go on in
others; a last pass joins those, a few for each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .arrow import sent_if_small

#: Characters of a turn's key: a digest and the length of the text in bytes.
DIGEST, KEY = 32, 40
#: Characters of paths in one shard, and the most conversations in it.
SHARD, MEMBERS = 1 << 22, 1 << 16

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: What a shard writes: whole nodes, and parts of those that other shards may share.
_SHARD_ROW = f"{_NODE}, parent string, name string, task long, place long, key string, ends string"
_JOINED = f"{_NODE}, parent string, name string"


def turn_key(role: Column, text: Column) -> Column:
    """A string of KEY characters for a role and a text."""
    size = F.octet_length(text)
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(said.cast("binary")), F.lpad(F.hex(size), KEY - DIGEST, "0"))


def _text_bytes(key: str) -> int:
    return int(key[DIGEST:], 16) if key else 0


def _extend(name: str, key: str) -> str:
    """The name of a node from its parent's name and its own key."""
    return hashlib.md5((name + key).encode()).hexdigest()


class TernaryTree:
    """A ternary search tree over sequences of numbers.

    Each node has a number, links to nodes with smaller and larger ones at the same
    place (``low``, ``high``) and to the next place (``equal``). Node 0 stands for the
    empty sequence. ``above`` is the node of the place before, always an earlier one.
    """

    def __init__(self):
        self.number, self.depth, self.above = [-1], [0], [-1]
        self.low, self.equal, self.high = [-1], [-1], [-1]

    def insert(self, sequence: list[int]) -> int:
        """The node at which the sequence ends."""
        at = 0
        for number in sequence:
            links, holder, node = self.equal, at, self.equal[at]
            while node >= 0 and self.number[node] != number:
                links, holder = (self.low if number < self.number[node] else self.high), node
                node = links[node]
            if node < 0:
                node = links[holder] = len(self.number)
                self.number.append(number)
                self.depth.append(self.depth[at] + 1)
                self.above.append(at)
                for other in (self.low, self.equal, self.high):
                    other.append(-1)
            at = node
        return at


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1 so that each number halves the range it falls in."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def _shard_rows(paths: list[str], members: np.ndarray, task: int, place: int) -> list[tuple]:
    """The nodes of a shard of sorted ``paths``, those that others may share last;
    ``members`` holds their conversations, ascending among equal paths."""
    starts = [i for i, path in enumerate(paths) if not i or path != paths[i - 1]]
    ends = [*starts[1:], len(paths)]
    sequences = [[paths[i][j : j + KEY] for j in range(0, len(paths[i]), KEY)] for i in starts]
    keys = sorted({key for sequence in sequences for key in sequence})
    numbers = {key: number for number, key in enumerate(keys)}
    tree = TernaryTree()
    own: dict[int, np.ndarray] = {}
    for i in median_order(len(starts)):
        own[tree.insert([numbers[key] for key in sequences[i]])] = members[starts[i] : ends[i]]

    # Nodes that other shards may have as well, the first path from its top, then the last.
    shared: dict[int, str] = {}
    for sequence in (sequences[0], sequences[-1]):
        node, path = tree.insert([numbers[key] for key in sequence]), []
        while node >= 0:
            path.append(node)
            node = tree.above[node]
        for node in reversed(path):
            if node not in shared:
                shared[node] = _extend(shared[tree.above[node]], keys[tree.number[node]]) if node else ""

    size = len(tree.number)
    least, count = [None] * size, [0] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    # A node comes after the one above it, so going back meets all below a node first.
    for node in range(size - 1, -1, -1):
        above = tree.above[node]
        if node in own:
            count[node] += len(own[node])
            low = int(own[node][0])
            least[node] = low if least[node] is None else min(low, least[node])
        if node not in shared:
            leaves[node] = leaves[node] or 1
            saved[node] += (count[node] - 1) * _text_bytes(keys[tree.number[node]])
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        if above >= 0 and node not in shared:
            count[above] += count[node]
            least[above] = least[node] if least[above] is None else min(least[node], least[above])

    rows = []
    for node in (*(n for n in range(size) if n not in shared), *shared):
        above = tree.above[node]
        said = ",".join(map(str, own[node].tolist())) if node in own else ""
        measured = (least[node], tree.depth[node]), (count[node], children[node], leaves[node], saved[node])
        if node in shared:
            key = keys[tree.number[node]] if node else ""
            rows.append((*measured[0], None, *measured[1], None, None, shared[node], task, place + len(rows), key, said))
        else:
            parent, name = (None, shared[above]) if above in shared else (least[above], None)
            digest = hashlib.sha256(said.encode()).hexdigest()
            rows.append((*measured[0], parent, *measured[1], digest, name, None, task, place + len(rows), None, None))
    return rows


def _packed(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    kinds = [pa.int64() if kind == "long" else pa.string() for _, kind in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [name for name, _ in fields])


def _plant(most: int):
    """A tree for each shard, of up to ``most`` sorted rows (path, conv_id)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place, size = TaskContext.get().partitionId(), 0, 0
        paths: list[str] = []
        members: list[int] = []
        for batch in batches:
            for path, member in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if size >= SHARD or len(paths) >= most:
                    rows = _shard_rows(paths, np.array(members, np.int64), task, place)
                    yield _packed(rows, _SHARD_ROW)
                    place, size, paths, members = place + len(rows), 0, [], []
                paths.append(path)
                members.append(member)
                size += len(path)
        if paths:
            yield _packed(_shard_rows(paths, np.array(members, np.int64), task, place), _SHARD_ROW)

    return work


@dataclass
class _Open:
    """A node that shards still add to."""

    key: str
    name: str
    parent: str | None
    least: int | None = None
    count: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: object = field(default_factory=hashlib.sha256)
    empty: bool = True

    def add(self, least: int | None, count: int, children: int, leaves: int, saved: int) -> None:
        if least is not None:
            self.least = least if self.least is None else min(self.least, least)
        self.count += count
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def end(self, ids: str) -> None:
        if ids:
            self.ends.update(ids.encode() if self.empty else b"," + ids.encode())
            self.empty = False


def _join_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from their parts, which come in the order of the shards. Only the
    current path is held."""
    path: list[_Open] = []

    def close() -> tuple:
        depth, node = len(path) - 1, path.pop()
        node.leaves = node.leaves or 1
        node.saved += (node.count - 1) * _text_bytes(node.key)
        if path:
            path[-1].add(node.least, node.count, 1, node.leaves, node.saved)
        return node.least, depth, None, node.count, node.children, node.leaves, node.saved, node.ends.hexdigest(), node.parent, node.name

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            depth = row["depth"]
            if len(path) <= depth or path[depth].name != row["name"]:
                while len(path) > depth:
                    done.append(close())
                path.append(_Open(row["key"], row["name"], path[-1].name if path else None))
            node = path[depth]
            node.add(row["conv_id"], row["n_convs"], row["n_children"], row["n_leaves"], row["saved_tokens"])
            node.end(row["ends"])
        yield _packed(done, _JOINED)
    yield _packed([close() for _ in range(len(path))], _JOINED)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard: int = MEMBERS) -> DataFrame:
    """A row for each distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    (``conv_id``) names further ones, which may have no turns. A conversation is its
    rows in the order of ``turn``, nulls first, equal numbers by role and a hash of
    the text. Null roles and texts are empty. Repeated rows are turns of their own. Rows without a
    ``conv_id`` take no part, and other columns are ignored. Without conversations
    there is no row.

    ``conv_id`` is the smallest conversation that starts so and ``n_convs`` their
    number, ``depth`` the number of turns, ``parent_conv_id`` the ``conv_id`` of the
    beginning without the last turn, and ``n_children`` how many go on from here.
    ``n_leaves`` counts those below that nothing goes on from, itself included.
    ``saved_tokens`` are the bytes of text below, own last turn included, that need not
    be read again for all conversations but the first. ``ends_sha256`` is the digest of
    the conversations that end here, in order and joined by commas.

    A tree holds up to ``shard`` conversations. The keys of one conversation are held in
    one task, 40 bytes a turn.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), F.xxhash64(text).alias("tie"), turn_key(role, text).alias("key")).alias("said"),
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        said = said.unionByName(ids, allowMissingColumns=True)
    ordered = F.transform(F.array_sort(F.collect_list("said")), lambda s: s["key"])
    paths = cut_lineage(said.groupBy("conv_id").agg(F.array_join(ordered, "").alias("path")))

    shards = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("path", "conv_id")
    nodes = cut_lineage(shards.mapInArrow(_plant(shard), _SHARD_ROW))
    borders = nodes.where("name is not null").repartition(1).sortWithinPartitions("task", "place")
    joined = cut_lineage(borders.mapInArrow(_join_borders, _JOINED))

    names = [f.split()[0] for f in _NODE.split(", ")]
    nodes = nodes.where("name is null").select(*names, "parent").unionByName(joined.select(*names, "parent"))
    parents = joined.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    late = nodes.where("parent is not null").drop("parent_conv_id").join(sent_if_small(parents), "parent")
    return nodes.where("parent is null").select(names).unionByName(late.select(names))
