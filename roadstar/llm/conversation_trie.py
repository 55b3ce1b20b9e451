"""The tree of all beginnings that conversations have in common.

Conversations are sequences of turns, and every different sequence of first
turns is a node of a prefix tree. Its node counts tell how much of a corpus is
shared openings, and how many characters need not be processed twice.

Equal conversations are first counted as one. The rest are sorted by ranges, so
each part of the data holds a stretch of neighbours, and what two neighbours
share at their beginning is an edge. Taken in descending depth, the edges join
neighbours by union-find: each join makes or widens a branching node, and the
nodes above it, up to the next join, lie on one chain. Nodes on the first and
last conversation of a part may go on in the next part. They are told by a hash
of their turns, their counts are added up over all parts, and what the two
conversations at a border share is taken off once, since both parts counted it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.llm.tables import stored

JOINED_IDS = 4096
"""Ids written into one text at most before the texts of a conversation's copies are hashed in turn."""
NO_IDS = hashlib.sha256(b"").hexdigest()
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = "key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS)
_PART = f"{_NODE}, ends_sha256 string, part int, first binary, last binary"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """`conv_id` and its `turns`, from rows with `conv_id`, `turn`, `role` and `text`.

    Turns come in order of `turn`, null first; equal ones by role, then text.
    Null roles and texts are empty. Rows without a conversation are left out.
    """
    said = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    turns = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _hashes(*columns: Column | str) -> list[Column]:
    """Two independent hashes."""
    return [F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)]


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of equal conversations, in order, as comma-separated texts."""
    for batch in batches:
        low, high, ids = (c.to_numpy() for c in batch.columns)
        cuts = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])) if len(ids) else []
        begins = [b for a, e in zip(cuts, [*cuts[1:], len(ids)]) for b in range(a, e, JOINED_IDS)]
        texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(begins, [*begins[1:], len(ids)])]
        sizes = np.diff([*begins, len(ids)])
        at = np.array(begins, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (low[at], high[at], ids[at], sizes)] + [pa.array(texts, pa.string())],
                                         ["low", "high", "conv_id", "n", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest id, number of ids and digest of all ids of each group of equal conversations."""
    group, first, n, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for low, high, conv, some, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if group != (low, high):
                if group:
                    done.append((first, n, digest.hexdigest()))
                group, first, n, digest = (low, high), conv, 0, hashlib.sha256()
            digest.update(("," * (n > 0) + ids).encode())
            n += some
        yield _groups(done)
    if group:
        yield _groups([(first, n, digest.hexdigest())])


def _groups(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["conv_id", "n", "ends"])


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Turns at the beginning that two conversations share."""
    n = min(len(a), len(b))
    differ = np.flatnonzero((a[:n, :2] != b[:n, :2]).any(axis=1))
    return int(differ[0]) if len(differ) else n


def _prefix_keys(path: np.ndarray) -> list[bytes]:
    """A hash of the first 0, 1, 2 ... turns."""
    running = hashlib.blake2b(digest_size=16)
    keys = [running.digest()]
    for turn in path[:, :2]:
        running.update(turn.tobytes())
        keys.append(running.copy().digest())
    return keys


class Forest:
    """Prefix tree of a stretch of different conversations in order."""

    def __init__(self, paths: list[np.ndarray], convs: list[int], copies: list[int], ends: list[str]):
        self.paths, self.ends = paths, ends
        self.chars = [p[:, 2].tolist() for p in paths]
        # The state of each component, kept at its leftmost conversation: its topmost node so far.
        self.depth = [len(p) for p in paths]
        self.conv, self.copies = [*convs], [*copies]
        self.children, self.leaves, self.saved = ([0] * len(paths) for _ in range(3))
        self.below: list[list[int]] = [[] for _ in paths]
        self.last = list(range(len(paths)))
        self.nodes: list[tuple] = []
        self.parent: list[int] = []
        self.above = list(range(len(paths)))

    def find(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i

    def close(self, c: int) -> None:
        """Write down the topmost node of a component and go on with the one above it."""
        depth, node = self.depth[c], len(self.nodes)
        leaves = self.leaves[c] if self.children[c] else 1
        saved = self.saved[c] + (self.copies[c] - 1) * (self.chars[c][depth - 1] if depth else 0)
        # Sorted conversations begin with the shortest, so only the leftmost can end at this node.
        ends = self.ends[c] if depth == len(self.paths[c]) else NO_IDS
        border = c == 0 or self.last[c] == len(self.paths) - 1
        self.nodes.append((c, depth, self.conv[c], self.copies[c], self.children[c], leaves, saved, ends, border))
        self.parent.append(-1)
        for child in self.below[c]:
            self.parent[child] = node
        self.depth[c], self.children[c], self.leaves[c], self.saved[c], self.below[c] = depth - 1, 1, leaves, saved, [node]

    def join(self, a: int, b: int, depth: int) -> None:
        """Let two neighbouring components meet in the node at `depth`."""
        for c in (a, b):
            while self.depth[c] > depth:
                self.close(c)
        self.above[b] = a
        self.conv[a] = min(self.conv[a], self.conv[b])
        self.last[a] = self.last[b]
        for counts in (self.copies, self.children, self.leaves, self.saved):
            counts[a] += counts[b]
        few, many = sorted((self.below[a], self.below[b]), key=len)
        many.extend(few)
        self.below[a] = many

    def grow(self) -> None:
        shared = np.array([_common(a, b) for a, b in zip(self.paths, self.paths[1:])], np.int64)
        for edge in np.argsort(-shared, kind="stable").tolist():
            self.join(self.find(edge), self.find(edge + 1), int(shared[edge]))
        while self.depth[0] >= 0:
            self.close(0)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one part of the sorted conversations, and a row with its first and last one."""
    paths, convs, copies, ends = [], [], [], []
    for batch in batches:
        for path in batch.column(0):
            paths.append(path.values.to_numpy().reshape(-1, 3))
        for kept, column in zip((convs, copies, ends), batch.columns[1:]):
            kept.extend(column.to_pylist())
    if not paths:
        return
    forest = Forest(paths, convs, copies, ends)
    forest.grow()
    keys = {c: _prefix_keys(paths[c]) for c in {n[0] for n in forest.nodes if n[8]}}
    rows = []
    for (c, depth, conv, n, children, leaves, saved, sha, border), up in zip(forest.nodes, forest.parent):
        open_above = up >= 0 and forest.nodes[up][8]
        above = keys[forest.nodes[up][0]][depth - 1] if open_above else None
        rows.append((keys[c][depth] if border else None, above, conv, depth, forest.nodes[up][2] if up >= 0 and not open_above else None,
                     n, children, leaves, saved, sha, None, None, None))
    part = TaskContext.get().partitionId()
    rows.append((None,) * 10 + (part, paths[0].tobytes(), paths[-1].tobytes()))
    yield from _part_rows(rows)


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbouring parts have both counted, from the first and last conversation of each part in order."""
    before = None
    for batch in batches:
        for first, last in zip(*(c.to_pylist() for c in batch.columns)):
            first, last = (np.frombuffer(x, np.int64).reshape(-1, 3) for x in (first, last))
            if before is not None:
                shared = _common(before, first)
                keys, rows, chars = _prefix_keys(first[:shared]), [], 0
                for depth in range(shared, -1, -1):
                    chars += int(first[depth - 1, 2]) if depth else 0
                    # The last conversation of a part is no leaf if the next one continues it.
                    rows.append((keys[depth], None, None, depth, None, 0, -(depth < shared), -(len(before) == shared), chars, None, None, None, None))
                yield from _part_rows(rows)
            before = last


def _part_rows(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _PART.split(", ")]
    kinds = [{"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string(), "int": pa.int32()}[f.split()[1]] for f in _PART.split(", ")]
    for begin in range(0, len(rows), 10_000):
        some = rows[begin : begin + 10_000]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in some], k) for i, k in enumerate(kinds)], names)


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for every different beginning of the conversations, the empty one included.

    `conversations` has `conv_id` and `turns`, an array of (`role`, `text`), as
    `ordered_turns` makes it. Null roles and texts count as empty, null turns as
    no turns. Each row has `conv_id`, the smallest conversation that begins so;
    its `depth` in turns; `parent_conv_id` (null for the empty beginning);
    `n_convs`, the conversations that begin so; `n_children`, the different ways
    in which they go on; `n_leaves`, the ends without a continuation below it;
    `saved_tokens`, the characters of repeated turns from here on; and
    `ends_sha256`, the digest of the comma-separated ids that end here. A table
    without rows has no tree. Rows that share an id count as often as they occur;
    rows without one are left out. A conversation must fit into a task.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    steps = F.flatten(F.transform(F.coalesce("turns", F.array()), lambda t: F.array(
        *_hashes(role(t), text(t)), F.length(text(t)).cast("bigint"))))
    told = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), steps.alias("path"))
    low, high = _hashes("path")
    told = stored(told.select("conv_id", "path", low.alias("low"), high.alias("high")), "conversation-paths")

    # The copies of one conversation are spread over several tasks until their ids are joined.
    ids = told.select("low", "high", "conv_id").repartitionByRange("low", "high", "conv_id").sortWithinPartitions("low", "high", "conv_id")
    ids = ids.mapInArrow(_join_ids, "low bigint, high bigint, conv_id bigint, n bigint, ids string")
    groups = ids.repartition("low", "high").sortWithinPartitions("low", "high", "conv_id").mapInArrow(_digest_ids, "conv_id bigint, n bigint, ends string")
    different = told.select("conv_id", "path").dropDuplicates(["conv_id"]).join(groups, "conv_id").select("path", "conv_id", "n", "ends")
    different = stored(different, "different-conversations")
    parts = stored(different.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_nodes, _PART), "tree-parts")

    seams = parts.where("part is not null").select("part", "first", "last").repartition(1).sortWithinPartitions("part")
    seams = seams.select("first", "last").mapInArrow(_seams, _PART)
    shared = parts.where("key is not null").unionByName(seams).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in _COUNTS], F.min(F.nullif("ends_sha256", F.lit(NO_IDS))).alias("ends_sha256"))
    shared = stored(shared.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS))), "shared-nodes")

    inner = parts.where("key is null and part is null")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    tops = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    under = inner.where("parent_key is not null").drop("parent_conv_id").unionByName(shared, allowMissingColumns=True)
    return inner.where("parent_key is null").select(columns).unionByName(under.join(tops, "parent_key", "left").select(columns))
