"""The trie of conversations: which opening turns they share, and what sharing them saves.

Conversations are sorted by their turns and cut into shards of neighbours.  All that begin alike
are neighbours, so a node of the trie lies in one shard, unless the paths on both sides of a cut
pass through it.  Those splitter paths make the skeleton of the trie.  Its shape follows from how
many turns neighbouring splitters share, two numbers for each shard, which are broadcast.  A
shard finishes all nodes off the skeleton by itself and adds up its part of those on it; reducing
these parts finishes the skeleton.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortscope.llm.common import stored

#: Characters of a turn's digest in a path.
STEP = 32
#: Conversations in a shard, about; its nodes must fit in a task's memory.
SHARD = 20_000
#: Ids of conversations that are joined to one text before they are hashed.
RUN = 10_000

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, ``path``, the digests of its turns in order, and their texts' ``sizes``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    steps = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    # A collected list leaves out null steps; in a sorted one null turns come first.
    found = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return found.select(F.col("conv_id").cast("long"), F.array_join("steps.digest", "").alias("path"), F.col("steps.size").alias("sizes"))


def common(a: str, b: str) -> int:
    """The number of turns that two paths share at their beginning."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * STEP] == b[:middle * STEP] else (low, middle - 1)
    return low


@dataclass
class Skeleton:
    """The splitter paths' shape: per shard, the depth shared by its first path and the last one
    before it (-1 without one), and by its own first and last paths."""

    shards: list[int]
    shared: np.ndarray
    inner: np.ndarray

    def begins(self, shard: int, depth: int) -> int:
        """The first shard with the node that has this depth on ``shard``'s last path."""
        return int(np.flatnonzero(np.minimum(self.inner, self.shared)[:shard + 1] < depth)[-1])


def skeleton(sharded: DataFrame) -> Skeleton:
    """From the first and last path of each shard; only their numbers of shared turns reach the driver."""
    place = F.struct("path", "conv_id")
    ends = sharded.groupBy("shard").agg(F.min(place)["path"].alias("first"), F.max(place)["path"].alias("last"))
    pairs = ends.withColumn("before", F.lag("last").over(Window.orderBy("shard")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({
                "shard": b["shard"], "shared": [-1 if y is None else common(x, y) for x, y in zip(b["first"], b["before"], strict=True)],
                "inner": [common(x, y) for x, y in zip(b["first"], b["last"], strict=True)]})

    found = sorted(map(tuple, pairs.mapInPandas(compare, "shard int, shared long, inner long").collect()))
    shards, shared, inner = zip(*found, strict=True) if found else ((), (), ())
    return Skeleton(list(shards), np.array(shared, dtype=np.int64), np.array(inner, dtype=np.int64))


class Node:
    """Sums over the conversations and finished children below an open node."""

    __slots__ = ("size", "first", "conv", "convs", "children", "leaves", "saved", "below", "digest", "ends")

    def __init__(self, size: int, first: bool):
        self.size, self.first, self.conv = size, first, None
        self.convs = self.children = self.leaves = self.saved = 0
        self.below: list[tuple] = []  # finished children; they lack this node's conv_id
        self.ends: list[int] = []


_TYPES = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), **dict.fromkeys(COUNTS, pa.int64()), "ends_sha256": pa.string()}
_FINISHED = list(_TYPES)
_ROW = pa.schema(_TYPES | {"size": pa.int64(), "begins": pa.int32(), "run": pa.int64(), "ids": pa.string()})


def _joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def _values(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def grown(shard: int, rows: Iterator[tuple[int, str, list[int]]], cuts: Skeleton) -> Iterator[tuple]:
    """The rows (``_ROW``) of a shard's nodes, from its conversations in the order of path and id.

    Finished nodes have a parent_conv_id, or, where the parent is on the skeleton, the shard
    where that ``begins``.  Rows with a ``size`` are parts of skeleton nodes, rows with ``ids`` the
    conversations that end there.
    """
    before = int(cuts.shared[shard])
    after = int(cuts.shared[shard + 1]) if shard + 1 < len(cuts.shared) else -1
    nodes, last = [Node(0, True)], ""

    def close(at_end: bool) -> Iterator[tuple]:
        node, depth = nodes.pop(), len(nodes)
        begins = (cuts.begins(shard, depth) if at_end and depth <= after else
                  cuts.begins(shard - 1, depth) if node.first and depth <= before else None)
        if begins is not None:
            yield from ((*row, None, begins, None, None) for row in node.below)
            yield (node.conv, depth, None, node.convs, node.children, node.leaves, node.saved, None, node.size, begins, None, None)
            for at in range(0, len(node.ends), RUN):
                yield (None, depth, *[None] * 7, begins, (shard << 32) + at, _joined(node.ends[at:at + RUN]))
        else:
            yield from ((*row[:2], node.conv, *row[3:], None, None, None, None) for row in node.below)
            leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.size
            ends = hashlib.sha256(_joined(node.ends).encode()).hexdigest()
            done = (node.conv, depth, None, node.convs, node.children, leaves, saved, ends)
            if not nodes:
                yield (*done, None, None, None, None)
                return
            above = nodes[-1]
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved
            above.below.append(done)
        if nodes:
            above = nodes[-1]
            above.convs += node.convs
            above.conv = node.conv if above.conv is None else min(above.conv, node.conv)

    first = True
    for conv, path, sizes in rows:
        shared = common(path, last)
        while len(nodes) > shared + 1:
            yield from close(False)
        nodes += [Node(size, first) for size in sizes[shared:]]
        end = nodes[-1]
        end.conv = conv if end.conv is None else min(end.conv, conv)
        end.convs += 1
        end.ends.append(conv)
        last, first = path, False
    while nodes:
        yield from close(True)


def reduced(parts: list[Row], cuts: Skeleton) -> list[tuple]:
    """The skeleton's nodes from their summed parts, deepest first, each added to the one above it."""
    found = {(r.begins, r.depth): r for r in parts}
    sums = {key: [r.n_children, r.n_leaves, r.saved_tokens] for key, r in found.items()}
    rows = []
    for key in sorted(found, key=lambda k: -k[1]):
        (begins, depth), r, (children, leaves, saved) = key, found[key], sums[key]
        leaves, saved = leaves or 1, saved + (r.n_convs - 1) * r.size
        parent = None
        if depth:
            above = (cuts.begins(begins, depth - 1), depth - 1)
            sums[above] = [a + b for a, b in zip(sums[above], (1, leaves, saved), strict=True)]
            parent = found[above].conv_id
        rows.append((begins, depth, r.conv_id, parent, r.n_convs, children, leaves, saved))
    return rows


def trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """A row per distinct beginning of conversations, the empty one included.

    ``turns`` (conv_id, turn, role, text): null turns come first, turns of one number are in the
    order of their digests, and null roles and texts are empty.  Rows without conv_id are no
    conversation's.  ``conversations`` (conv_id) adds those without turns.  Other columns aren't looked
    at; without conversations there are no nodes.

    The node of ``conv_id`` and ``depth`` is the first ``depth`` turns of that conversation, the least of
    the ``n_convs`` that begin so.  ``saved_tokens``: bytes of text that needn't be read again in
    its subtree when beginnings are shared.  ``ends_sha256``: of the ids of those that end there.
    """
    spark = turns.sparkSession
    rows = stored(paths(turns, conversations), "paths")
    n = max(spark.sparkContext.defaultParallelism, -(-rows.count() // shard))
    sharded = stored(rows.repartitionByRange(n, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "shards")
    cuts = skeleton(sharded)
    shared = spark.sparkContext.broadcast(cuts)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {s: i for i, s in enumerate(shared.value.shards)}
        rows = groupby(_values(batches, "shard", "conv_id", "path", "sizes"), key=lambda r: r[0])
        yield from _batches((made for s, some in rows for made in grown(numbers[s], (r[1:] for r in some), shared.value)), _ROW)

    made = stored(sharded.repartition(n, "shard").sortWithinPartitions("shard", "path", "conv_id").mapInArrow(
        grow, from_arrow_schema(_ROW)), "nodes")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[tuple]:
            for node, runs in groupby(_values(batches, "begins", "depth", "ids"), key=lambda r: r[:2]):
                sha = hashlib.sha256(next(runs)[2].encode())
                for run in runs:
                    sha.update(f",{run[2]}".encode())
                yield (*node, sha.hexdigest())

        yield from _batches(nodes(), pa.schema([("begins", pa.int32()), ("depth", pa.int64()), ("ends_sha256", pa.string())]))

    ends = (made.where("ids is not null").select("begins", "depth", "run", "ids").repartition("begins", "depth")
            .sortWithinPartitions("begins", "depth", "run").mapInArrow(digest, "begins int, depth long, ends_sha256 string"))
    parts = made.where("size is not null").groupBy("begins", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("size").alias("size"), *[F.sum(c).alias(c) for c in COUNTS])
    # At most one path for each cut between shards.
    core = spark.createDataFrame(reduced(parts.collect(), cuts),
                                 f"begins int, depth long, conv_id long, parent_conv_id long, {', '.join(f'{c} long' for c in COUNTS)}")
    core = core.join(ends, ["begins", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    off = made.where("size is null and ids is null")
    above = F.broadcast(core.select("begins", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")))
    hung = off.where("begins is not null").join(above, ["begins", "depth"]).withColumn("parent_conv_id", F.col("above"))
    return off.where("begins is null").select(_FINISHED).unionByName(hung.select(_FINISHED)).unionByName(core.select(_FINISHED))
