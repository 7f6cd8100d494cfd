"""Best-fit packing of tokenised documents by a grouping genetic algorithm.

Documents become pieces of at most one sequence's length.  Whole-sequence pieces stand
alone; the others are dealt into blocks of bounded size, and several islands per block each
evolve a population of packings.  A crossover injects well-filled sequences of one parent
whole into the other, removes the sequences that held the same pieces, and puts the pieces
displaced by that back by best fit.  Between epochs each island passes its best packing on
to its neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import slices, stored, table
from cohortscope.llm.tokens import ByteTokens, once, tokenizer_file, with_checksums

CAPACITY = 2048
END = 0


def _pieces_of(definition, capacity: int):
    """Batches of (doc_id, text) to their pieces."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = once(ByteTokens, definition.value)
        for batch in batches:
            at = 0
            for part in slices(batch.column("text"), size=1 << 20):
                rows, found = [], []
                for row, text in enumerate(part.to_pylist()):
                    ids = tokens.ids(text or "")
                    found += [ids, [END]]
                    n = len(ids) + 1
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(at + row, piece, a, b - a) for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                row, piece, start, length = np.array(rows, dtype=np.int64).reshape(-1, 4).T
                ends = np.cumsum([0, *length], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found or [[]]).astype(np.int32)))],
                    ["doc_id", "piece", "start", "length", "ids"])
                at += len(part)

    return cut


class Packing:
    """Pieces' sequences (``of``) and the sequences' filled lengths."""

    def __init__(self, of: np.ndarray, lengths: np.ndarray):
        _, self.of = np.unique(of, return_inverse=True)
        self.filled = np.bincount(self.of, weights=lengths).astype(np.int64)

    def cost(self) -> float:
        """Number of sequences; between equals, less for one with fuller and emptier sequences."""
        share = self.filled / CAPACITY
        return len(self.filled) - float(np.mean(share * share)) if len(share) else 0.0


def best_fit(lengths: np.ndarray, order: np.ndarray, of: np.ndarray, filled: list[int], capacity: int) -> None:
    """Put the pieces in ``order`` each where it leaves least room; adds to ``of`` and ``filled``."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set where a sequence with room r exists
    for i, f in enumerate(filled):
        if f < capacity:
            room[capacity - f].append(i)
            free |= 1 << (capacity - f)
    for item in order.tolist():
        n = int(lengths[item])
        fits = free >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            at = room[r].pop()
            if not room[r]:
                free ^= 1 << r
        else:
            r, at = capacity, len(filled)
            filled.append(0)
        of[item] = at
        filled[at] += n
        if r > n:
            room[r - n].append(at)
            free |= 1 << (r - n)


def crossed(a: Packing, b: Packing, lengths: np.ndarray, capacity: int, chance: np.random.Generator) -> Packing:
    """Packing ``a`` with some of the fullest sequences of ``b`` in it."""
    fullest = np.argsort(-b.filled, kind="stable")[:max(1, len(b.filled) // 2)]
    chosen = np.zeros(len(b.filled), dtype=bool)
    chosen[chance.choice(fullest, max(1, len(fullest) // 4), replace=False)] = True
    injected = chosen[b.of]
    broken = np.zeros(len(a.filled), dtype=bool)
    broken[a.of[injected]] = True
    broken[np.argsort(a.filled, kind="stable")[:max(1, len(a.filled) // 50)]] = True  # the emptiest go as well
    displaced = np.flatnonzero(broken[a.of] & ~injected)
    of = a.of.copy()
    of[injected] = len(a.filled) + b.of[injected]
    of[displaced] = -1
    keep = np.flatnonzero(of >= 0)
    filled: list[int] = []
    if len(keep):
        _, of[keep] = np.unique(of[keep], return_inverse=True)
        filled = np.bincount(of[keep], weights=lengths[keep]).astype(int).tolist()
    best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], of, filled, capacity)
    return Packing(of, lengths)


def evolved(lengths: np.ndarray, elites: list[np.ndarray], seed: int, capacity: int = CAPACITY,
            population: int = 4, generations: int = 12) -> Packing:
    """The best packing after some generations, starting from ``elites`` and best fits in mixed orders."""
    chance = np.random.default_rng(seed)
    group = [Packing(x, lengths) for x in elites]
    least = -(-int(lengths.sum()) // capacity)
    while len(group) < population:
        blur = chance.uniform(1, 1 + 0.1 * len(group), len(lengths)) if group else 1.0
        of, filled = np.empty(len(lengths), dtype=np.int64), []
        best_fit(lengths, np.argsort(-lengths * blur, kind="stable"), of, filled, capacity)
        group.append(Packing(of, lengths))
    for _ in range(generations):
        group.sort(key=Packing.cost)
        if len(group[0].filled) <= least:
            break
        a, b = chance.choice(len(group), 2, replace=False)
        group[-1] = min(group[-1], crossed(group[a], group[b], lengths, capacity, chance), key=Packing.cost)
    return min(group, key=Packing.cost)


def packed(docs: DataFrame, definition: str, capacity: int = CAPACITY, block: int = 16_384,
           islands: int = 2, epochs: int = 2) -> DataFrame:
    """Pieces of all rows of ``docs`` (doc_id, text) with their token ids, sequence and place in it.

    ``definition``: the tokenizer's JSON text.  Every text gets the end id 0; null texts are
    empty, so just that.  A text longer than ``capacity`` is cut; only its first piece may be
    shorter.  ``block``: pieces packed together, which bounds a task's memory; each block ends
    with at most a few sequences that aren't full.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)["doc_id"]
    shared = spark.sparkContext.broadcast(definition)
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _pieces_of(shared, capacity), f"doc_id {kind}, piece int, start long, length long, ids array<int>")
        .withColumn("slot", F.monotonically_increasing_id()), "pieces")
    whole = pieces.where(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("slot"), "offset": F.lit(0).cast("long")}).drop("slot")
    rest = pieces.where(F.col("length") < capacity)
    # Only lengths are moved to be packed; the token ids join their places afterwards.
    parts = rest.select("slot", "length")
    blocks = -(-parts.count() // block) or 1
    parts = parts.withColumn("block", F.pmod(F.xxhash64("slot"), F.lit(blocks)).cast("int"))

    def evolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                lengths = np.sort(np.asarray(r.lengths, dtype=np.int64))
                best = evolved(lengths, [np.frombuffer(x, dtype=np.int32).astype(np.int64) for x in r.elites],
                               r.block * islands + r.island, capacity)
                yield pd.DataFrame({"block": [r.block], "island": [r.island], "lengths": [lengths],
                                    "best": [best.of.astype(np.int32).tobytes()], "cost": [best.cost()]})

    schema = "block int, island int, lengths array<long>, best binary, cost double"
    state = (parts.groupBy("block").agg(F.collect_list("length").alias("lengths"))
             .select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "lengths",
                     F.array().cast("array<binary>").alias("elites")))
    for epoch in range(epochs):
        done = stored(state.repartition(min(blocks * islands, 4096), "block", "island").mapInPandas(evolve, schema), "packings")
        passed = done.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("best").alias("guest"))
        state = done.join(passed, ["block", "island"]).select("block", "island", "lengths",
                                                              F.array("best", "guest").alias("elites"))
    best = done.groupBy("block").agg(F.min_by("best", F.struct("cost", "island")).alias("best"))

    def place(items: pd.DataFrame, best: pd.DataFrame) -> pd.DataFrame:
        # Packings are of lengths in ascending order; pieces of one length are alike.
        items = items.sort_values("length", kind="stable")
        of = np.frombuffer(best["best"].iloc[0], dtype=np.int32).astype(np.int64)
        items["sequence_id"] = items["block"].astype(np.int64) * 2**32 + of
        items["offset"] = items.groupby("sequence_id")["length"].cumsum() - items["length"]
        return items[["slot", "sequence_id", "offset"]]

    placed = parts.groupBy("block").cogroup(best.groupBy("block")).applyInPandas(
        place, "slot long, sequence_id long, offset long")
    return whole.unionByName(rest.join(placed, "slot").drop("slot"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's pieces, packed into sequences of 2,048 tokens, with a checksum of their token ids."""
    return with_checksums(packed(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_folder)))
