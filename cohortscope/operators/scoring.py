"""Scores of subjects on clusters.

An observation is one (subject_id, diagnosis) pair; its score on a cluster is
the sum, over its data rows and the cluster's matched member positions (with
repeats), of the cell values.  A row stays one array of cells: its task picks the
members' cells of every set and adds them up, so each row gives one array of
scores.  Jobs that only need statistics take these arrays; scores become rows of their
own where a job returns them.  A membership too large for every task to hold is joined
to the single cells on position instead.

Two ways to bring an observation's partial sums together, chosen by what is
cheaper to move:

* **co-located**: rows are hash-partitioned by observation before scoring and sorted by
  it, so a task finishes one observation after another and only the (narrow) rows
  cross the network.  Observations holding more
  than a small share of all rows (found from a two-column count) are kept out of
  this path, so no task receives a hot subject whole.
* **two-phase**: rows stay where they are (spread round-robin if the scan is too
  coarse); each task adds up its rows' scores by observation, and those partial
  sums are shuffled.  Hot observations always take this path.

Co-locating pays when a row's cells take fewer bytes than its partials, one per
set.  An array of scores takes less room than a row for each score, so whole rows are
co-located only where the matrix is narrower than the number of sets, roughly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.operators.arrays import as_arrays, cell_numbers, elementwise_sums, equal_keys_added, row_blocks
from cohortscope.operators.cells import melt_cells
from cohortscope.operators.sizing import DEFAULT_BROADCAST_ROWS, spread

OBSERVATION_KEYS = ("subject_id", "diagnosis")

# Approximate shuffled bytes: one cell of a wide row, one partial (set, observation) row, one score in an array.
CELL_BYTES = 10
PARTIAL_BYTES = 50
SCORE_BYTES = 8

# Members' cells that are added up at once; few enough to stay in a core's cache.
PICKED_VALUES = 400_000

# An observation is hot when it holds more than 1 / (HOT_SHARE * cores) of the rows.
HOT_SHARE = 4


@dataclass(frozen=True)
class ScoreArrays:
    """One row per observation with its scores on every set, in the order of the sets' keys.

    ``rows``: the observation's keys and ``sums``, which holds the scores and then, if ``with_missing``, for each
    set how many of the summed values were missing.  ``sets``: each set's ``place`` in the arrays and its keys.
    """

    rows: DataFrame
    sets: DataFrame
    n_sets: int
    with_missing: bool

    def scores(self, strict: bool = False) -> Column:
        """The scores alone; with ``strict``, which needs ``with_missing``, null where a value was missing."""
        if not self.with_missing:
            if strict:
                raise ValueError("missing values were not counted")
            return F.col("sums")
        score, missing = (F.slice("sums", F.lit(first), F.lit(self.n_sets)) for first in (1, self.n_sets + 1))
        return F.zip_with(score, missing, lambda s, m: F.when(m == 0, s)) if strict else score


def membership_side(members: DataFrame, set_keys: Sequence[str]) -> tuple[DataFrame, int]:
    """The membership prepared for the join (broadcast when small enough) and the
    number of sets, from one counting pass."""
    stats = members.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct(*set_keys).alias("sets")).first()
    side = members.select(*set_keys, "position", "weight")
    side = F.broadcast(side) if stats["rows"] <= DEFAULT_BROADCAST_ROWS else side
    return side, stats["sets"]


def member_cells(rows: DataFrame, side: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Every cell of ``rows`` paired with every set listing its position.

    ``side`` is the prepared membership (see :func:`membership_side`).
    Output: ``keep``, set keys, position, weight, value.
    """
    cells = melt_cells(rows, keep=keep, with_raw=False)
    return cells.join(side, "position", "inner")


def _sum_scores(rows: DataFrame, side: DataFrame, keys: Sequence[str],
                set_keys: Sequence[str]) -> DataFrame:
    joined = member_cells(rows, side, keep=keys)
    weighted = F.col("value") * F.col("weight")
    missing = F.when(F.col("value").isNull(), F.col("weight")).otherwise(F.lit(0))
    agg = joined.groupBy(*set_keys, *keys).agg(
        F.coalesce(F.sum(weighted), F.lit(0.0)).alias("score"),
        F.sum(missing).cast("bigint").alias("missing_cells"),
    )
    return agg.withColumn(
        "strict_score", F.when(F.col("missing_cells") == 0, F.col("score")))


def hot_observations(keyed: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Observations holding more than 1 / (HOT_SHARE * cores) of the rows, or None without any.

    ``keyed`` only needs the key columns, so this reads two narrow columns, once.  At
    most HOT_SHARE * cores observations can pass the threshold, so only as many of the
    largest come to the driver, and the result is safe to broadcast.
    """
    spark = keyed.sparkSession
    most = HOT_SHARE * spark.sparkContext.defaultParallelism
    rows = Observation()
    largest = (keyed.observe(rows, F.count(F.lit(1)).alias("total")).groupBy(*keys).count()
               .orderBy(F.col("count").desc()).limit(most).collect())
    threshold = max(1, rows.get["total"] // most) if largest else 0
    hot = [tuple(r[k] for k in keys) for r in largest if r["count"] > threshold]
    return spark.createDataFrame(hot, keyed.select(*keys).schema) if hot else None


def every_task_can_hold(members: DataFrame) -> bool:
    return members.count() <= DEFAULT_BROADCAST_ROWS


def colocation_pays(width: int, n_sets: int, partial_bytes: int = PARTIAL_BYTES) -> bool:
    return width * CELL_BYTES < n_sets * partial_bytes


def member_sums(values: np.ndarray, places: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each row's weighted sums over the members of every set, whose ``places`` begin at ``starts``."""
    sums = np.empty((len(values), len(starts)))
    high = max(1, PICKED_VALUES // max(1, len(places)))
    for low in range(0, len(values), high):
        picked = np.ascontiguousarray(values[low:low + high].T)[places]
        picked *= weights
        sums[low:low + high] = np.add.reduceat(picked, starts, axis=0).T
    return sums


def observation_scores(rows: DataFrame, members: DataFrame,
                       keys: Sequence[str] = OBSERVATION_KEYS,
                       set_keys: Sequence[str] = ("set_id",),
                       width: int | None = None,
                       key_source: DataFrame | None = None) -> DataFrame:
    """Per set and observation: score (missing as 0), strict score, missing cells.

    * ``score``: sum of present values times member weight; missing counts as 0.
    * ``strict_score``: the same sum, but null when any of its values is missing.
    * ``missing_cells``: how many of the summed values were missing.

    With ``width`` (cells per row) the co-located path is used when it moves
    fewer bytes; ``key_source`` (the observation keys of a superset of ``rows``,
    cheap to read) serves to find hot observations.
    """
    key_source = key_source if key_source is not None else rows.select(*keys)
    if every_task_can_hold(members):
        return scores_as_rows(score_arrays(rows, members, keys, set_keys, width, key_source, with_missing=True), keys, set_keys)
    side, n_sets = membership_side(members, set_keys)
    if width is not None and colocation_pays(width, n_sets):
        return _colocated_scores(rows, side, keys, set_keys, key_source)
    return _sum_scores(spread(rows), side, keys, set_keys)


def split_by_observation(rows: DataFrame, keys: Sequence[str],
                         key_source: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Rows of ordinary observations hash-partitioned by observation, and the rows
    of hot observations (or None) spread round-robin for a two-phase aggregation.

    The hot keys are split off with broadcast semi/anti joins; their number is
    bounded by ``HOT_SHARE`` times the cores.
    """
    hot = hot_observations(key_source.select(*keys), keys)
    if hot is None:
        return rows.repartition(*keys), None
    cold = rows.join(F.broadcast(hot), list(keys), "left_anti").repartition(*keys)
    return cold, spread(rows.join(F.broadcast(hot), list(keys), "left_semi"))


def score_arrays(rows: DataFrame, members: DataFrame, keys: Sequence[str] = OBSERVATION_KEYS, set_keys: Sequence[str] = ("set_id",),
                 width: int | None = None, key_source: DataFrame | None = None, one_row_each: bool = False, with_missing: bool = False) -> ScoreArrays:
    """Scores from whole rows, for a membership that every task can hold.

    ``width`` and ``key_source`` are those of :func:`observation_scores`.  With ``one_row_each`` no two rows
    share an observation, and nothing moves.  ``with_missing`` also counts the missing values of every score.
    """
    listed = F.sort_array(F.collect_list(F.struct("position", "weight"))).alias("listed")
    sets = members.groupBy(*set_keys).agg(listed).orderBy(*set_keys).collect()
    places = np.array([m["position"] - 2 for s in sets for m in s["listed"]], dtype=np.int64)
    weights = np.array([m["weight"] for s in sets for m in s["listed"]], dtype=float)
    starts = np.cumsum([0, *(len(s["listed"]) for s in sets)])[:-1]
    shared = rows.sparkSession.sparkContext.broadcast((places, weights[:, None], starts))
    n_sets = len(sets)
    n_sums = 2 * n_sets if with_missing else n_sets

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, max(n_sums, width or 0)):
            cells = batch.column("cells")
            values = cell_numbers(cells, len(cells.flatten()) // len(cells))
            gaps = np.isnan(values)
            parts = [np.where(gaps, 0.0, values), gaps.astype(float)] if with_missing else [np.where(gaps, 0.0, values)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), as_arrays(np.hstack([member_sums(part, *shared.value) for part in parts]))], [*keys, "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return equal_keys_added(score(batches), keys, "sums", n_sums)

    def summed(part: DataFrame) -> DataFrame:
        schema = T.StructType([*part.select(*keys).schema.fields, T.StructField("sums", T.ArrayType(T.DoubleType()))])
        return part.select(*keys, "cells").mapInArrow(add, schema)

    if one_row_each:
        sums = summed(rows)
    elif width is not None and colocation_pays(width, n_sets, SCORE_BYTES):
        cold, hot = split_by_observation(rows, keys, key_source if key_source is not None else rows)
        sums = summed(cold.sortWithinPartitions(*keys))
        if hot is not None:
            sums = sums.unionByName(elementwise_sums(summed(hot), keys, "sums", n_sums, partly_added=True))
    else:
        sums = elementwise_sums(summed(spread(rows)), keys, "sums", n_sums, partly_added=True)
    placed = T.StructType([T.StructField("place", T.IntegerType()), *members.select(*set_keys).schema.fields])
    ids = rows.sparkSession.createDataFrame([(i, *(s[k] for k in set_keys)) for i, s in enumerate(sets)], placed)
    return ScoreArrays(sums, ids, n_sets, with_missing)


def scores_as_rows(found: ScoreArrays, keys: Sequence[str], set_keys: Sequence[str]) -> DataFrame:
    """The layout of :func:`observation_scores`."""
    n = found.n_sets
    pairs = F.arrays_zip(F.slice("sums", 1, n).alias("score"), F.slice("sums", n + 1, n).alias("missing"))
    scored = found.rows.select(*keys, F.posexplode(pairs).alias("place", "_sums")).join(F.broadcast(found.sets), "place")
    return scored.select(*set_keys, *keys, F.col("_sums.score").alias("score"), F.col("_sums.missing").cast("bigint").alias("missing_cells")).withColumn(
        "strict_score", F.when(F.col("missing_cells") == 0, F.col("score")))


def _colocated_scores(rows: DataFrame, side: DataFrame, keys: Sequence[str],
                      set_keys: Sequence[str], key_source: DataFrame) -> DataFrame:
    cold, hot = split_by_observation(rows, keys, key_source)
    scores = _sum_scores(cold, side, keys, set_keys)
    if hot is not None:
        scores = scores.unionByName(_sum_scores(hot, side, keys, set_keys))
    return scores
