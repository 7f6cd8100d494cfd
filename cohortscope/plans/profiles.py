"""Jobs on whole profiles: outliers, batch drift, change over time and standardised scores.

Profiles stay rows of numbers as long as possible: a correction or a difference is applied
inside the cell array, and only then are the cells paired with clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.cohorts import CASE, CASE_CODES, CONTROL, CONTROL_CODES
from cohortscope.functions.values import finite_decimal
from cohortscope.operators.arrays import grouped_statistics, row_blocks
from cohortscope.operators.members import resolved_members
from cohortscope.operators.rows import data_rows
from cohortscope.operators.scoring import score_arrays
from cohortscope.operators.sizing import broadcast_bounded, spread
from cohortscope.operators.stats import REPORT_COLUMNS, ZERO_ROOT_RELATIVE, statistics_by_set
from cohortscope.plans.common import scored_profiles, scored_report
from cohortscope.plans.matrix_checks import REFERENCE_SUBJECT, batch_drift
from cohortscope.sources.sinks import written
from cohortscope.sources.tables import load_inputs

# Stages of the disease by diagnosis code; subjects with other codes have no stage.
STAGES = {"1": 0, "2": 1, "3": 1, "4": 2, "5": 2}


def _values(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The batch's cells as a matrix, NaN where missing."""
    return batch.column("cells").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)


def average_profile(rows: DataFrame, width: int) -> np.ndarray:
    """The mean present value at each place of ``rows`` (cells, numbers); each task sends one row of sums."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(width), np.zeros(width, dtype=np.int64)
        for batch in row_blocks(batches, width):
            values = _values(batch, width)
            total += np.nansum(values, axis=0)
            n += (~np.isnan(values)).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(width), "total": total, "n": n})

    sums = rows.select("cells").mapInArrow(add, "place long, total double, n long").groupBy("place").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean"))
    means = {r["place"]: r["mean"] for r in sums.collect()}  # as many rows as the matrix is wide
    return np.array([np.nan if means.get(i) is None else means[i] for i in range(width)], dtype=float)


def correlations(values: np.ndarray, averages: np.ndarray) -> list[float | None]:
    """Pearson correlation of each row's present values with their averages; None without spread in either."""
    here = ~np.isnan(values)
    n = here.sum(axis=1, keepdims=True)
    x, y = np.where(here, values, 0.0), np.where(here, averages, 0.0)
    x, y = (np.where(here, v - v.sum(axis=1, keepdims=True) / np.maximum(n, 1), 0.0) for v in (x, y))
    varied = np.ones(len(values), dtype=bool)
    for v in (np.where(here, values, np.nan), np.where(here, averages, np.nan)):
        varied &= np.fmax.reduce(v, axis=1, initial=-np.inf) > np.fmin.reduce(v, axis=1, initial=np.inf)
    root = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return [float(c) if ok else None for c, ok in zip((x * y).sum(axis=1) / np.where(varied, root, 1.0), varied, strict=True)]


def profile_outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile's correlation with the average one, and how many deviations that is off the usual.

    A failed or mixed-up sample has a ``deviation`` far below 0.  Null where a profile has fewer than
    two present values or no spread.
    """
    inputs = load_inputs(spark, folder)
    width = inputs.layout.width
    rows = spread(data_rows(inputs.matrix, inputs.layout)).withColumn("cells", F.transform("cells", finite_decimal))
    averages = spark.sparkContext.broadcast(average_profile(rows, width))
    about = ("subject_id", "diagnosis", "batch_id", "run_at")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, width):
            values = _values(batch, width)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, about), pa.array((~np.isnan(values)).sum(axis=1)),
                 pa.array(correlations(values, averages.value), pa.float64())], [*about, "n_values", "correlation"])

    found = written(spark, rows.select(*about, "cells").mapInArrow(
        compare, "subject_id string, diagnosis string, batch_id string, run_at timestamp, n_values long, correlation double"), "correlations")
    usual = found.agg(F.avg("correlation").alias("mean"), F.stddev_pop("correlation").alias("std")).first()
    deviation = (F.col("correlation") - F.lit(usual["mean"])) / F.lit(usual["std"]) if usual["std"] else F.lit(None)
    return found.withColumn("deviation", deviation.cast("double"))


def batch_adjusted_cluster_report(spark: SparkSession, folder: str, reference: str = REFERENCE_SUBJECT) -> DataFrame:
    """The cluster report after taking each sequencing batch's drift off all of its values.

    The drift is what the ``reference`` sample, which every batch measures again, has there above its
    overall mean; a batch without it is left as it is.
    """
    inputs = load_inputs(spark, folder)
    rows = data_rows(inputs.matrix, inputs.layout)
    drifts = broadcast_bounded(written(spark, batch_drift(rows, reference).select("batch_id", "drift"), "batch_drift"))
    # Only rows of the two arms are scored, so the join comes after dropping the others.
    scored = rows.where(F.col("diagnosis").isin(*CASE_CODES, *CONTROL_CODES)).join(drifts, "batch_id", "left")
    drift = F.coalesce("drift", F.lit(0.0))
    adjusted = scored.withColumn("cells", F.transform("cells", lambda c: finite_decimal(c) - drift))
    return scored_report(inputs, rows=adjusted).select(*REPORT_COLUMNS)


def subject_cluster_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation's score on every cluster, in deviations of the controls from the controls' mean."""
    inputs = load_inputs(spark, folder)

    def all_in(diagnosis: Column) -> Column:
        return F.when(diagnosis.isin(*CONTROL_CODES), F.lit(CONTROL)).otherwise(F.lit("other"))

    found = scored_profiles(inputs, all_in)
    stored = written(spark, found.rows.select("subject_id", "diagnosis", "arm", found.scores().alias("scores")), "all_scores")
    parts = grouped_statistics(stored.where(F.col("arm") == CONTROL), ("arm",), "scores", found.n_sets)
    controls = statistics_by_set(parts, found.sets, ("place", "set_id")).select("place", F.col("mean_control").alias("mean"), F.sqrt("var_control").alias("std"))
    scales = found.sets.join(controls, "place", "left")  # one row for each cluster
    spread_out = F.col("std") > ZERO_ROOT_RELATIVE * F.abs("mean")
    return stored.select("subject_id", "diagnosis", F.posexplode("scores").alias("place", "score")).join(F.broadcast(scales), "place").select(
        "subject_id", "diagnosis", "set_id", "score", F.when(spread_out, (F.col("score") - F.col("mean")) / F.col("std")).alias("z_score"))


def stage_changes(rows: DataFrame) -> DataFrame:
    """Per subject profiled at two times or more: its ``course`` and each cell's change from first to last.

    Only rows with a stage count.  The first and last are kept while rows are aggregated, so a subject with very
    many rows isn't gathered.  A change is 0 where either value is missing.
    """
    stage = F.create_map(*(F.lit(x) for pair in STAGES.items() for x in pair))[F.col("diagnosis")]
    staged = rows.where(F.col("diagnosis").isin(*STAGES)).select(
        "subject_id", F.struct("run_at", "loaded_at", "batch_id", stage.alias("stage"), "cells").alias("profile"))
    # Most subjects are profiled once; two narrow columns tell which ones are worth moving.
    again = staged.groupBy("subject_id").agg(F.min("profile.run_at").alias("first"), F.max("profile.run_at").alias("last")).where("first != last")
    ends = staged.join(broadcast_bounded(again.select("subject_id")), "subject_id", "left_semi").groupBy("subject_id").agg(
        F.min("profile").alias("first"), F.max("profile").alias("last")).where("first.run_at != last.run_at")
    before, after = F.col("first.stage"), F.col("last.stage")
    change = F.zip_with("first.cells", "last.cells", lambda a, b: F.coalesce(finite_decimal(b) - finite_decimal(a), F.lit(0.0)))
    return ends.select("subject_id", F.when(after > before, "advanced").when(after < before, "reverted").otherwise("stable").alias("course"),
                       change.alias("cells"))


def cluster_progression_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How cluster scores change within subjects, by whether their diagnosis advanced, stayed or reverted."""
    inputs = load_inputs(spark, folder)
    changes = stage_changes(data_rows(inputs.matrix, inputs.layout))
    members = resolved_members(inputs.catalogue, inputs.header, header_rows=len(inputs.layout.names))
    found = score_arrays(changes, members, keys=("subject_id", "course"), one_row_each=True)
    parts = grouped_statistics(found.rows.select("course", found.scores().alias("scores")), ("course",), "scores", found.n_sets)
    # Each course is summarised as an arm of its own.
    whole = statistics_by_set(parts.withColumn("arm", F.lit(CASE)), found.sets, ("set_id", "course"))
    stats = whole.select("set_id", "course", F.col("n_case").alias("n_subjects"), F.col("mean_case").alias("mean_change"), F.sqrt("var_case").alias("std_change"))
    differ = F.col("std_change") > ZERO_ROOT_RELATIVE * F.abs("mean_change")
    return stats.withColumn("t_score", F.when(differ, F.col("mean_change") * F.sqrt("n_subjects") / F.col("std_change")))
