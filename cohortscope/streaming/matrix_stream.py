"""Structured Streaming jobs over arriving matrix files.

Matrix files landing in a folder are read as a stream.  Each job keeps its state
in Spark's checkpoint (offsets and aggregation state), so a stopped query
resumes where it left off without losing or double-counting rows, and writes
its result table from ``foreachBatch``:

* counts per cohort: a stateful count per (cohort, subject), summarised per batch;
* cluster moments and t report: each micro-batch is scored like a batch job and
  folded into a versioned table of observation scores and per-set moments,
  keyed by batch id, so a replayed batch rewrites the same version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.cohorts import cohort_of
from cohortscope.operators.members import resolved_members
from cohortscope.operators.rows import MatrixLayout, data_rows
from cohortscope.operators.scoring import score_arrays
from cohortscope.operators.stats import MOMENT_COLUMNS, REPORT_COLUMNS, arm_moments, t_report
from cohortscope.plans.common import allow_list_arms, rows_in_arms
from cohortscope.plans.incremental import fold_partial_scores
from cohortscope.session import run_folder
from cohortscope.sources.store import VersionedTable, buckets_in
from cohortscope.sources.tables import MATRIX_SCHEMA, load_inputs

MATRIX_FILES = "expression_matrix*.parquet"


def read_matrix_stream(spark: SparkSession, folder: str, pattern: str = MATRIX_FILES,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Matrix tables in ``folder`` whose names match ``pattern``, as a stream.

    A table may be one file or a folder of part files.  All files that wait are taken in one
    batch, unless ``files_per_trigger`` limits them: every batch rewrites the stored scores of the
    subjects it meets, so a batch per file would rewrite them all once for each file.
    """
    stream = spark.readStream.schema(MATRIX_SCHEMA)
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def cohort_counts_stream(stream: DataFrame, layout: MatrixLayout) -> DataFrame:
    """Stateful count of data rows per (cohort, subject)."""
    rows = data_rows(stream, layout)
    return (rows.groupBy(cohort_of(F.col("diagnosis")).alias("cohort"), "subject_id")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def run_cohort_counts(spark: SparkSession, stream: DataFrame, layout: MatrixLayout,
                      output: str, checkpoint: str) -> DataFrame:
    """Keep ``output`` holding rows and distinct subjects per cohort."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("cohort")
         .agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
              F.count(F.lit(1)).alias("n_subjects"))
         .write.mode("overwrite").parquet(output))

    writer = cohort_counts_stream(stream, layout).writeStream.outputMode("complete").foreachBatch(publish)
    _run(writer, checkpoint)
    return spark.read.parquet(output)


def run_cluster_moments(spark: SparkSession, stream: DataFrame, layout: MatrixLayout,
                        members: DataFrame, state: str, checkpoint: str,
                        extra_keys: Sequence[str] = ()) -> VersionedTable:
    """Fold each batch of arriving rows into the stored scores, moments and t report.

    Each micro-batch is scored like a batch job and folded into version ``batch_id + 1`` of
    the store, built on the newest version before it; a batch replayed after a
    failure therefore rewrites the same version from the same base.
    """
    store = VersionedTable(spark, state)
    keys = (*extra_keys, "subject_id", "diagnosis")
    arm = allow_list_arms()

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        base = store.current(before=version)
        found = score_arrays(batch, members, keys=keys, width=layout.width)
        # Every pass over a batch reads its files again; without stored scores there is nothing to look up.
        touched = [] if base is None else buckets_in(batch)
        fold_partial_scores(store, base, version, found, touched, None, tuple(extra_keys))

    # A batch is read as the stream asks for it, so other rows and columns are left out here.
    rows = rows_in_arms(data_rows(stream, layout), arm).select(*keys, "cells")
    _run(rows.writeStream.foreachBatch(publish), checkpoint)
    return store


def _latest(store: VersionedTable, spark: SparkSession, part: str, *extra_keys: str) -> DataFrame:
    """The newest committed ``part`` (moments or report), empty before any batch."""
    current = store.current()
    if current is not None:
        return store.read(current, part)
    keys = "".join(f"{k} timestamp, " for k in extra_keys)
    none = spark.createDataFrame([], f"{keys}set_id bigint, arm string, score double")
    return (arm_moments if part == "moments" else t_report)(none, (*extra_keys, "set_id"))


_DAY_MICROS = 86_400_000_000
# 1970-01-01 was a Thursday: the first Monday 00:00 UTC is 4 days after the epoch.
_FIRST_MONDAY_MICROS = 4 * _DAY_MICROS


def utc_week_start(ts):
    """Monday 00:00 UTC of the week holding ``ts``, whatever the session time zone."""
    micros = F.unix_micros(ts)
    offset = F.pmod(micros - F.lit(_FIRST_MONDAY_MICROS), F.lit(7 * _DAY_MICROS))
    return F.timestamp_micros(micros - offset)


def _stream_setup(spark: SparkSession, folder: str, name: str):
    inputs = load_inputs(spark, folder)
    members = resolved_members(inputs.catalogue, inputs.header,
                               header_rows=len(inputs.layout.names))
    base = run_folder(spark, name)
    return inputs, members, base


def streaming_cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct subjects per cohort, maintained from the matrix stream."""
    inputs = load_inputs(spark, folder)
    base = run_folder(spark, "streaming_cohort_counts")
    stream = read_matrix_stream(spark, folder)
    return run_cohort_counts(spark, stream, inputs.layout, f"{base}/out", f"{base}/checkpoint")


def streaming_arm_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cluster arm counts, sums and sums of squares, maintained from the stream."""
    inputs, members, base = _stream_setup(spark, folder, "streaming_arm_moments")
    store = run_cluster_moments(spark, read_matrix_stream(spark, folder), inputs.layout, members,
                                f"{base}/state", f"{base}/checkpoint")
    return _latest(store, spark, "moments").select("set_id", *MOMENT_COLUMNS)


def streaming_cluster_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster t report, kept current from the matrix stream."""
    inputs, members, base = _stream_setup(spark, folder, "streaming_cluster_ranking")
    store = run_cluster_moments(spark, read_matrix_stream(spark, folder), inputs.layout, members,
                                f"{base}/state", f"{base}/checkpoint")
    return _latest(store, spark, "report").select(*REPORT_COLUMNS)


def weekly_cluster_t_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each cluster's t-score per sequencing week (Monday 00:00 UTC), from the
    stream; late rows fold into their week whenever they arrive."""
    inputs, members, base = _stream_setup(spark, folder, "weekly_cluster_t_scores")
    stream = read_matrix_stream(spark, folder).withColumn("week_start", utc_week_start(F.col("run_at")))
    store = run_cluster_moments(spark, stream, inputs.layout, members, f"{base}/state",
                                f"{base}/checkpoint", extra_keys=("week_start",))
    return _latest(store, spark, "report", "week_start").select("week_start", "set_id", "t_score", "n_case", "n_control")
