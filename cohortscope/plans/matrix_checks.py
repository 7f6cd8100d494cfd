"""Jobs over the raw matrix rows: filters, cohort labels and data-quality audits.

None of these melts more than it needs: per-row figures (width, value counts)
come from array functions on the row itself, and only the per-column audits
explode cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.functions.cohorts import (AS_CODED_COHORT_CODES, CONTROL_CODES, DENY_CODES,
                                           DOCUMENTED_CODES, cohort_of, deny_list_arm)
from cohortscope.functions.values import finite_decimal, is_padded, whole_number
from cohortscope.operators.cells import melt_cells
from cohortscope.operators.members import header_features
from cohortscope.operators.rows import (data_rows, distinct_rows, drop_header_rows as drop_headers,
                                        is_header_line, latest_rows, width_mismatches)
from cohortscope.operators.sizing import broadcast_bounded, spread
from cohortscope.sources.tables import MATRIX_COLUMNS, load_inputs

REFERENCE_SUBJECT = "REF_POOL"


def _data(spark: SparkSession, folder: str):
    inputs = load_inputs(spark, folder)
    return inputs, data_rows(inputs.matrix, inputs.layout)


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row except exact repeats of the header line."""
    inputs = load_inputs(spark, folder)
    return drop_headers(inputs.matrix, inputs.layout)


def exclude_codes(spark: SparkSession, folder: str,
                  deny_codes: Sequence[str] = DENY_CODES) -> DataFrame:
    """Data rows whose diagnosis text is not exactly on the deny-list."""
    _, rows = _data(spark, folder)
    return rows.where(~F.coalesce(F.col("diagnosis").isin(list(deny_codes)), F.lit(False)))


def select_cohort(spark: SparkSession, folder: str,
                  allow_codes: Sequence[str] = ("4", "5")) -> DataFrame:
    """Data rows whose diagnosis text exactly equals a code on the allow-list."""
    _, rows = _data(spark, folder)
    return rows.where(F.col("diagnosis").isin(list(allow_codes)))


def assign_cohort(spark: SparkSession, folder: str, mapping=None) -> DataFrame:
    """Each data row labelled with exactly one of nci, mci, ad, other."""
    _, rows = _data(spark, folder)
    cohort = cohort_of(F.col("diagnosis")) if mapping is None else cohort_of(F.col("diagnosis"), mapping)
    return rows.select("subject_id", "diagnosis", "loaded_at", cohort.alias("cohort"))


def assign_arm(spark: SparkSession, folder: str, deny_codes: Sequence[str] = DENY_CODES,
               control_codes: Sequence[str] = CONTROL_CODES) -> DataFrame:
    """After the deny-list, code 1 is control and every other text a case."""
    _, rows = _data(spark, folder)
    arm = deny_list_arm(F.col("diagnosis"), deny_codes, control_codes)
    return (rows.select("subject_id", "diagnosis", "loaded_at", arm.alias("arm"))
            .where(F.col("arm").isNotNull()))


def cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows and distinct subjects per diagnosis cohort."""
    _, rows = _data(spark, folder)
    return (rows.groupBy(cohort_of(F.col("diagnosis")).alias("cohort"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("subject_id").alias("n_subjects")))


def approx_distinct_subjects(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and an estimate of distinct subjects per cohort and batch.

    HyperLogLog++ with relative standard deviation ``rsd``; its state is a fixed
    few kilobytes per group whatever the number of subjects.
    """
    _, rows = _data(spark, folder)
    return (rows.groupBy(cohort_of(F.col("diagnosis")).alias("cohort"), "batch_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("subject_id", rsd).alias("n_subjects_est")))


def cohort_export_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects per cohort under the original export's split (code 5 in other)."""
    _, rows = _data(spark, folder)
    return (rows.groupBy(cohort_of(F.col("diagnosis"), AS_CODED_COHORT_CODES).alias("cohort"),
                         "subject_id", "diagnosis")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def diagnosis_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and subjects per raw diagnosis text, flagging undocumented codes."""
    _, rows = _data(spark, folder)
    return (rows.groupBy("diagnosis")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("subject_id").alias("n_subjects"))
            .withColumn("documented",
                        F.coalesce(F.col("diagnosis").isin(list(DOCUMENTED_CODES)), F.lit(False))))


def matrix_width_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Non-header rows whose cell count differs from the header's."""
    inputs = load_inputs(spark, folder)
    return width_mismatches(inputs.matrix, inputs.layout)


def duplicate_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical non-header rows loaded two or more times."""
    inputs = load_inputs(spark, folder)
    groups = distinct_rows(inputs.matrix.where(~is_header_line()))
    return (groups.where(F.col("copies") >= 2)
            .select("subject_id", "diagnosis", "batch_id", "run_at", "loaded_at", "copies"))


def dedupe_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct stored row, with how many copies were loaded."""
    inputs = load_inputs(spark, folder)
    return distinct_rows(inputs.matrix).select(*MATRIX_COLUMNS, "copies")


def late_arrival_audit(spark: SparkSession, folder: str, threshold_hours: float = 48.0) -> DataFrame:
    """Data rows loaded more than ``threshold_hours`` after they were sequenced."""
    _, rows = _data(spark, folder)
    delay = (F.unix_micros("loaded_at") - F.unix_micros("run_at")) / F.lit(3_600_000_000.0)
    return (rows.select("subject_id", "batch_id", "run_at", "loaded_at", delay.alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(float(threshold_hours))))


def subject_diagnosis_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects whose data rows carry two or more distinct diagnosis texts."""
    _, rows = _data(spark, folder)
    latest = F.max(F.struct("loaded_at", "run_at", "batch_id", "diagnosis"))
    return (rows.groupBy("subject_id")
            .agg(F.sort_array(F.collect_set("diagnosis")).alias("diagnoses"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"),
                 latest.alias("_latest"))
            .where(F.size("diagnoses") >= 2)
            .select("subject_id", "diagnoses", "n_rows", "first_loaded", "last_loaded",
                    F.col("_latest.diagnosis").alias("latest_diagnosis")))


def read_typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows as typed values: integer diagnosis code and double cells."""
    _, rows = _data(spark, folder)
    return rows.select("subject_id", whole_number(F.col("diagnosis")).alias("diagnosis_code"),
                       F.transform("cells", finite_decimal).alias("values"), "loaded_at")


def header_feature_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Header gene columns that repeat a name or are not numeric gene IDs."""
    inputs = load_inputs(spark, folder)
    numeric = F.col("name").rlike(r"^[0-9]+\z")
    return (inputs.header.where(F.col("position") >= 2).groupBy("name")
            .agg(F.sort_array(F.collect_list("position")).alias("positions"),
                 F.count(F.lit(1)).alias("n_positions"))
            .withColumn("numeric", F.coalesce(numeric, F.lit(False)))
            .where((F.col("n_positions") >= 2) | ~F.col("numeric")))


def cell_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per gene column: cells, missing values, and NA, empty or padded texts."""
    inputs, rows = _data(spark, folder)
    cells = melt_cells(spread(rows.select("cells")), keep=())
    raw = F.col("raw")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    stats = cells.groupBy("position").agg(
        F.count(F.lit(1)).alias("n_cells"), n(F.col("value").isNull()).alias("n_missing"),
        n(raw == "NA").alias("n_na"), n(raw == "").alias("n_empty"),
        n(is_padded(raw)).alias("n_padded"))
    features = broadcast_bounded(header_features(inputs.header))
    counts = ["n_cells", "n_missing", "n_na", "n_empty", "n_padded"]
    return features.join(stats, "position", "left").select(
        "position", "feature_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def feature_arm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort and gene column: present and missing counts, mean and deviation."""
    inputs, rows = _data(spark, folder)
    kept = spread(rows.select(cohort_of(F.col("diagnosis")).alias("cohort"), "cells"))
    cells = melt_cells(kept, keep=("cohort",), with_raw=False)
    stats = cells.groupBy("cohort", "position").agg(
        F.count("value").alias("n"), F.count(F.when(F.col("value").isNull(), 1)).alias("n_missing"),
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    return stats.withColumn("feature_id", inputs.layout.feature_at(F.col("position"))).select(
        "cohort", "position", "feature_id", "n", "n_missing", "mean", "std")


def reference_pool_batch_drift(spark: SparkSession, folder: str,
                               reference: str = REFERENCE_SUBJECT) -> DataFrame:
    """Mean measured value of the pooled reference sample per batch, and its drift
    from the sample's overall mean."""
    return batch_drift(_data(spark, folder)[1], reference)


def batch_drift(rows: DataFrame, reference: str = REFERENCE_SUBJECT) -> DataFrame:
    """The reference sample's values in each batch of ``rows``.  Per-row sums use array
    functions, so the reference rows are never melted."""
    values = F.transform("cells", finite_decimal)
    per_row = rows.where(F.col("subject_id") == reference).select(
        "batch_id", values.alias("v")).select(
        "batch_id",
        F.size(F.filter("v", lambda x: x.isNotNull())).alias("nv"),
        F.aggregate("v", F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))).alias("sv"))
    per_batch = per_row.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("nv").cast("bigint").alias("n_values"),
        F.sum("sv").alias("_sum"))
    everything = Window.partitionBy()
    overall = F.try_divide(F.sum("_sum").over(everything), F.sum("n_values").over(everything))
    mean = F.when(F.col("n_values") > 0, F.col("_sum") / F.col("n_values"))
    return per_batch.select("batch_id", "n_rows", "n_values", mean.alias("mean_value"),
                            (mean - overall).alias("drift"))


def subject_profiles(rows: DataFrame) -> DataFrame:
    """Per subject, its latest data row and how many data rows it has."""
    return latest_rows(rows.select(*MATRIX_COLUMNS)).select(
        "subject_id", "diagnosis", "cells", "batch_id", "run_at", "loaded_at",
        F.col("n_profiles").cast("bigint").alias("n_profiles"))
