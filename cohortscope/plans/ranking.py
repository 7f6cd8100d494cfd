"""Cluster rankings and reports: which gene clusters differ between arms.

All jobs score observations (one per subject and diagnosis) on every cluster,
summarise each arm and compare them with an unpooled two-sample t-score.  They
differ in which rows count, how arms are chosen and how missing values are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.cohorts import CASE_CODES, CONTROL_CODES, DENY_CODES, deny_list_arm
from cohortscope.operators.rows import data_rows, is_header_line, latest_rows, rejected_rows
from cohortscope.operators.stats import (REPORT_COLUMNS, Ranking, arm_moments, long_moments,
                                         top_k, top_k_per_group)
from cohortscope.operators.cells import melt_cells
from cohortscope.operators.members import header_features, member_tokens
from cohortscope.operators.sizing import broadcast_bounded, spread
from cohortscope.plans.common import allow_list_arms, arm_report, rows_in_arms, scored_observations, scored_report
from cohortscope.session import run_folder
from cohortscope.sources.sinks import write_table, written
from cohortscope.sources.tables import Inputs, load_inputs

UNKNOWN_ORGANISM = "unknown"


def cluster_ranking(inputs: Inputs, case_codes: Sequence[str] = CASE_CODES,
                    control_codes: Sequence[str] = CONTROL_CODES, strict: bool = False) -> Ranking:
    """The t report of every cluster, computed once to serve any number of k."""
    return Ranking(scored_report(inputs, allow_list_arms(case_codes, control_codes), strict=strict))


def rank_clusters_top_k(spark: SparkSession, folder: str, k: int = 10,
                        quarantine: str | None = None) -> DataFrame:
    """The k clusters most raised in Alzheimer's cases (4, 5) over controls (1).

    Rows the ranking leaves out (repeated header lines, wrong width) are written
    with their reason to ``quarantine`` (a fresh folder by default).
    """
    inputs = load_inputs(spark, folder)
    write_quarantine(spark, inputs, quarantine, "rank_clusters_top_k")
    return cluster_ranking(inputs).top(k).select("set_id", "t_score", "rank")


def top_cluster_reports(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k clusters most raised in cases, with both arms' means, counts and deviations."""
    return cluster_ranking(load_inputs(spark, folder)).top(k).select(*REPORT_COLUMNS, "rank")


def rank_clusters_from_csv(spark: SparkSession, matrix_path: str, catalogue_path: str, k: int = 10) -> DataFrame:
    """The k clusters most raised in cases with all seven statistics, from the two original files."""
    return top_cluster_reports(spark, (matrix_path, catalogue_path), k).select("rank", *REPORT_COLUMNS)


def rank_clusters_top_ks(spark: SparkSession, folder: str, ks: Sequence[int]) -> dict[int, DataFrame]:
    """Several top-k answers from one scoring pass."""
    ranking = cluster_ranking(load_inputs(spark, folder))
    return {k: ranking.top(k).select("set_id", "t_score", "rank") for k in ks}


def cluster_report(inputs: Inputs, strict: bool = False) -> DataFrame:
    return scored_report(inputs, strict=strict).select(*REPORT_COLUMNS)


def cluster_t_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every cluster's t-score with both arms' means, counts and deviations, written
    as a table to ``<output>/report`` (a fresh folder under the checkpoint folder
    by default), with the rows left out in ``<output>/quarantine``."""
    inputs = load_inputs(spark, folder)
    output = output or run_folder(spark, "cluster_t_report")
    write_quarantine(spark, inputs, f"{output}/quarantine")
    return written(spark, cluster_report(inputs), "cluster_t_report", f"{output}/report")


def write_quarantine(spark: SparkSession, inputs: Inputs, path: str | None = None,
                     name: str = "quarantine") -> str:
    """Write the rows kept out of the data (header lines, wrong width) with the reason."""
    path = path or run_folder(spark, f"{name}_quarantine")
    return write_table(rejected_rows(inputs.matrix, inputs.layout), path)


def t_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The unpooled two-sample t-score of every cluster, cases against controls."""
    return cluster_report(load_inputs(spark, folder)).select("set_id", "t_score")


def bottom_k_clusters(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k clusters most lowered in cases: lowest non-null t first."""
    report = cluster_report(load_inputs(spark, folder)).where(F.col("t_score").isNotNull())
    return top_k(report, k, descending=False).select("set_id", "t_score", "rank")


def rank_clusters_strict(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top k where an observation with any missing member value leaves the cluster's n."""
    ranking = cluster_ranking(load_inputs(spark, folder), strict=True)
    return ranking.top(k).select("set_id", "t_score", "n_case", "n_control", "rank")


def rank_clusters_deny_list(spark: SparkSession, folder: str, k: int = 10,
                            deny_codes: Sequence[str] = DENY_CODES,
                            control_codes: Sequence[str] = CONTROL_CODES) -> DataFrame:
    """The original ranking's arms: drop NA, 2, 3, 6; code 1 is control; any other
    text (' 4', '7', '', '4.0', ...) is a case."""
    inputs = load_inputs(spark, folder)
    report = scored_report(inputs, lambda d: deny_list_arm(d, deny_codes, control_codes))
    return Ranking(report).top(k).select("set_id", "t_score", "n_case", "n_control", "rank")


def rank_clusters_any_arms(spark: SparkSession, folder: str,
                           case_codes: Sequence[str] = ("2", "3"),
                           control_codes: Sequence[str] = ("1",), k: int = 10) -> DataFrame:
    """Rank clusters between any two disjoint groups of diagnosis codes."""
    ranking = cluster_ranking(load_inputs(spark, folder), case_codes, control_codes)
    return ranking.top(k).select("set_id", "t_score", "n_case", "n_control", "rank")


def rank_clusters_latest_profile(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Rank using only each subject's most recently loaded data row."""
    inputs = load_inputs(spark, folder)
    rows = data_rows(inputs.matrix, inputs.layout)
    latest = latest_rows(rows.select("subject_id", "diagnosis", "cells", "loaded_at",
                                     "run_at", "batch_id"), extra_counts=False)
    return Ranking(scored_report(inputs, rows=latest)).top(k).select("set_id", "t_score", "rank")


def rank_clusters_per_organism(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top k clusters within each catalogue organism (null organism is 'unknown')."""
    inputs = load_inputs(spark, folder)
    catalogue = inputs.catalogue.withColumn(
        "organism", F.coalesce(F.col("organism"), F.lit(UNKNOWN_ORGANISM)))
    report = scored_report(inputs, catalogue=catalogue, set_keys=("organism",))
    return top_k_per_group(report, "organism", k).select("organism", "set_id", "t_score", "rank")


def arm_moments_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster, in one pass: count, sum and sum of squares of scores per arm."""
    return arm_moments(scored_observations(load_inputs(spark, folder)))


def cohort_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum and sum of squares of scores per (cluster, arm), long form."""
    return long_moments(scored_observations(load_inputs(spark, folder)))


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (cluster, arm): n, mean and population variance of strict scores."""
    scores = scored_observations(load_inputs(spark, folder))
    s = F.col("strict_score")
    return (scores.groupBy("set_id", "arm")
            .agg(F.count(s).alias("n"), F.avg(s).alias("mean"), F.var_pop(s).alias("variance")))


def deny_list_scores(spark: SparkSession, folder: str, strict: bool) -> DataFrame:
    inputs = load_inputs(spark, folder)
    scores = scored_observations(inputs, lambda d: deny_list_arm(d))
    score = F.col("strict_score" if strict else "score").alias("score")
    return scores.select("set_id", "subject_id", "diagnosis", score)


def set_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept subject's score on each cluster (deny-list NA, 2, 3, 6; missing as 0)."""
    return deny_list_scores(spark, folder, strict=False)


def set_scores_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`set_scores`, but null when any summed member value is missing."""
    return deny_list_scores(spark, folder, strict=True)


def cluster_score_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every arm observation's score on every cluster, written as a reusable table."""
    scores = scored_observations(load_inputs(spark, folder)).select(
        "set_id", "subject_id", "diagnosis", "arm", "score", "missing_cells")
    return written(spark, scores, "cluster_score_table", output)


def cluster_report_lookup(spark: SparkSession, folder: str,
                          cluster_ids: Sequence[int] | None = None) -> DataFrame:
    """Statistics for requested cluster IDs, with strict scores; unknown IDs are kept
    as rows with ``found`` false and null statistics.

    The catalogue is restricted to the requested IDs before anything is scored.
    Without ``cluster_ids`` every catalogue ID is requested, plus one unknown ID.
    """
    inputs = load_inputs(spark, folder)
    requested = requested_ids(inputs, cluster_ids)
    catalogue = inputs.catalogue.join(
        requested.withColumnRenamed("set_id", "cluster_id"), "cluster_id", "left_semi")
    found = (catalogue.select(F.col("cluster_id").alias("set_id")).distinct()
             .withColumn("found", F.lit(True)))
    report = scored_report(inputs, catalogue=catalogue, strict=True)
    return (requested.join(found, "set_id", "left").join(report, "set_id", "left")
            .select(*REPORT_COLUMNS, F.coalesce("found", F.lit(False)).alias("found")))


# An ID no catalogue uses, added to the default request to show an unknown ID.
UNKNOWN_ID = -1


def requested_ids(inputs: Inputs, cluster_ids: Sequence[int] | None = None) -> DataFrame:
    """Distinct requested IDs as a one-column table (set_id).

    A given list is small user input; the default (every catalogue ID and
    ``UNKNOWN_ID``) is derived from the catalogue without passing through the driver.
    """
    if cluster_ids is not None:
        return inputs.spark.createDataFrame([(int(i),) for i in set(cluster_ids)], "set_id bigint")
    unknown = inputs.spark.createDataFrame([(UNKNOWN_ID,)], "set_id bigint")
    return (inputs.catalogue.select(F.col("cluster_id").alias("set_id"))
            .unionByName(unknown).distinct())


def feature_t_scores(spark: SparkSession, folder: str) -> DataFrame:
    """t-score of every single gene column, cases against controls.

    Genes are scored as clusters with one member each.
    """
    inputs = load_inputs(spark, folder)
    genes = header_features(inputs.header).select(F.col("position").alias("gene"), "position", F.lit(1).alias("weight"))
    keys, arms = ("subject_id", "diagnosis"), allow_list_arms()
    rows = rows_in_arms(data_rows(inputs.matrix, inputs.layout), arms).select(*keys, "cells")
    key_source = rows_in_arms(inputs.matrix.where(~is_header_line()).select(*keys), arms).select(*keys)
    stats = arm_report({"rows": rows, "members": genes, "keys": keys, "set_keys": ("gene",), "width": inputs.layout.width, "key_source": key_source},
                       arms).withColumnRenamed("gene", "position")
    features = broadcast_bounded(header_features(inputs.header))
    return (features.join(stats, "position", "left")
            .select("position", "feature_id", "t_score", "mean_case", "mean_control",
                    F.coalesce("n_case", F.lit(0)).cast("bigint").alias("n_case"),
                    F.coalesce("n_control", F.lit(0)).cast("bigint").alias("n_control")))


def approx_score_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of observation scores per (cluster, arm) in one bounded pass.

    ``percentile_approx`` keeps a fixed-size summary per group; with accuracy A a
    returned quartile's rank is within n / A of the exact one.
    """
    scores = scored_observations(load_inputs(spark, folder))
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (scores.groupBy("set_id", "arm").agg(F.count("score").alias("n"), q.alias("_q"))
            .select("set_id", "arm", "n", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def join_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of the kept subjects (deny-list NA, 2, 3, 6) paired with every
    listing of its gene in the catalogue, repeats kept; missing values read as 0."""
    inputs = load_inputs(spark, folder)
    rows = rows_in_arms(data_rows(inputs.matrix, inputs.layout), lambda d: deny_list_arm(d))
    cells = melt_cells(spread(rows.select("subject_id", "diagnosis", "cells")),
                       keep=("subject_id", "diagnosis"), layout=inputs.layout, with_raw=False)
    tokens = member_tokens(inputs.catalogue)
    features = broadcast_bounded(header_features(inputs.header))
    listings = broadcast_bounded(
        tokens.join(features, tokens["member"] == features["feature_id"], "inner")
        .select("set_id", "position"))
    return cells.join(listings, "position").select(
        "subject_id", "diagnosis", "set_id", "feature_id", "position",
        F.coalesce("value", F.lit(0.0)).alias("value"))
