"""Arm statistics, two-sample t-scores and rankings.

For a set with observation scores in two arms:

    t = (mean_case - mean_control) / sqrt(var_case / n_case + var_control / n_control)

with population variances (divide by n).  t is null when an arm is empty or the
root is 0.  Both arms are summarised in one aggregation with conditional
aggregates, so there is no self-join; ``var_pop`` merges central moments, which
stays exact where the mean-of-squares formula cancels (values near 1e9) or goes
negative (three copies of 0.1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.cohorts import CASE, CONTROL
from cohortscope.sources.sinks import written

REPORT_COLUMNS = ("set_id", "t_score", "mean_case", "mean_control",
                  "n_case", "n_control", "std_case", "std_control")
MOMENT_COLUMNS = ("n_control", "sum_control", "sumsq_control", "n_case", "sum_case", "sumsq_case")


def _in_arm(arm: str, score: str, arm_col: str) -> Column:
    return F.when(F.col(arm_col) == arm, F.col(score))


def arm_statistics(scores: DataFrame, group_keys: Sequence[str] = ("set_id",),
                   score: str = "score", arm_col: str = "arm") -> DataFrame:
    """Per group: n, mean and population variance of non-null scores in each arm."""
    case, control = _in_arm(CASE, score, arm_col), _in_arm(CONTROL, score, arm_col)
    return scores.groupBy(*group_keys).agg(
        F.count(case).alias("n_case"), F.avg(case).alias("mean_case"),
        F.var_pop(case).alias("var_case"),
        F.count(control).alias("n_control"), F.avg(control).alias("mean_control"),
        F.var_pop(control).alias("var_control"),
    )


# Equal scores added up in another order (for example across stream batches) differ in
# their last bits.  A standard error this small relative to the arm means is no more than that.
ZERO_ROOT_RELATIVE = 1e-13


def t_score(mean_case: Column, var_case: Column, n_case: Column,
            mean_control: Column, var_control: Column, n_control: Column,
            residue: float = ZERO_ROOT_RELATIVE) -> Column:
    """Unpooled two-sample t from population variances.

    Null when an arm is empty or the root is 0 (up to rounding residue, see
    ``ZERO_ROOT_RELATIVE``).  Variances taken as differences of sums need a larger ``residue``.
    """
    se2 = F.try_divide(var_case, n_case) + F.try_divide(var_control, n_control)
    root = F.sqrt(se2)
    t = F.try_divide(mean_case - mean_control, root)
    scale = F.abs(mean_case) + F.abs(mean_control)
    ok = ((n_case > 0) & (n_control > 0) & (root > 0)
          & (root > F.lit(residue) * scale) & ~F.isnan(t))
    return F.when(ok, t)


def with_t_score(stats: DataFrame) -> DataFrame:
    return stats.withColumn("t_score", t_score(
        F.col("mean_case"), F.col("var_case"), F.col("n_case"),
        F.col("mean_control"), F.col("var_control"), F.col("n_control")))


def t_report(scores: DataFrame, group_keys: Sequence[str] = ("set_id",),
             score: str = "score") -> DataFrame:
    """t with both arms' means, counts and population standard deviations."""
    return report_of(arm_statistics(scores, group_keys, score), group_keys)


def merged_statistics(parts: DataFrame, group_keys: Sequence[str] = ("set_id",)) -> DataFrame:
    """:func:`arm_statistics` of all observations from those of parts of them.

    An arm's variance is the parts' variances and the spread of their means around the arm's mean,
    so nothing cancels.
    """
    group, arms = Window.partitionBy(*group_keys), (CASE, CONTROL)
    means = {f"_mean_{a}": F.try_divide(F.sum(F.col(f"n_{a}") * F.col(f"mean_{a}")).over(group), F.sum(f"n_{a}").over(group)) for a in arms}
    return parts.withColumns(means).groupBy(*group_keys).agg(*[column for a in arms for column in (
        F.sum(f"n_{a}").alias(f"n_{a}"), F.first(f"_mean_{a}").alias(f"mean_{a}"),
        F.try_divide(F.sum(F.col(f"n_{a}") * (F.col(f"var_{a}") + F.pow(F.col(f"mean_{a}") - F.col(f"_mean_{a}"), 2))),
                     F.sum(f"n_{a}")).alias(f"var_{a}"))])


def statistics_by_set(parts: DataFrame, sets: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """:func:`arm_statistics` from arrays of statistics per arm (see ``grouped_statistics``) with a place for each of ``sets``."""
    found = F.arrays_zip("n", "mean", "variance")
    by = [c for c in parts.columns if c not in ("n", "mean", "variance")]
    rows = parts.select(*by, F.posexplode(found).alias("place", "_s")).where("_s.n > 0").join(F.broadcast(sets), "place")

    def in_arm(arm: str) -> list[Column]:
        here = F.col("arm") == arm
        return [F.when(here, F.col("_s.n")).otherwise(0).cast("bigint").alias(f"n_{arm}"), F.when(here, F.col("_s.mean")).alias(f"mean_{arm}"),
                F.when(here, F.col("_s.variance")).alias(f"var_{arm}")]

    return merged_statistics(rows.select(*group_keys, *in_arm(CASE), *in_arm(CONTROL)), group_keys)


def moments_of(statistics: DataFrame, group_keys: Sequence[str] = ("set_id",)) -> DataFrame:
    """:func:`arm_moments` from whole arms' :func:`arm_statistics`."""
    columns = []
    for arm in (CONTROL, CASE):
        n, mean, variance = (F.col(f"{c}_{arm}") for c in ("n", "mean", "var"))
        columns += [n, F.coalesce(n * mean, F.lit(0.0)).alias(f"sum_{arm}"), F.coalesce(n * (variance + mean * mean), F.lit(0.0)).alias(f"sumsq_{arm}")]
    return statistics.select(*group_keys, *columns)


def report_of(statistics: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """t with means, counts and deviations from whole arms' :func:`arm_statistics`."""
    return with_t_score(statistics).select(
        *group_keys, "t_score", "mean_case", "mean_control",
        F.col("n_case").cast("bigint").alias("n_case"),
        F.col("n_control").cast("bigint").alias("n_control"),
        F.sqrt("var_case").alias("std_case"), F.sqrt("var_control").alias("std_control"))


def arm_moments(scores: DataFrame, group_keys: Sequence[str] = ("set_id",),
                score: str = "score") -> DataFrame:
    """Wide raw moments: count, sum and sum of squares per arm (0s when empty)."""
    out = []
    for arm in (CONTROL, CASE):
        s = _in_arm(arm, score, "arm")
        out += [F.count(s).alias(f"n_{arm}"),
                F.coalesce(F.sum(s), F.lit(0.0)).alias(f"sum_{arm}"),
                F.coalesce(F.sum(s * s), F.lit(0.0)).alias(f"sumsq_{arm}")]
    return (scores.where(F.col("arm").isNotNull()).groupBy(*group_keys).agg(*out)
            .select(*group_keys, *MOMENT_COLUMNS))


def long_moments(scores: DataFrame, group_keys: Sequence[str] = ("set_id",),
                 score: str = "score") -> DataFrame:
    """Long raw moments: one row per (group, arm) with n, total, total_sq."""
    s = F.col(score)
    return (scores.where(F.col("arm").isNotNull())
            .groupBy(*group_keys, "arm")
            .agg(F.count(s).alias("n"), F.coalesce(F.sum(s), F.lit(0.0)).alias("total"),
                 F.coalesce(F.sum(s * s), F.lit(0.0)).alias("total_sq")))


def ranking_order(descending: bool = True, key: str = "set_id") -> list[Column]:
    t = F.col("t_score")
    return [t.desc_nulls_last() if descending else t.asc_nulls_last(), F.col(key).asc()]


def top_k(report: DataFrame, k: int, descending: bool = True, key: str = "set_id") -> DataFrame:
    """The first k rows of the ranking with their 1-based rank.

    ``orderBy(...).limit(k)`` plans as a take-ordered: each task keeps its best k
    and only those reach the final merge, so the ranking is never fully sorted.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    order = ranking_order(descending, key)
    head = report.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(report: DataFrame, group: str, k: int, descending: bool = True,
                    key: str = "set_id") -> DataFrame:
    """The first k rows of the ranking within each value of ``group``."""
    if k < 0:
        raise ValueError("k must be >= 0")
    w = Window.partitionBy(group).orderBy(*ranking_order(descending, key))
    return (report.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


class Ranking:
    """One computed report serving many values of k.

    The report (one row per set) is written once to a folder of this ranking's own; each
    ``top(k)`` is a take-ordered over it, so asking for several k does not rescore the
    matrix, and a later ranking never meets an earlier one's rows.
    """

    def __init__(self, report: DataFrame, descending: bool = True, key: str = "set_id"):
        self.report = written(report.sparkSession, report, "ranking")
        self.descending = descending
        self.key = key

    def top(self, k: int = 10) -> DataFrame:
        return top_k(self.report, k, self.descending, self.key)
