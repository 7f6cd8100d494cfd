"""Where a cluster's genes stand in the ranking of all genes.

Genes are ranked by their case-versus-control t-score.  Going down the ranking, a cluster's running
sum grows at its own genes, by their share of the cluster's |t|, and falls at all others.  It is
highest just after one of its own genes and lowest just before one, so the cluster's genes alone
tell its peak, and nothing is computed for the genes in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.operators.members import resolved_members
from cohortscope.operators.sizing import broadcast_bounded
from cohortscope.plans.ranking import feature_t_scores
from cohortscope.sources.sinks import written
from cohortscope.sources.tables import load_inputs

# Sums of shares that differ by less are the same number added up in another order.
ROUNDING = 1e-12


def gene_ranking(scored: DataFrame) -> DataFrame:
    """The genes of ``scored`` (position, feature_id, t_score) that have a t-score, with their rank from 1.

    The matrix is at most tens of thousands of genes wide, so one task sorts them.
    """
    order = Window.orderBy(F.col("t_score").desc(), "position")
    return scored.where("t_score is not null").select("position", "feature_id", "t_score", F.row_number().over(order).alias("rank"))


def enrichment_scores(ranked: DataFrame, members: DataFrame, n_ranked: int) -> DataFrame:
    """Per cluster of ``members`` (set_id, position) the peak of its running sum over ``ranked`` genes.

    ``leading_edge``: the names of the genes up to a positive peak, or from a negative one on.
    Score and edge are null if all of the cluster's genes have t = 0, or if it has every gene.
    """
    hits = members.join(broadcast_bounded(ranked), "position")
    cluster = Window.partitionBy("set_id")
    so_far = cluster.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.abs("t_score")
    n_hits, others = F.count(F.lit(1)).over(cluster), F.col("rank") - F.count(F.lit(1)).over(so_far)
    fallen = F.try_divide(others.cast("double"), F.lit(n_ranked) - n_hits)
    share = F.try_divide(F.sum(size).over(so_far), F.sum(size).over(cluster))
    own = F.try_divide(size, F.sum(size).over(cluster))
    sums = hits.select("set_id", F.struct("rank", "feature_id", (share - fallen).alias("after"), (share - own - fallen).alias("before")).alias("hit"))
    peaks = sums.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_hits"), F.max("hit.after").alias("high"), F.min("hit.before").alias("low"),
        F.sort_array(F.collect_list("hit")).alias("hits"))
    rising = F.col("high") >= -F.col("low") - ROUNDING
    top = F.filter("hits", lambda h: h["after"] >= F.col("high") - ROUNDING)[0]["rank"]
    bottom = F.filter("hits", lambda h: h["before"] <= F.col("low") + ROUNDING)[0]["rank"]
    edge = F.when(rising, F.filter("hits", lambda h: h["rank"] <= top)).otherwise(F.filter("hits", lambda h: h["rank"] >= bottom))
    return peaks.select("set_id", "n_hits", F.when(rising, F.col("high")).otherwise(F.col("low")).alias("enrichment_score"),
                        F.when(F.col("high").isNotNull(), F.transform(edge, lambda h: h["feature_id"])).alias("leading_edge"))


def cluster_enrichment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How far every cluster's genes gather at the top or bottom of the gene ranking, and which of them do."""
    inputs = load_inputs(spark, folder)
    ranked = written(spark, gene_ranking(feature_t_scores(spark, folder)), "gene_ranking")
    members = resolved_members(inputs.catalogue, inputs.header).select("set_id", "position")
    return enrichment_scores(ranked, members, ranked.count())
