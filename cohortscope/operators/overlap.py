"""Overlap between clusters' matched gene sets: similar pairs and families.

Similar pairs (Jaccard >= t) use prefix filtering, an exact set-similarity join:
order every gene by how many clusters list it (rarest first); a pair with
Jaccard >= t must share a gene among the first |A| - ceil(t|A|) + 1 genes of
each set.  Candidates come only from those prefixes, so a hub gene listed by
hundreds of clusters rarely pairs them up, and every candidate is then verified
by counting its shared genes exactly.

Families (connected components of "shares a gene") use label propagation on the
cluster-gene graph: each gene takes the smallest label of its clusters and each
cluster the smallest label of its genes, until nothing changes.  No
cluster-cluster edge list is built, so hubs cost one row per listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.operators.sizing import broadcast_bounded
from cohortscope.session import shared_folder


def similar_pairs(gene_sets: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs set_a < set_b with Jaccard >= threshold: set_a, set_b, shared, jaccard.

    ``gene_sets`` holds distinct (set_id, member) rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    sizes = gene_sets.groupBy("set_id").agg(F.count(F.lit(1)).alias("size"))
    freq = broadcast_bounded(gene_sets.groupBy("member").agg(F.count(F.lit(1)).alias("freq")))
    ranked = gene_sets.join(freq, "member").join(sizes, "set_id")
    order = Window.partitionBy("set_id").orderBy("freq", "member")
    prefix_len = F.col("size") - F.ceil(F.col("size") * F.lit(threshold) - F.lit(1e-12)) + 1
    prefixes = (ranked.withColumn("_i", F.row_number().over(order))
                .where(F.col("_i") <= prefix_len).select("set_id", "member", "size"))
    a, b = prefixes.alias("a"), prefixes.alias("b")
    candidates = (a.join(b, (F.col("a.member") == F.col("b.member"))
                         & (F.col("a.set_id") < F.col("b.set_id")))
                  # sizes that cannot reach the threshold are dropped before verifying
                  .where(F.least("a.size", "b.size") >= F.lit(threshold) * F.greatest("a.size", "b.size")
                         - F.lit(1e-12))
                  .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"),
                          F.col("a.size").alias("size_a"), F.col("b.size").alias("size_b"))
                  .distinct())
    members_a = gene_sets.select(F.col("set_id").alias("set_a"), "member")
    members_b = gene_sets.select(F.col("set_id").alias("set_b"), "member")
    shared = (candidates.join(members_a, "set_a").join(members_b, ["set_b", "member"])
              .groupBy("set_a", "set_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared")))
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return (shared.withColumn("jaccard", jaccard)
            .where(F.col("jaccard") >= F.lit(threshold) - F.lit(1e-12))
            .select("set_a", "set_b", "shared", "jaccard"))


def connected_families(gene_sets: DataFrame) -> DataFrame:
    """Per set: the smallest set_id of its component and the component's size.

    Each round is two grouped minimums over the cluster-gene listings.  Labels are
    checkpointed to the session's checkpoint folder every round, so lineage stays
    short and a lost executor recomputes one round at most.
    """
    shared_folder(gene_sets.sparkSession)
    edges = gene_sets.select("set_id", "member").distinct().cache()
    labels = edges.select("set_id").distinct().withColumn("label", F.col("set_id"))
    while True:
        gene_label = (edges.join(labels, "set_id").groupBy("member")
                      .agg(F.min("label").alias("gene_label")))
        proposed = (edges.join(gene_label, "member").groupBy("set_id")
                    .agg(F.min("gene_label").alias("proposed")))
        updated = (labels.join(proposed, "set_id", "left")
                   .select("set_id", F.least("label", F.coalesce("proposed", "label")).alias("label"),
                           (F.col("proposed") < F.col("label")).alias("_changed"))
                   .checkpoint())
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    edges.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "set_id", F.col("label").alias("component"), "component_size")

