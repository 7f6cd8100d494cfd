"""Jobs over the cluster catalogue: lookups, pooling, coverage and token audits.

The catalogue and the header are fixed tables (thousands of rows), so lookups
against the header's gene names use a checked-size broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators.members import (MEMBER_SEPARATOR, header_features, matched_gene_sets,
                                           member_tokens, pooled_sets)
from cohortscope.operators.overlap import connected_families, similar_pairs
from cohortscope.operators.sizing import broadcast_bounded
from cohortscope.sources.tables import Inputs, load_inputs


def _header_names(inputs: Inputs) -> DataFrame:
    return broadcast_bounded(header_features(inputs.header).select("feature_id").distinct())


def tokens_with_match(inputs: Inputs) -> DataFrame:
    """Every listed token with ``matched``: some header gene column has that name."""
    tokens = member_tokens(inputs.catalogue)
    names = _header_names(inputs).withColumn("matched", F.lit(True))
    return (tokens.join(names, tokens["member"] == names["feature_id"], "left")
            .select("set_id", "member", "ordinal",
                    F.coalesce("matched", F.lit(False)).alias("matched")))


def lookup_sets(spark: SparkSession, folder: str,
                cluster_ids: Sequence[int] | None = None) -> DataFrame:
    """Requested cluster IDs with ``found`` and their pooled, sorted member tokens
    (every catalogue ID and one unknown ID when none are given)."""
    from cohortscope.plans.ranking import requested_ids
    inputs = load_inputs(spark, folder)
    requested = requested_ids(inputs, cluster_ids)
    wanted = inputs.catalogue.join(
        requested.withColumnRenamed("set_id", "cluster_id"), "cluster_id", "left_semi")
    pooled = pooled_sets(wanted).select("set_id", "members").withColumn("found", F.lit(True))
    return requested.join(pooled, "set_id", "left").select(
        "set_id", F.coalesce("found", F.lit(False)).alias("found"), "members")


def catalogue_pooled_sets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cluster ID with the pooled member tokens of all its rows."""
    return pooled_sets(load_inputs(spark, folder).catalogue)


def catalogue_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster IDs on two or more catalogue rows, and whether their member lists agree."""
    catalogue = load_inputs(spark, folder).catalogue
    subunits = F.col("subunits")
    same = ((F.count(subunits) == 0)
            | ((F.count(subunits) == F.count(F.lit(1))) & (F.min(subunits) == F.max(subunits))))
    return (catalogue.groupBy(F.col("cluster_id").alias("set_id"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sort_array(F.collect_set("cluster_name")).alias("names"),
                 same.alias("same_members"))
            .where(F.col("n_rows") >= 2))


def catalogue_member_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: listed tokens, how many name a matrix gene column, and the share."""
    inputs = load_inputs(spark, folder)
    tokens = tokens_with_match(inputs)
    counts = tokens.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count(F.when(F.col("matched"), 1)).alias("n_matched"))
    ids = inputs.catalogue.select(F.col("cluster_id").alias("set_id")).distinct()
    out = ids.join(counts, "set_id", "left").select(
        "set_id", F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"))
    return out.select(
        "set_id", "n_members", "n_matched", (F.col("n_members") - F.col("n_matched")).alias("n_unmatched"),
        F.when(F.col("n_members") > 0, F.col("n_matched") / F.col("n_members")).alias("coverage"))


def feature_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per header gene name: distinct clusters listing it and total listings."""
    inputs = load_inputs(spark, folder)
    tokens = member_tokens(inputs.catalogue)
    names = header_features(inputs.header).select("feature_id").distinct()
    listed = (tokens.join(broadcast_bounded(names), tokens["member"] == names["feature_id"], "left_semi")
              .groupBy(F.col("member").alias("feature_id"))
              .agg(F.count_distinct("set_id").alias("n_clusters"),
                   F.count(F.lit(1)).alias("n_listings")))
    return names.join(listed, "feature_id", "left").select(
        "feature_id", F.coalesce("n_clusters", F.lit(0)).cast("bigint").alias("n_clusters"),
        F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"))


def catalogue_token_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows whose member list is null, or has empty, padded, repeated or
    unknown tokens.  Every catalogue row is audited on its own (repeats kept); the
    header names are a literal list, as wide as the file."""
    inputs = load_inputs(spark, folder)
    names = F.lit(sorted(set(inputs.layout.feature_names)))
    tokens = F.coalesce(F.split(F.col("subunits"), MEMBER_SEPARATOR, -1), F.array().cast("array<string>"))

    def n(pred):
        return F.size(F.filter(tokens, pred)).cast("bigint")

    audited = inputs.catalogue.select(
        F.col("cluster_id").alias("set_id"), "cluster_name",
        F.col("subunits").isNull().alias("null_list"),
        n(lambda t: t == "").alias("empty_tokens"),
        n(lambda t: t != F.trim(t)).alias("padded_tokens"),
        (F.size(tokens) - F.size(F.array_distinct(tokens))).cast("bigint").alias("repeated_tokens"),
        n(lambda t: (t != "") & ~F.array_contains(names, t)).alias("unknown_tokens"))
    problem = (F.col("null_list") | (F.col("empty_tokens") > 0) | (F.col("padded_tokens") > 0)
               | (F.col("repeated_tokens") > 0) | (F.col("unknown_tokens") > 0))
    return audited.where(problem)


def cluster_overlap_pairs(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Pairs of clusters whose matched gene sets have Jaccard similarity >= threshold."""
    inputs = load_inputs(spark, folder)
    return similar_pairs(matched_gene_sets(inputs.catalogue, inputs.header), threshold)


def cluster_overlap_components(spark: SparkSession, folder: str) -> DataFrame:
    """Families of clusters linked by sharing a gene present in the matrix."""
    inputs = load_inputs(spark, folder)
    return connected_families(matched_gene_sets(inputs.catalogue, inputs.header))
