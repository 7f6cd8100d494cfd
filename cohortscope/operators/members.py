"""Cluster membership: catalogue member lists as rows, resolved to matrix columns.

Member lists are split on ``;`` exactly as written: tokens are not trimmed,
empty tokens and repeats are kept (an empty list gives one empty token, a null
list gives none), and catalogue rows that share a cluster ID are pooled.  A token
matches every header position at or after 2 whose name equals it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.sizing import broadcast_bounded

MEMBER_SEPARATOR = ";"


def member_tokens(catalogue: DataFrame, *extra: str) -> DataFrame:
    """One row per listed token: set_id, ordinal (1-based), member, plus ``extra``."""
    return catalogue.select(
        F.col("cluster_id").alias("set_id"), *extra,
        F.posexplode(F.split(F.col("subunits"), MEMBER_SEPARATOR, -1)).alias("_pos", "member"),
    ).select("set_id", (F.col("_pos") + 1).cast("int").alias("ordinal"), "member", *extra)


def header_features(header: DataFrame) -> DataFrame:
    """Gene columns of the header: position (>= 2) and feature_id (its name)."""
    return header.where(F.col("position") >= 2).select(
        "position", F.col("name").alias("feature_id"))


def resolved_members(catalogue: DataFrame, header: DataFrame, *set_keys: str,
                     set_column: str = "set_id", header_rows: int | None = None) -> DataFrame:
    """Weighted membership by matrix position: set keys, position, weight.

    ``weight`` counts how often the set lists the gene at that position, so a
    member listed twice adds its value twice.  Sets are keyed by ``set_id`` plus
    any ``set_keys`` (for instance the organism).  ``header_rows``, when known,
    saves counting the header before broadcasting it.
    """
    tokens = member_tokens(catalogue, *set_keys)
    features = broadcast_bounded(header_features(header), known_rows=header_rows)
    matched = tokens.join(features, tokens["member"] == features["feature_id"], "inner")
    keys = [F.col("set_id").alias(set_column), *set_keys]
    return (matched.groupBy(*keys, "position")
            .agg(F.count(F.lit(1)).alias("weight")))


def pooled_sets(catalogue: DataFrame) -> DataFrame:
    """One row per cluster ID with all tokens of its rows, sorted by code point."""
    tokens = member_tokens(catalogue)
    rows = catalogue.groupBy(F.col("cluster_id").alias("set_id")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    lists = tokens.groupBy("set_id").agg(
        F.sort_array(F.collect_list("member")).alias("members"),
        F.count_distinct(F.when(F.col("member") != "", F.col("member"))).alias("n_distinct"))
    return (rows.join(lists, "set_id", "left")
            .select("set_id", "n_rows",
                    F.size(F.coalesce("members", F.array().cast("array<string>"))).cast("bigint").alias("n_members"),
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                    F.coalesce("members", F.array().cast("array<string>")).alias("members")))


def matched_gene_sets(catalogue: DataFrame, header: DataFrame) -> DataFrame:
    """Distinct matched tokens per cluster: set_id, member (pooled, deduplicated)."""
    tokens = member_tokens(catalogue)
    names = broadcast_bounded(header_features(header).select("feature_id").distinct())
    return (tokens.join(names, tokens["member"] == names["feature_id"], "left_semi")
            .select("set_id", "member").distinct())
