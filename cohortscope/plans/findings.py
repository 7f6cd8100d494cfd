"""Reading a cluster ranking: which genes carry a finding, and which findings say the same."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.functions.cohorts import CASE, CONTROL
from cohortscope.functions.values import finite_decimal
from cohortscope.operators.arrays import as_matrix, elementwise_sums
from cohortscope.operators.members import matched_gene_sets, resolved_members
from cohortscope.operators.overlap import similar_pairs
from cohortscope.operators.rows import data_rows
from cohortscope.operators.sizing import broadcast_bounded, spread
from cohortscope.operators.stats import t_score
from cohortscope.plans.common import allow_list_arms, rows_in_arms
from cohortscope.plans.ranking import cluster_report
from cohortscope.session import shared_folder
from cohortscope.sources.sinks import written
from cohortscope.sources.tables import Inputs, load_inputs

ARMS = (CASE, CONTROL)

# Numbers of one block of observations times clusters' genes that a task holds at once.
BLOCK = 4_000_000


class Memberships:
    """Clusters and their matched names as flat arrays; both tables are of the catalogue's size.

    ``columns`` and ``weights`` list every matched matrix column, ordered by cluster and name;
    ``names_at`` and ``sets_at`` say where each name and each cluster begins, and ``set_of`` which cluster a
    name belongs to.
    """

    def __init__(self, inputs: Inputs):
        listed = resolved_members(inputs.catalogue, inputs.header, header_rows=len(inputs.layout.names)).toPandas()
        listed["name"] = [inputs.layout.names[p] for p in listed["position"]]
        listed = listed.sort_values(["set_id", "name", "position"], ignore_index=True)
        self.columns, self.weights = listed["position"].to_numpy(dtype=int) - 2, listed["weight"].to_numpy(dtype=float)
        first = ~listed.duplicated(["set_id", "name"])
        self.names_at = np.flatnonzero(first)
        names = listed[first].reset_index(drop=True)
        self.names = list(zip(names["set_id"].tolist(), names["name"], strict=True))
        self.sets_at = np.flatnonzero(~names.duplicated("set_id"))
        self.set_of = names["set_id"].factorize()[0]

    def scores(self, genes: np.ndarray) -> np.ndarray:
        """Per row of ``genes`` the clusters' scores, then the scores that remain without each name."""
        parts = np.add.reduceat(genes[:, self.columns] * self.weights, self.names_at, axis=1)
        totals = np.add.reduceat(parts, self.sets_at, axis=1)
        return np.hstack([totals, totals[:, self.set_of] - parts])


def observation_genes(inputs: Inputs) -> DataFrame:
    """Per observation in an arm the sum of its rows' values for every gene (``cells``), missing ones as 0."""
    rows = spread(rows_in_arms(data_rows(inputs.matrix, inputs.layout), allow_list_arms()))
    values = F.transform("cells", lambda c: F.coalesce(finite_decimal(c), F.lit(0.0)))
    return elementwise_sums(rows.withColumn("cells", values), ("subject_id", "diagnosis", "arm"), "cells", inputs.layout.width)


def cluster_driver_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Every cluster's t-score next to the one it has without each of its genes.

    A first pass takes the arms' means; a second one adds up squared distances from them, for all clusters
    and left-out genes at once, where the observations are.
    """
    inputs = load_inputs(spark, folder)
    members = Memberships(inputs)
    if not members.names:
        return spark.createDataFrame([], "set_id long, feature_id string, t_score double, t_without double")
    width = inputs.layout.width
    observations = written(spark, observation_genes(inputs), "observation_genes")
    arms = {r["arm"]: r for r in elementwise_sums(observations, ("arm",), "cells", width).join(
        observations.groupBy("arm").count(), "arm").collect()}
    means = {arm: members.scores(np.array([r["cells"]]) / r["count"])[0] for arm, r in arms.items()}
    n_sets, n_all = len(members.sets_at), len(members.sets_at) + len(members.names)
    shared = spark.sparkContext.broadcast((members, means))

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, means = shared.value
        squares = {arm: np.zeros(n_all) for arm in means}
        at_once = max(1, BLOCK // n_all)
        for batch in batches:
            genes, arm_of = as_matrix(batch.column("cells"), width), np.array(batch.column("arm").to_pylist())
            for arm, mean in means.items():
                here = genes[arm_of == arm]
                for low in range(0, len(here), at_once):
                    squares[arm] += ((members.scores(here[low:low + at_once]) - mean) ** 2).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(n_all), **{arm: squares.get(arm, np.zeros(n_all)) for arm in ARMS}})

    summed = observations.select("arm", "cells").mapInArrow(distances, f"place long, {CASE} double, {CONTROL} double").groupBy("place").agg(
        *[F.sum(arm).alias(arm) for arm in ARMS])
    nothing = np.full(n_all, np.nan)
    alone = np.bincount(members.set_of)[members.set_of] == 1
    known = spark.createDataFrame(pa.table({
        "place": np.arange(n_all),
        "cluster": np.concatenate([np.arange(n_sets), members.set_of]),
        "set_id": pa.array([None] * n_sets + [s for s, _ in members.names], pa.int64()),
        "feature_id": pa.array([None] * n_sets + [name for _, name in members.names], pa.string()),
        "alone": np.concatenate([np.zeros(n_sets, dtype=bool), alone]),
        **{f"mean_{arm}": pa.array(means.get(arm, nothing), from_pandas=True) for arm in ARMS}}))
    sizes = {arm: F.lit(arms[arm]["count"] if arm in arms else 0) for arm in ARMS}
    t = t_score(F.col(f"mean_{CASE}"), F.try_divide(F.col(CASE), sizes[CASE]), sizes[CASE],
                F.col(f"mean_{CONTROL}"), F.try_divide(F.col(CONTROL), sizes[CONTROL]), sizes[CONTROL])
    scored = written(spark, known.join(summed, "place").withColumn("t", F.when(~F.col("alone"), t)), "driver_genes")
    whole = scored.where(F.col("set_id").isNull()).select("cluster", F.col("t").alias("t_score"))
    return scored.where(F.col("set_id").isNotNull()).join(broadcast_bounded(whole, known_rows=n_sets), "cluster").select(
        "set_id", "feature_id", "t_score", F.col("t").alias("t_without"))


def representatives(ranked: DataFrame, pairs: DataFrame) -> DataFrame:
    """Adds to ``ranked`` (set_id, rank) each cluster's ``representative`` among its similar ``pairs`` (set_a, set_b).

    Going down the ranking, a cluster joins the first representative that it is similar to, or else becomes
    one.  All clusters whose better-ranked neighbours are settled are settled in the same step.
    """
    shared_folder(ranked.sparkSession)
    both = pairs.select("set_a", "set_b").unionByName(pairs.select(F.col("set_b").alias("set_a"), F.col("set_a").alias("set_b")))
    ranks = ranked.select("set_id", "rank")
    better = (both.join(ranks.toDF("set_a", "rank"), "set_a").join(ranks.toDF("set_b", "better_rank"), "set_b")
              .where("better_rank < rank").select(F.col("set_a").alias("set_id"), F.col("set_b").alias("better"), "better_rank")).checkpoint()
    # leads: true for representatives, false for clusters under one, null while open.
    state = ranks.join(better.select("set_id").distinct().withColumn("open", F.lit(True)), "set_id", "left").select(
        "set_id", F.when(F.col("open").isNull(), True).alias("leads")).checkpoint()
    while state.where(F.col("leads").isNull()).limit(1).count():
        seen = better.join(state.toDF("better", "better_leads"), "better").groupBy("set_id").agg(
            F.max(F.coalesce("better_leads", F.lit(False))).alias("under"), F.count_if(F.col("better_leads").isNull()).alias("waiting"))
        settled = F.when(F.col("under"), False).when(F.col("waiting") == 0, True)
        state = state.join(seen, "set_id", "left").select("set_id", F.coalesce("leads", settled).alias("leads")).checkpoint()
    leaders = better.join(state.where("leads").select(F.col("set_id").alias("better")), "better").groupBy("set_id").agg(
        F.min_by("better", "better_rank").alias("leader"))
    return ranked.join(leaders, "set_id", "left").withColumn("representative", F.coalesce("leader", "set_id")).drop("leader")


def rank_distinct_clusters(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Every cluster with the better-ranked one that it nearly repeats, or itself.

    Two clusters repeat each other if the Jaccard similarity of their matched genes reaches ``threshold``.
    The clusters that represent themselves, by t-score, are the ranking's different findings.
    """
    inputs = load_inputs(spark, folder)
    # Scores added up in another order differ in their last digits; adding 0 turns -0.0 into 0.0.
    rounded = F.round("t_score", 9) + F.lit(0.0)
    order = Window.orderBy(rounded.desc_nulls_last(), "set_id")  # one row per cluster: few enough for one task
    ranked = written(spark, cluster_report(inputs).select("set_id", "t_score", F.row_number().over(order).alias("rank")), "ranked")
    pairs = similar_pairs(matched_gene_sets(inputs.catalogue, inputs.header), threshold)
    return representatives(ranked, pairs).select("set_id", "t_score", "representative")
