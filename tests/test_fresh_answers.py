"""Answers follow the stored data and keep real differences, whatever the table's layout."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from cohortscope.operators.stats import t_report
from cohortscope.plans import ranking
from cohortscope.streaming import matrix_stream
from tests.conftest import data_folder


def study(spark, scratch):
    """A copy of the tables whose matrix is a folder of part files."""
    for name in ("matrix_header", "gene_clusters"):
        shutil.copy(f"{data_folder('sf0.001')}/{name}.parquet", f"{scratch}/{name}.parquet")
    rows = spark.read.parquet(f"{data_folder('sf0.001')}/expression_matrix.parquet")
    first = F.crc32("subject_id") % 2 == 0
    rows.where(first).repartition(3).write.parquet(f"{scratch}/expression_matrix.parquet")
    return rows.where(~first)


def test_ranking_sees_new_files_and_leaves_no_cache(spark, scratch):
    later = study(spark, scratch)
    before = ranking.top_cluster_reports(spark, scratch).collect()
    later.write.mode("append").parquet(f"{scratch}/expression_matrix.parquet")
    after = ranking.top_cluster_reports(spark, scratch).collect()
    assert [r["rank"] for r in after] == list(range(1, 11)) and before != after
    assert after[0]["n_case"] > before[0]["n_case"] and after[0]["std_case"] is not None
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    study(spark, scratch)
    streamed = {r["set_id"]: r["n_case"] for r in matrix_stream.streaming_cluster_ranking(spark, scratch).collect()}
    batch = {r["set_id"]: r["n_case"] for r in ranking.cluster_t_report(spark, scratch).collect()}
    assert streamed == batch and len(batch) > 100


def test_large_scores_with_a_real_spread_have_a_t_score(spark):
    rows = [(1, arm, 1e9 + shift + 0.01 * (i % 2)) for arm, shift in (("case", 1.0), ("control", 0.0)) for i in range(8)]
    rows += [(2, arm, value) for arm, value in (("case", 0.3), ("control", 0.1 + 0.2)) for _ in range(8)]
    got = {r["set_id"]: r["t_score"] for r in t_report(spark.createDataFrame(rows, "set_id long, arm string, score double")).collect()}
    assert abs(got[1] - 1 / (0.005 / 2)) < 1 and got[2] is None
