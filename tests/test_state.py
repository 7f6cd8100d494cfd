"""Streaming resume, incremental refresh and profile upsert."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortscope.operators.rows import data_rows
from cohortscope.operators.stats import REPORT_COLUMNS
from cohortscope.plans import incremental, ranking
from cohortscope.plans.common import allow_list_arms, rows_in_arms
from cohortscope.sources.store import VersionedTable
from cohortscope.sources.tables import MATRIX_SCHEMA, load_inputs
from cohortscope.streaming import matrix_stream
from tests.conftest import data_folder
from tests.frames import assert_same_rows


def _split_matrix(spark, source: str, target: str, parts: int) -> list[str]:
    """Stage the matrix as ``parts`` files in load order."""
    matrix = spark.read.schema(MATRIX_SCHEMA).parquet(f"{source}/expression_matrix.parquet")
    ordered = matrix.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at", "subject_id")))
    staged = []
    for i in range(1, parts + 1):
        path = f"{target}/staging/expression_matrix_{i:02d}.parquet"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def _land(staged: str, folder: str) -> None:
    """Copy one staged part into the watched folder as a single parquet file."""
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    shutil.copyfile(os.path.join(staged, part), os.path.join(folder, os.path.basename(staged)))


@pytest.fixture()
def arriving(spark, scratch):
    staged = _split_matrix(spark, data_folder("odd"), scratch, 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    return landing, staged


def test_stream_resumes_without_losing_or_double_counting(spark, arriving, scratch):
    folder, staged = arriving
    inputs = load_inputs(spark, data_folder("odd"))
    from cohortscope.operators.members import resolved_members
    members = resolved_members(inputs.catalogue, inputs.header)
    state, checkpoint = f"{scratch}/state", f"{scratch}/checkpoint"

    _land(staged[0], folder)
    matrix_stream.run_cluster_moments(spark, matrix_stream.read_matrix_stream(spark, folder),
                                      inputs.layout, members, state, checkpoint)
    # The query stops; more files land; a new query resumes from the same checkpoint.
    _land(staged[1], folder)
    _land(staged[2], folder)
    store = matrix_stream.run_cluster_moments(spark, matrix_stream.read_matrix_stream(spark, folder),
                                              inputs.layout, members, state, checkpoint)
    again = matrix_stream.run_cluster_moments(spark, matrix_stream.read_matrix_stream(spark, folder),
                                              inputs.layout, members, state, checkpoint)
    assert again.current().number == store.current().number

    expected = ranking.arm_moments_table(spark, data_folder("odd")).toPandas()
    actual = store.read(store.current(), "moments").toPandas()[list(expected.columns)]
    assert_same_rows(actual, expected, ["set_id"])


def test_waiting_files_are_taken_in_one_batch(spark, arriving, scratch):
    folder, staged = arriving
    for path in staged:
        _land(path, folder)
    batches = []
    query = (matrix_stream.read_matrix_stream(spark, folder).writeStream.foreachBatch(lambda rows, i: batches.append(rows.count()))
             .option("checkpointLocation", f"{scratch}/waiting").trigger(availableNow=True).start())
    query.awaitTermination()
    assert batches == [load_inputs(spark, data_folder("odd")).matrix.count()]


def test_incremental_refresh_equals_batch_and_rerun_changes_nothing(spark, scratch):
    inputs = load_inputs(spark, data_folder("odd"))
    state = f"{scratch}/report_state"
    marks = sorted(r[0] for r in inputs.matrix.select(F.unix_micros("loaded_at")).distinct().collect())
    cut1, cut2 = marks[len(marks) // 3], marks[2 * len(marks) // 3]
    incremental.refresh_cluster_report(inputs, state, until=cut1)
    incremental.refresh_cluster_report(inputs, state, until=cut2)
    report = incremental.refresh_cluster_report(inputs, state)
    versions = VersionedTable(spark, state).current().number
    rerun = incremental.refresh_cluster_report(inputs, state)
    assert VersionedTable(spark, state).current().number == versions == 3
    expected = ranking.cluster_report(inputs).toPandas()
    assert_same_rows(report.select(*REPORT_COLUMNS).toPandas(), expected, ["set_id"])
    assert_same_rows(rerun.select(*REPORT_COLUMNS).toPandas(), expected, ["set_id"])


def test_upsert_keeps_the_newest_row_and_ignores_late_older_rows(spark):
    schema = MATRIX_SCHEMA
    t = dt.datetime
    old = ("S1", "1", ["1.0"], "W01R1", t(2026, 1, 5), t(2026, 1, 6))
    new = ("S1", "4", ["2.0"], "W02R1", t(2026, 1, 12), t(2026, 1, 13))
    late_old = ("S1", "2", ["3.0"], "W01R2", t(2026, 1, 4), t(2026, 1, 5))
    first = incremental.upsert_profiles(None, spark.createDataFrame([old], schema))
    second = incremental.upsert_profiles(first, spark.createDataFrame([new], schema))
    third = incremental.upsert_profiles(second, spark.createDataFrame([late_old], schema)).collect()
    assert len(third) == 1
    row = third[0]
    assert (row["diagnosis"], row["batch_id"], row["n_profiles"]) == ("4", "W02R1", 3)


def test_profile_upsert_rerun_changes_nothing(spark, scratch):
    inputs = load_inputs(spark, data_folder("odd"))
    state = f"{scratch}/profiles"
    first = incremental.refresh_subject_profiles(inputs, state)
    n = VersionedTable(spark, state).current().number
    second = incremental.refresh_subject_profiles(inputs, state)
    assert VersionedTable(spark, state).current().number == n
    assert_same_rows(second.toPandas(), first.toPandas(), ["subject_id"])


def test_rows_at_the_mark_or_without_a_load_time_count_once(spark, scratch):
    inputs = load_inputs(spark, data_folder("odd"))
    # Every row has the same load time or none, and half of them are loaded once more later.
    time = F.when(F.crc32("subject_id") % 3 > 0, F.timestamp_seconds(F.lit(1_780_000_000)))
    matrix = inputs.matrix.withColumn("loaded_at", time)
    half = matrix.where(F.crc32("subject_id") % 2 == 0)
    first, both = replace(inputs, matrix=half), replace(inputs, matrix=matrix.unionByName(half))
    expected = ranking.cluster_report(both).toPandas()
    for part in (first, both, both):
        report = incremental.refresh_cluster_report(part, f"{scratch}/report")
        profiles = incremental.refresh_subject_profiles(part, f"{scratch}/profiles")
    assert_same_rows(report.select(*REPORT_COLUMNS).toPandas(), expected, ["set_id"])
    whole = incremental.refresh_subject_profiles(both, f"{scratch}/whole")
    counts = ["subject_id", "n_profiles"]
    assert_same_rows(profiles.select(counts).toPandas(), whole.select(counts).toPandas(), ["subject_id"])
    assert VersionedTable(spark, f"{scratch}/report").current().number == 2


def test_profiles_of_an_empty_matrix_are_an_empty_table(spark, scratch):
    inputs = load_inputs(spark, data_folder("odd"))
    none = replace(inputs, matrix=inputs.matrix.limit(0))
    assert incremental.refresh_subject_profiles(none, f"{scratch}/profiles").count() == 0


def test_jobs_run_on_the_original_files(spark, scratch):
    # An invented study of four subjects.
    files = f"{scratch}/expression.csv", f"{scratch}/clusters.csv"
    with open(files[0], "w") as f:
        f.write("PATIENT_ID,DIAGNOSIS,11,12\nS1,1,1.0,2.0\nS2,1,2.0,2.5\nS3,4,5.0,1\nS4,5,7.0,0\n")
    with open(files[1], "w") as f:
        f.write('ClusterID,Name,Organism,Synonyms,subunits\n7,"a, b",Human,,11;12\n8,c,Human,,12\n')
    batch = {r["set_id"]: r["mean_case"] for r in ranking.cluster_t_report(spark, files).collect()}
    kept = {r["set_id"]: r["mean_case"] for r in incremental.incremental_cluster_report(spark, files).collect()}
    assert batch == kept == {7: 6.5, 8: 0.5}


def test_a_refresh_with_few_subjects_leaves_other_buckets_alone(spark, scratch):
    inputs = load_inputs(spark, data_folder("odd"))
    later = inputs.matrix.where("diagnosis = '4'").orderBy("subject_id").limit(1).withColumn(
        "loaded_at", F.timestamp_seconds(F.lit(1_900_000_000)))
    both = replace(inputs, matrix=inputs.matrix.unionByName(later))
    for part, refresh in (("scores", incremental.refresh_cluster_report), ("profiles", incremental.refresh_subject_profiles)):
        state = f"{scratch}/{part}"
        refresh(inputs, state)
        first = VersionedTable(spark, state).current().split[part].versions
        got = refresh(both, state)
        second = VersionedTable(spark, state).current().split[part].versions
        assert len(second) > 30 and sorted(second) == sorted(first)
        assert sorted(second.values()) == [1] * (len(second) - 1) + [2]
        assert len([f for f in os.listdir(f"{state}/v=00000002/{part}") if f.startswith("bucket=")]) == 1
        whole = refresh(both, f"{state}_at_once")
        assert_same_rows(got.toPandas(), whole.toPandas(), [got.columns[0]])


def test_stored_scores_take_one_row_for_each_observation(spark, scratch):
    inputs = load_inputs(spark, data_folder("odd"))
    incremental.refresh_cluster_report(inputs, f"{scratch}/report")
    store = VersionedTable(spark, f"{scratch}/report")
    observed = rows_in_arms(data_rows(inputs.matrix, inputs.layout), allow_list_arms()).select("subject_id", "diagnosis").distinct()
    assert store.read(store.current(), "scores").count() == observed.count()


def test_clusters_added_later_count_from_then_on(spark, scratch):
    inputs = load_inputs(spark, data_folder("odd"))
    first = ranking.cluster_report(inputs).agg(F.min("set_id")).first()[0]
    micros = F.unix_micros("loaded_at")
    cut = inputs.matrix.select(F.percentile_approx(micros, 0.5)).first()[0]
    incremental.refresh_cluster_report(replace(inputs, catalogue=inputs.catalogue.where(F.col("cluster_id") != first)), f"{scratch}/report", until=cut)
    report = incremental.refresh_cluster_report(inputs, f"{scratch}/report")
    later = replace(inputs, matrix=inputs.matrix.where(micros > cut))
    expected = ranking.cluster_report(inputs).where(F.col("set_id") != first).unionByName(ranking.cluster_report(later).where(F.col("set_id") == first))
    assert_same_rows(report.toPandas(), expected.toPandas(), ["set_id"])


def test_first_batch_is_not_searched_for_stored_subjects(spark, monkeypatch):
    def search(rows):
        raise AssertionError("the batch was read once more")

    monkeypatch.setattr(matrix_stream, "buckets_in", search)
    assert matrix_stream.weekly_cluster_t_scores(spark, data_folder("sf0.001")).count() > 0


def test_rows_loaded_at_other_times_are_skipped_by_parquet(spark):
    matrix = load_inputs(spark, data_folder("sf0.001")).matrix
    mark = matrix.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    seen = incremental.seen_at(matrix, mark)
    assert "EqualTo(loaded_at" in seen._jdf.queryExecution().executedPlan().toString()
    assert seen.agg(F.sum("n_seen")).first()[0] == matrix.where(F.unix_micros("loaded_at") == mark).count()
