"""Cell parsing, cohort labels and the shape of the flagship plan."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortscope.functions.cohorts import arm_of, cohort_of, deny_list_arm
from cohortscope.functions.values import finite_decimal, whole_number
from cohortscope.plans import ranking
from cohortscope.sources.tables import load_inputs
from tests.conftest import data_folder

# Texts as they occur in the matrix, plus Java-only number literals that must not parse.
CELLS = {
    "7.413": 7.413, " 7.413": 7.413, "7.413 ": 7.413, "-0.5": -0.5, "+.5": 0.5, "5.": 5.0,
    "7.413000e+00": 7.413, "1E-3": 0.001, "NA": None, "": None, "nan": None, "inf": None,
    "-inf": None, "#N/A": None, "1d": None, "1f": None, "0x1p3": None, "1_000": None,
    "1e400": None, "\t1": None, "1.0\n": None, "Infinity": None, "--1": None, ".": None,
}


def test_finite_decimal(spark):
    df = spark.createDataFrame([(k,) for k in CELLS], "raw string")
    got = {r["raw"]: r["v"] for r in df.select("raw", finite_decimal(F.col("raw")).alias("v")).collect()}
    assert got == CELLS


def test_whole_number_codes(spark):
    codes = {"4": 4, " 4": 4, "4 ": 4, "4.0": 4, "1.0": 1, "NA": None, "": None, "4.5": None, "x": None}
    df = spark.createDataFrame([(k,) for k in codes], "d string")
    got = {r["d"]: r["c"] for r in df.select("d", whole_number(F.col("d")).alias("c")).collect()}
    assert got == codes


def test_cohorts_and_arms_compare_exact_text(spark):
    texts = ["1", "2", "3", "4", "5", "6", "NA", " 4", "4.0", "", "7", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    rows = df.select("d", cohort_of(F.col("d")).alias("c"), arm_of(F.col("d")).alias("a"),
                     deny_list_arm(F.col("d")).alias("r")).collect()
    got = {r["d"]: (r["c"], r["a"], r["r"]) for r in rows}
    assert got["1"] == ("nci", "control", "control")
    assert got["5"] == ("ad", "case", "case")
    assert got["2"] == ("mci", None, None)
    assert got[" 4"] == ("other", None, "case")
    assert got["7"] == ("other", None, "case")
    assert got["NA"] == ("other", None, None)
    assert got[None][0] == "other"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_and_broadcasts_the_membership(spark):
    report = ranking.cluster_report(load_inputs(spark, data_folder("sf0.01")))
    plan = _plan(report)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    top = ranking.rank_clusters_top_k(spark, data_folder("sf0.01"))
    assert "TakeOrderedAndProject" in _plan(top)


def test_scan_reads_only_needed_columns(spark):
    inputs = load_inputs(spark, data_folder("sf0.01"))
    plan = ranking.cluster_report(inputs)._jdf.queryExecution().executedPlan().toString()
    matrix_scans = [line for line in plan.splitlines() if "expression_matrix" in line]
    assert matrix_scans and all("batch_id" not in line for line in matrix_scans)


def test_week_starts_are_monday_utc_in_any_session_time_zone(spark):
    from cohortscope.streaming.matrix_stream import utc_week_start
    df = spark.sql("SELECT timestamp'2026-01-08 10:00:00' AS t UNION ALL SELECT timestamp'2026-01-04 23:59:59'")
    utc = F.unix_micros(utc_week_start(F.col("t")))
    expected = sorted(r[0] for r in df.select(utc).collect())
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted(r[0] for r in df.select(utc).collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    monday = 1767571200 * 1_000_000  # 2026-01-05 00:00:00 UTC
    assert expected == [monday - 7 * 86_400_000_000, monday]


def test_command_line_parameters():
    from cohortscope.__main__ import find_job, parse_value
    assert parse_value("10") == 10 and parse_value("0.5") == 0.5 and parse_value("x") == "x"
    assert parse_value("1,12") == [1, 12] and parse_value("42,") == [42]
    assert find_job("rank_clusters_top_k") is ranking.rank_clusters_top_k


def test_colocated_scoring_shuffles_rows_not_partial_scores(spark):
    report = ranking.cluster_report(load_inputs(spark, data_folder("sf0.01")))
    exchanges = [line for line in _plan(report).splitlines() if "Exchange hashpartitioning(" in line]
    assert any("subject_id" in line and "set_id" not in line for line in exchanges)
    assert not any("subject_id" in line and "set_id" in line for line in exchanges)


def test_long_numbers_are_missing_only_where_they_overflow(spark):
    texts = {"1" * 309: float("1" * 309), "1" * 310: None, "-" + "9" * 400 + ".5": None, "1e308": 1e308, "1e309": None, "." + "0" * 400 + "1": 0.0}
    df = spark.createDataFrame([(k,) for k in texts], "raw string")
    got = {r["raw"]: r["v"] for r in df.select("raw", finite_decimal(F.col("raw")).alias("v")).collect()}
    assert got == texts
