"""Rows of numbers: reading cells, bounded blocks and sums of equal keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from cohortscope.functions.values import finite_decimal
from cohortscope.operators.arrays import cell_numbers, equal_keys_added, grouped_statistics, merged_groups, row_blocks
from cohortscope.operators.scoring import score_arrays

# Made up to hold every kind of cell.
TEXTS = ["1.5", " 2 ", "-3e2", "+.5", "7.", "NA", "", None, "nan", "inf", "1d", "0x1p3", "1e999", "\t1", "1\n", "1_0", "٣"]


def test_cells_are_read_as_spark_reads_them(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    expected = [r["v"] for r in rows.select("i", finite_decimal(F.col("t")).alias("v")).orderBy("i").collect()]
    found = cell_numbers(pa.array([TEXTS]), len(TEXTS))[0]
    assert [None if np.isnan(v) else v for v in found] == expected


def test_blocks_of_wide_rows_are_bounded_and_whole():
    batch = pa.RecordBatch.from_pydict({"i": list(range(25))})
    blocks = list(row_blocks(iter([batch]), width=10, block_values=70))
    assert max(b.num_rows for b in blocks) == 7
    assert [i for b in blocks for i in b.column("i").to_pylist()] == list(range(25))


def test_equal_keys_are_added_across_batches():
    def batch(keys, rows):
        return pa.RecordBatch.from_pydict({"k": keys, "v": pa.array(rows, pa.list_(pa.float64()))})

    batches = [batch(["a", "b", "b"], [[1, 2], [3, 4], [5, 6]]), batch(["b", "c"], [[7, 8], [9, 0]])]
    found = [r for b in equal_keys_added(iter(batches), ["k"], "v", 2) for r in b.to_pylist()]
    assert found == [{"k": "a", "v": [1, 2]}, {"k": "b", "v": [15, 18]}, {"k": "c", "v": [9, 0]}]


def test_statistics_of_groups_leave_out_missing_numbers(spark):
    rows = spark.createDataFrame([("a", [1.0, None]), ("a", [3.0, 5.0]), ("b", [None, 7.0])], "k string, v array<double>")
    found = {r["k"]: (r["n"], r["mean"], r["variance"]) for r in grouped_statistics(rows.coalesce(1), ("k",), "v", 2).collect()}
    assert found == {"a": ([2, 1], [2, 5], [1, 0]), "b": ([0, 1], [None, 7], [None, 0])}


def test_rows_are_scored_before_they_move(spark):
    rows = spark.createDataFrame([("a", ["1", "2", "NA", "4"]), ("b", ["5", "", "7", "8"]), ("a", ["1", "1", "1", "1"])], "subject_id string, cells array<string>")
    members = spark.createDataFrame([(7, 2, 1), (7, 4, 2), (8, 3, 1), (9, 5, 1)], "set_id long, position int, weight long")
    found = score_arrays(rows, members, keys=("subject_id",), width=4, with_missing=True)
    plan = found.rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("MapInArrow") > plan.rindex("RepartitionByExpression [subject_id")  # the plan's last line runs first
    assert {r["subject_id"]: r["sums"] for r in found.rows.collect()} == {"a": [4, 3, 5, 2, 0, 0], "b": [19, 0, 8, 0, 1, 0]}


def test_statistics_of_a_group_come_to_one_row(spark):
    parts = [("a", [2.0, 0.0], [1.0, None], [4.0, None]), ("a", [2.0], [5.0], [0.0]), ("b", [0.0, 1.0], [None, 3.0], [None, 0.0])]
    rows = spark.createDataFrame(parts, "k string, n array<double>, mean array<double>, variance array<double>")
    found = merged_groups(rows.repartition(3), ("k",), 2).collect()
    assert sorted((r["k"], r["n"], r["mean"], r["variance"]) for r in found) == [
        ("a", [4, 0], [3, None], [6, None]), ("b", [0, 1], [None, 3], [None, 0])]


def test_rows_go_through_python_once_before_they_move(spark):
    rows = spark.createDataFrame([("a", ["1", "2"]), ("a", ["3", "NA"])], "subject_id string, cells array<string>")
    members = spark.createDataFrame([(7, 2, 1)], "set_id long, position int, weight long")
    found = score_arrays(rows, members, keys=("subject_id",), width=2)
    assert found.rows._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 2  # once before moving, once after
    assert [r["sums"] for r in found.rows.collect()] == [[4]]
