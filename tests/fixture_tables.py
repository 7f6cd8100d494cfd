"""A ten-subject study built in the tests, with known answers.

Subjects P01-P10 over five genes (101-105); clusters 1-7 exercise two members,
a lowered cluster, a repeated member, an unknown member, no known member, a
missing cell and zero variance.  All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cohortscope.sources.tables import CATALOGUE_SCHEMA, HEADER_SCHEMA, MATRIX_SCHEMA

GENES = ["101", "102", "103", "104", "105"]

SUBJECTS = [
    ("P01", "1", ["1.0", "2.0", "5.0", "1.0", "7.0"]),
    ("P02", "1", ["2.0", "1.0", "4.0", "2.0", "7.0"]),
    ("P03", "1", ["3.0", "3.0", "6.0", "NA", "7.0"]),
    ("P04", "4", ["5.0", "4.0", "1.0", "4.0", "7.0"]),
    ("P05", "4", ["6.0", "6.0", "2.0", "6.0", "7.0"]),
    ("P06", "5", ["8.0", "5.0", "3.0", "8.0", "7.0"]),
    ("P07", "2", ["4.0", "4.0", "4.0", "4.0", "7.0"]),
    ("P08", "3", ["3.0", "5.0", "2.0", "3.0", "7.0"]),
    ("P09", "6", ["9.0", "9.0", "9.0", "9.0", "7.0"]),
    ("P10", "NA", ["0.0", "0.0", "0.0", "0.0", "7.0"]),
]

CLUSTERS = [
    (1, "two members", "Human", None, "101;102"),
    (2, "lower in cases", "Human", None, "103"),
    (3, "repeated member", "Mouse", None, "101;101"),
    (4, "one unknown member", "Human", None, "102;999"),
    (5, "no known member", "Human", None, "999"),
    (6, "missing cell", None, None, "104"),
    (7, "zero variance", "Human", None, "105"),
]

BASE_TIME = dt.datetime(2026, 3, 2, 9, 0, 0)


def matrix_rows(subjects=SUBJECTS, batch="W10R1", start=BASE_TIME):
    rows = []
    for i, (subject, code, cells) in enumerate(subjects):
        run_at = start + dt.timedelta(minutes=i)
        rows.append((subject, code, list(cells), batch, run_at, run_at + dt.timedelta(hours=1)))
    return rows


def header_line():
    return ["PATIENT_ID", "DIAGNOSIS", *GENES]


def write_study(spark: SparkSession, folder: str, rows=None, clusters=None, header=None) -> str:
    """Write the three tables as ``<folder>/<table>.parquet``."""
    rows = matrix_rows() if rows is None else rows
    clusters = CLUSTERS if clusters is None else clusters
    header = header_line() if header is None else header
    spark.createDataFrame(rows, MATRIX_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/expression_matrix.parquet")
    spark.createDataFrame(list(enumerate(header)), HEADER_SCHEMA).coalesce(1).write.mode(
        "overwrite").parquet(f"{folder}/matrix_header.parquet")
    spark.createDataFrame(clusters, CATALOGUE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/gene_clusters.parquet")
    return folder
