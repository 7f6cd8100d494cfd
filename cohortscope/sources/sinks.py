"""Writing results: tables, per-cohort folders and comma-separated text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.session import run_folder


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet (optionally one folder per partition value)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def written(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
            partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` (a fresh folder by default) and read it back."""
    path = path or run_folder(spark, name)
    write_table(df, path, partition_by)
    back = spark.read.parquet(path)
    return back.select(*df.columns) if not partition_by else back


def text_lines(label, cells, trailing_separator: bool = False, null_text: str = ""):
    """``label,cell,cell,...`` as one string column; nulls become ``null_text``.

    ``array_join`` with a null replacement keeps every column in place, where
    ``concat_ws`` would silently skip nulls and shift the line.
    """
    line = F.concat_ws(",", label, F.array_join(cells, ",", null_text))
    line = F.when(F.size(cells) == 0, label).otherwise(line)
    return F.concat(line, F.lit(",")) if trailing_separator else line


def write_text(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a one-column string DataFrame (plus partition columns) as text."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path
