"""Wide rows to long cells.

``posexplode`` turns a row's cell array into one row per cell; the header name
comes from a literal lookup in the (fixed-width) header line, so melting needs no
join.  Callers filter rows first, so only rows a job uses are melted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.values import finite_decimal
from cohortscope.operators.rows import MatrixLayout


def melt_cells(rows: DataFrame, keep: Sequence[str], layout: MatrixLayout | None = None,
               with_value: bool = True, with_raw: bool = True) -> DataFrame:
    """One row per cell: ``keep`` columns, position (file column), raw text, value.

    ``feature_id`` (the header name) is added when ``layout`` is given.  Without
    ``raw`` the cells are parsed inside the array first and only doubles are
    exploded, which keeps the strings out of everything downstream; cells that are
    numbers already stay as they are.
    """
    if not with_raw:
        parsed = "cells" if dict(rows.dtypes)["cells"] == "array<double>" else F.transform("cells", finite_decimal)
        out = rows.select(*keep, F.posexplode(parsed).alias("_i", "value"))
    else:
        out = rows.select(*keep, F.posexplode("cells").alias("_i", "raw"))
    out = out.withColumn("position", (F.col("_i") + 2).cast("int")).drop("_i")
    cols = [*keep, "position"]
    if layout is not None:
        out = out.withColumn("feature_id", layout.feature_at(F.col("position")))
        cols.append("feature_id")
    if with_raw:
        cols.append("raw")
        if with_value:
            out = out.withColumn("value", finite_decimal(F.col("raw")))
    if with_value:
        cols.append("value")
    return out.select(*cols)
