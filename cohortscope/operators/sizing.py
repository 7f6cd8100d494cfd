"""Size-checked broadcasts.

A side is broadcast only after counting it: under the bound it is shipped to
every task and the other side is never shuffled; over the bound the join is left
to the planner (sort-merge, with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  The catalogue and the header line are fixed
# tables (thousands of rows), far below this.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      known_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    ``known_rows`` skips the count when the size is already known (for example
    the header, whose layout has been read).
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer splits.

    A small file stored as one row group is read by one task; the melt that follows
    multiplies each row thousands of times, so it must not run in one task.  Large
    inputs already arrive in many splits and pass through unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
