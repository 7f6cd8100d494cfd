"""Row-level checks on the stored matrix: header lines, width, duplicates.

The header line of the file is small and fixed (one entry per file column), so
it is brought to the driver once as a :class:`MatrixLayout`.  Everything that
grows with the number of subjects stays distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.sources.tables import MATRIX_COLUMNS

HEADER_SUBJECT = "PATIENT_ID"
HEADER_DIAGNOSIS = "DIAGNOSIS"
LEADING_LABELS = (HEADER_SUBJECT, HEADER_DIAGNOSIS)

REASON_HEADER = "header line"
REASON_WIDTH = "wrong width"


@dataclass(frozen=True)
class MatrixLayout:
    """The file's header line: column names by 0-based position."""

    names: tuple[str, ...]

    @classmethod
    def from_header(cls, header: DataFrame) -> "MatrixLayout":
        rows = header.select("position", "name").orderBy("position").collect()
        positions = [r["position"] for r in rows]
        if positions != list(range(len(positions))):
            raise ValueError("matrix_header positions must run 0, 1, 2, ... without gaps")
        return cls(tuple(r["name"] for r in rows))

    @property
    def width(self) -> int:
        """Number of expression cells a data row must carry."""
        return len(self.names) - 2

    @property
    def feature_names(self) -> list[str]:
        return list(self.names[2:])

    def require_leading_labels(self) -> None:
        if tuple(self.names[:2]) != LEADING_LABELS:
            raise ValueError(
                f"matrix_header must start with {', '.join(LEADING_LABELS)}; got {self.names[:2]}")

    def feature_at(self, position: Column) -> Column:
        """Header name at a 0-based file position (a literal lookup, no join)."""
        return F.element_at(F.lit(list(self.names)), position + 1)


def is_header_line(subject_id: Column | None = None) -> Column:
    """A line whose subject column repeats the header's first label."""
    subject_id = F.col("subject_id") if subject_id is None else subject_id
    return subject_id.eqNullSafe(HEADER_SUBJECT)


def has_width(layout: MatrixLayout, cells: Column | None = None) -> Column:
    cells = F.col("cells") if cells is None else cells
    return F.size(cells) == F.lit(layout.width)


def data_rows(matrix: DataFrame, layout: MatrixLayout) -> DataFrame:
    """Rows that are neither a repeated header line nor of the wrong width."""
    return matrix.where(~is_header_line() & has_width(layout))


def rejected_rows(matrix: DataFrame, layout: MatrixLayout) -> DataFrame:
    """The quarantined rows with the reason each was kept out of the data."""
    reason = (F.when(is_header_line(), F.lit(REASON_HEADER))
              .when(~has_width(layout) | F.col("cells").isNull(), F.lit(REASON_WIDTH)))
    return (matrix.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .withColumn("n_cells", F.size("cells").cast("bigint")))


def exact_header_lines(matrix: DataFrame, layout: MatrixLayout) -> Column:
    """True for rows that repeat the whole header line: labels and every name."""
    return (is_header_line()
            & F.col("diagnosis").eqNullSafe(HEADER_DIAGNOSIS)
            & F.col("cells").eqNullSafe(F.lit(layout.feature_names)))


def drop_header_rows(matrix: DataFrame, layout: MatrixLayout) -> DataFrame:
    """Every row except exact repeats of the header line, unchanged."""
    return matrix.where(~exact_header_lines(matrix, layout))


def width_mismatches(matrix: DataFrame, layout: MatrixLayout) -> DataFrame:
    """Non-header rows whose number of cells differs from the header's."""
    n_cells = F.size("cells").cast("bigint")
    return (matrix.where(~is_header_line())
            .where(n_cells.isNull() | (n_cells != F.lit(layout.width)))
            .select("subject_id", "diagnosis", "batch_id", "loaded_at",
                    n_cells.alias("n_cells"), F.lit(layout.width).cast("bigint").alias("expected")))


def distinct_rows(matrix: DataFrame) -> DataFrame:
    """One row per distinct stored row with the number of copies.

    The grouping key is the whole row, so a subject profiled many times (such as
    a pooled reference sample) still spreads over many keys.
    """
    return matrix.groupBy(*MATRIX_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


LATEST_ORDER = ("loaded_at", "run_at", "batch_id")


def latest_rows(rows: DataFrame, key: str = "subject_id",
                extra_counts: bool = True, count_column: str | None = None) -> DataFrame:
    """Per key, the row with the latest loaded_at, then run_at, then batch_id.

    A single aggregation with ``max`` over a struct whose first fields are the
    ordering: partial aggregation keeps one candidate per key and partition
    before the shuffle, so a key holding a third of all rows does not land in a
    single task whole.  The remaining struct fields break exact ties
    deterministically.  ``n_profiles`` counts the rows, or sums ``count_column``
    when the rows are already counted (as when merging into a stored table).
    """
    carried = [c for c in rows.columns if c != count_column]
    others = [c for c in carried if c != key and c not in LATEST_ORDER]
    packed = F.struct(*[F.col(c) for c in LATEST_ORDER], *[F.col(c) for c in others])
    aggs = [F.max(packed).alias("_latest")]
    if extra_counts:
        n = F.sum(count_column) if count_column else F.count(F.lit(1))
        aggs.append(n.cast("bigint").alias("n_profiles"))
    out = rows.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_latest.{c}").alias(c) for c in carried if c != key]
    if extra_counts:
        cols.append(F.col("n_profiles"))
    return out.select(*cols)
