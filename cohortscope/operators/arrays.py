"""Rows that carry an array of numbers, added up element by element.

An array as wide as the matrix stays one value on its way through Spark: a task adds up the arrays of
equal keys batch by batch, so a key with a large share of all rows is small before anything moves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortscope.functions.values import finite_number


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of arrays that are all ``width`` long as a matrix, NaN where a value is null."""
    return column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """The way back from :func:`as_matrix`; NaN becomes null."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel(), from_pandas=True))


def cell_numbers(column: pa.Array, width: int) -> np.ndarray:
    """A column of cell texts, or of numbers, as :func:`as_matrix` gives it; each different text is read once."""
    cells = column.flatten()
    if pa.types.is_floating(cells.type):
        return as_matrix(column, width)
    coded = cells.dictionary_encode()
    numbers = np.array([*map(finite_number, coded.dictionary.to_pylist()), np.nan])
    return numbers[coded.indices.fill_null(len(numbers) - 1).to_numpy()].reshape(-1, width)


# Values that a task works on at once.
BLOCK_VALUES = 2_000_000


def row_blocks(batches: Iterator[pa.RecordBatch], width: int, block_values: int = BLOCK_VALUES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``block_values`` numbers, for rows ``width`` numbers long.

    Spark counts rows, not bytes, when it fills a batch, so temporary copies of a whole batch of wide rows
    would take most of a task's memory.
    """
    high = max(1, block_values // max(1, width))
    for batch in batches:
        for low in range(0, batch.num_rows, high):
            yield batch.slice(low, high)


def equal_keys_added(batches: Iterator[pa.RecordBatch], keys: Sequence[str], values: str, width: int) -> Iterator[pa.RecordBatch]:
    """Rows of (``keys``, ``values``) with the arrays of equal keys added up, where they share a batch or stand side by side."""
    def pack(found: list[tuple], sums: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
        columns = [pa.array(column, schema.field(k).type) for k, column in zip(keys, zip(*found, strict=True), strict=True)]
        return pa.RecordBatch.from_arrays([*columns, as_arrays(sums)], [*keys, values])

    held, total = None, None  # the last key so far, which the next batch may go on with
    for batch in batches:
        if not batch.num_rows:
            continue
        found = {} if held is None else {held: 0}
        owner = np.array([found.setdefault(key, len(found)) for key in zip(*(batch.column(k).to_pylist() for k in keys), strict=True)])
        sums = np.zeros((len(found), width))
        if held is not None:
            sums[0] = total
        matrix = as_matrix(batch.column(values), width)
        first = np.unique(owner, return_index=True)[1]
        sums[owner[first]] += matrix[first]
        again = np.setdiff1d(np.arange(len(owner)), first)
        for i in again:
            sums[owner[i]] += matrix[i]
        *done, held = found
        total = sums[-1].copy()
        if done:
            yield pack(done, sums[:-1], batch.schema)
        schema = batch.schema
    if held is not None:
        yield pack([held], total[None, :], schema)


def elementwise_sums(rows: DataFrame, keys: Sequence[str], values: str, width: int, partly_added: bool = False) -> DataFrame:
    """Per ``keys`` the sum of the arrays in ``values``, which are ``width`` long and without nulls.

    With ``partly_added`` the tasks that made ``rows`` have been through :func:`equal_keys_added` already.
    """
    rows = rows.select(*keys, values)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return equal_keys_added(row_blocks(batches, width), keys, values, width)

    # Once where the rows are, and again when equal keys stand side by side.
    partial = rows if partly_added else rows.mapInArrow(add, rows.schema)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(add, rows.schema)


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count, mean and squared deviations of two groups together; the mean of an empty group is 0."""
    n = a[0] + b[0]
    share, apart = b[0] / np.maximum(n, 1), b[1] - a[1]
    return np.array([n, a[1] + apart * share, a[2] + b[2] + apart * apart * a[0] * share])


def grouped_statistics(rows: DataFrame, by: Sequence[str], values: str, width: int) -> DataFrame:
    """Per ``by`` and part of the data: ``n``, ``mean`` and ``variance`` of the present numbers at each place of ``values``.

    A group has a row for each task that met it, or more if there are many groups.
    """
    most = max(1, BLOCK_VALUES // max(1, width))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            columns = [pa.array(column, schema.field(k).type) for k, column in zip(by, zip(*found, strict=True), strict=True)]
            n, mean, squares = np.stack(list(found.values()), axis=1)
            some = np.where(n > 0, n, np.nan)
            return pa.RecordBatch.from_arrays([*columns, as_arrays(n), as_arrays(mean + 0 * some), as_arrays(squares / some)], [*by, "n", "mean", "variance"])

        found = {}
        for batch in row_blocks(batches, width):
            if not batch.num_rows:
                continue
            schema, matrix, members = batch.schema, as_matrix(batch.column(values), width), {}
            for i, group in enumerate(zip(*(batch.column(k).to_pylist() for k in by), strict=True)):
                members.setdefault(group, []).append(i)
            for group, places in members.items():
                part = matrix[places]
                here = ~np.isnan(part)
                n = here.sum(axis=0)
                mean = np.where(here, part, 0.0).sum(axis=0) / np.maximum(n, 1)
                own = np.array([n, mean, (np.where(here, part - mean, 0.0) ** 2).sum(axis=0)])
                found[group] = _merged(found[group], own) if group in found else own
            if len(found) > most:
                yield packed()
                found = {}
        if found:
            yield packed()

    numbers = [T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("n", "mean", "variance")]
    return rows.select(*by, values).mapInArrow(add, T.StructType([*rows.select(*by).schema.fields, *numbers]))


def merged_groups(parts: DataFrame, by: Sequence[str], width: int) -> DataFrame:
    """:func:`grouped_statistics` with a single row for each group, so that no number has to become a row to be merged.

    An array shorter than ``width`` comes from a time when fewer places were known; it has nothing at the others.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            columns = [pa.array([key], schema.field(k).type) for k, key in zip(by, held, strict=True)]
            n, mean, squares = total
            some = np.where(n > 0, n, np.nan)
            return pa.RecordBatch.from_arrays([*columns, *(as_arrays(v[None, :]) for v in (n, mean + 0 * some, squares / some))], [*by, "n", "mean", "variance"])

        held, total, schema = None, None, None
        for batch in row_blocks(batches, 3 * width):
            schema = batch.schema
            for i, group in enumerate(zip(*(batch.column(k).to_pylist() for k in by), strict=True)):
                n, mean, variance = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("n", "mean", "variance"))
                own = np.zeros((3, width))
                own[:, :len(n)] = n, np.where(n > 0, mean, 0.0), np.where(n > 0, n * variance, 0.0)
                if held is not None and group != held:
                    yield packed()
                held, total = group, own if group != held else _merged(total, own)
        if held is not None:
            yield packed()

    parts = parts.select(*by, "n", "mean", "variance")
    return parts.repartition(*by).sortWithinPartitions(*by).mapInArrow(merge, parts.schema)
