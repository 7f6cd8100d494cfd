"""How the matrix varies as a whole: a common scale, main directions, and genes that move together.

All three jobs work on the stored profiles as rows of numbers.  What goes to the driver is as wide as the
matrix (for the directions, as wide squared) and doesn't grow with the number of profiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.values import finite_decimal
from cohortscope.operators.arrays import as_arrays, as_matrix, elementwise_sums, row_blocks
from cohortscope.operators.cells import melt_cells
from cohortscope.operators.members import MEMBER_SEPARATOR
from cohortscope.operators.overlap import connected_families
from cohortscope.operators.rows import data_rows
from cohortscope.operators.sizing import spread
from cohortscope.session import run_folder
from cohortscope.sources.sinks import write_table, written
from cohortscope.sources.tables import CATALOGUE_COLUMNS, Inputs, load_inputs, read_catalogue, table_path

ABOUT = ("subject_id", "diagnosis", "batch_id", "run_at")
ABOUT_SCHEMA = "subject_id string, diagnosis string, batch_id string, run_at timestamp"

# Header name of probes that aren't mapped to a gene.
UNMAPPED = "NA"

# Genes whose sums with all others a task adds up at once.
STRIPE = 500

# Share of its sum of squares below which a gene's spread is only rounding.
NO_SPREAD = 1e-13


def stored_profiles(inputs: Inputs) -> DataFrame:
    """The data rows with their cells as numbers, written once for several passes."""
    rows = spread(data_rows(inputs.matrix, inputs.layout))
    return written(inputs.spark, rows.select(*ABOUT, F.transform("cells", finite_decimal).alias("cells")), "profiles")


def curves(values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, sorted present values and which are present, for the rows with two of them or more."""
    present = ~np.isnan(values)
    for i in np.flatnonzero(present.sum(axis=1) > 1):
        yield i, np.sort(values[i, present[i]]), present[i]


def common_curve(profiles: DataFrame, width: int) -> np.ndarray | None:
    """The mean of all profiles' sorted values, each stretched to ``width`` points; None without any."""
    grid = np.linspace(0, 1, width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(width), 0
        for batch in row_blocks(batches, width):
            for _, ordered, _ in curves(as_matrix(batch.column("cells"), width)):
                total += np.interp(grid, np.linspace(0, 1, len(ordered)), ordered)
                n += 1
        yield pa.RecordBatch.from_pydict({"place": np.arange(width), "total": total, "n": np.full(width, n)})

    sums = profiles.select("cells").mapInArrow(add, "place long, total double, n long").groupBy("place").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean")).orderBy("place").toPandas()
    return None if sums["mean"].isna().any() or sums.empty else sums["mean"].to_numpy()


def quantile_normalised_matrix(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All profiles on one scale, as a table of cells written to ``output`` (a fresh folder by default).

    A profile's r-th value becomes the r-th value of the average profile's sorted values; equal values take their
    mean r.  Missing values, and profiles with fewer than two values, stay without.
    """
    inputs = load_inputs(spark, folder)
    width = inputs.layout.width
    profiles = stored_profiles(inputs)
    shared = spark.sparkContext.broadcast(common_curve(profiles, width))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curve, grid = shared.value, np.linspace(0, 1, width)
        for batch in row_blocks(batches, width):
            values = as_matrix(batch.column("cells"), width)
            out = np.full(values.shape, np.nan)
            for i, ordered, present in curves(values):
                below, up_to = (np.searchsorted(ordered, values[i, present], side) for side in ("left", "right"))
                out[i, present] = np.interp((below + up_to - 1) / 2 / (len(ordered) - 1), grid, curve)
            yield pa.RecordBatch.from_arrays([*map(batch.column, ABOUT), as_arrays(out)], [*ABOUT, "cells"])

    rows = profiles.mapInArrow(normalise, f"{ABOUT_SCHEMA}, cells array<double>")
    cells = melt_cells(rows, keep=ABOUT, layout=inputs.layout, with_raw=False).withColumnRenamed("value", "normalised")
    return written(spark, cells, "quantile_normalised_matrix", output)


def scales(profiles: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each place's mean and deviation over its present values; NaN where these are all equal or absent."""
    value = F.col("value")
    found = melt_cells(profiles, keep=(), with_raw=False).groupBy("position").agg(
        F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"), (F.min(value) < F.max(value)).alias("varied")).where("varied").toPandas()
    mean, std = np.full(width, np.nan), np.full(width, np.nan)
    mean[found["position"] - 2], std[found["position"] - 2] = found["mean"], found["std"]
    return mean, std


def pair_sums(profiles: DataFrame, mean: np.ndarray, std: np.ndarray, complete: bool) -> DataFrame:
    """Per place the sums of its standardised values' products with those of all places (``sums``).

    With ``complete``, five further sums per pair tell how many rows have both values, and both values' sums and
    sums of squares there.  A task goes through its rows once for every ``STRIPE`` of places, and holds the sums of one.
    """
    width = len(mean)
    few = profiles.coalesce(profiles.sparkSession.sparkContext.defaultParallelism)  # each task sends sums of all pairs
    shared = profiles.sparkSession.sparkContext.broadcast((mean, std))

    def stripe(low: int) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mean, std = shared.value
            places = slice(low, min(low + STRIPE, width))
            total = None
            for batch in row_blocks(batches, width):
                z = (as_matrix(batch.column("cells"), width) - mean) / std
                here = (~np.isnan(z)).astype(float)
                z = np.nan_to_num(z)
                a, b = z[:, places].T, here[:, places].T
                parts = [a @ z] if not complete else [a @ z, b @ here, a @ here, b @ z, (a * a) @ here, b @ (z * z)]
                total = np.hstack(parts) if total is None else total + np.hstack(parts)
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)[places]), as_arrays(total)], ["place", "sums"])

        return few.select("cells").mapInArrow(add, "place long, sums array<double>")

    stripes = reduce(DataFrame.unionAll, [stripe(low) for low in range(0, width, STRIPE)])
    return elementwise_sums(stripes, ("place",), "sums", (6 if complete else 1) * width)


def profile_principal_components(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Every profile's place along the ``k`` directions in which the standardised profiles differ most.

    The driver takes the directions from one number per pair of genes, 32 MB for 2,000 of them.
    """
    inputs = load_inputs(spark, folder)
    width = inputs.layout.width
    profiles = stored_profiles(inputs)
    mean, std = scales(profiles, width)
    products = np.zeros((width, width))
    for batch in pair_sums(profiles, mean, std, complete=False).toArrow().to_batches():
        products[batch.column("place").to_numpy()] = as_matrix(batch.column("sums"), width)
    variances, vectors = np.linalg.eigh(products / max(profiles.count(), 1))
    strongest = [i for i in np.argsort(-variances)[:k] if variances[i] > 1e-9 * variances.sum()]
    weights = vectors[:, strongest]
    weights = weights * np.sign(weights[np.abs(weights).argmax(axis=0), np.arange(len(strongest))])
    shares = (variances[strongest] / variances.sum()).tolist() if strongest else []
    shared = spark.sparkContext.broadcast((mean, std, weights))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, std, weights = shared.value
        for batch in row_blocks(batches, width):
            z = np.nan_to_num((as_matrix(batch.column("cells"), width) - mean) / std)
            yield pa.RecordBatch.from_arrays([*map(batch.column, ABOUT), as_arrays(z @ weights)], [*ABOUT, "scores"])

    placed = profiles.mapInArrow(project, f"{ABOUT_SCHEMA}, scores array<double>")
    return placed.select(*ABOUT, F.posexplode("scores").alias("_i", "score")).select(
        *ABOUT, (F.col("_i") + 1).alias("component"), "score",
        F.get(F.lit(shares).cast("array<double>"), F.col("_i")).alias("variance_share"))


def correlated_places(sums: DataFrame, places: np.ndarray, width: int, threshold: float) -> DataFrame:
    """Pairs (place, other) among ``places`` whose correlation, from complete :func:`pair_sums`, reaches ``threshold``."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, 6 * width):
            place = batch.column("place").to_numpy()
            xy, n, x, y, xx, yy = np.split(as_matrix(batch.column("sums"), 6 * width), 6, axis=1)
            spread_x, spread_y = n * xx - x * x, n * yy - y * y
            varied = (n > 1) & (spread_x > NO_SPREAD * n * xx) & (spread_y > NO_SPREAD * n * yy)
            r = (n * xy - x * y) / np.sqrt(np.where(varied, spread_x * spread_y, 1.0))
            at, other = np.nonzero(varied & (r >= threshold - 1e-12) & np.isin(place, places)[:, None] & np.isin(np.arange(width), places))
            yield pa.RecordBatch.from_pydict({"place": place[at], "other": other})

    return sums.mapInArrow(link, "place long, other long").where("place < other")


def coexpression_modules(spark: SparkSession, folder: str, threshold: float = 0.7, output: str | None = None) -> DataFrame:
    """New gene clusters: groups of genes connected by correlations of at least ``threshold``.

    They are written as ``<output>/gene_clusters.parquet`` (a fresh folder by default), a catalogue for the ranking jobs.
    """
    inputs = load_inputs(spark, folder)
    names, width = np.array(inputs.layout.feature_names, dtype=object), inputs.layout.width
    profiles = stored_profiles(inputs)
    sums = pair_sums(profiles, *scales(profiles, width), complete=True)
    links = written(spark, correlated_places(sums, np.flatnonzero(names != UNMAPPED), width, threshold), "links")
    # Each gene stands for a group of itself and the genes linked to it.
    groups = links.select(F.col("place").alias("set_id"), F.col("place").alias("member")).unionByName(
        links.select(F.col("other").alias("set_id"), F.col("place").alias("member")))
    position = (F.col("set_id") + 2).cast("int")
    named = connected_families(groups).select((F.col("component") + 2).alias("cluster_id"), position.alias("position"),
                                              inputs.layout.feature_at(position).alias("name"))
    firsts = named.groupBy("cluster_id", "name").agg(F.min("position").alias("position"))
    modules = firsts.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_genes"), F.sort_array(F.collect_list(F.struct("position", "name"))).alias("genes"))
    catalogue = modules.where("n_genes > 1").select(
        "cluster_id", F.format_string("module %d", "cluster_id").alias("cluster_name"), F.lit(None).cast("string").alias("organism"),
        F.lit(None).cast("string").alias("synonyms"), F.array_join("genes.name", MEMBER_SEPARATOR).alias("subunits"))
    path = write_table(catalogue.select(*CATALOGUE_COLUMNS), table_path(output or run_folder(spark, "coexpression_modules"), "gene_clusters"))
    return read_catalogue(spark, path).select(
        "cluster_id", F.size(F.split("subunits", MEMBER_SEPARATOR)).cast("bigint").alias("n_genes"), "subunits")
