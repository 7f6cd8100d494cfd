"""The three stored tables, read with fixed schemas.

* ``expression_matrix``: one row per line of the wide expression file.
* ``matrix_header``: the header line of that file, one row per file column.
* ``gene_clusters``: the cluster catalogue, one row per catalogue line.

Fixed schemas keep the matrix width out of the query plan: the expression cells
stay one ``array<string>`` column, however many genes the file has.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MATRIX_SCHEMA = T.StructType([
    T.StructField("subject_id", T.StringType()),
    T.StructField("diagnosis", T.StringType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("batch_id", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

HEADER_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.LongType()),
    T.StructField("cluster_name", T.StringType()),
    T.StructField("organism", T.StringType()),
    T.StructField("synonyms", T.StringType()),
    T.StructField("subunits", T.StringType()),
])

MATRIX_COLUMNS = [f.name for f in MATRIX_SCHEMA.fields]
CATALOGUE_COLUMNS = [f.name for f in CATALOGUE_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MATRIX_SCHEMA).parquet(path)


def read_header(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HEADER_SCHEMA).parquet(path)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOGUE_SCHEMA).parquet(path)


@dataclass
class Inputs:
    """The matrix, its header and the catalogue, plus the header's layout.

    ``layout`` is the header line brought to the driver once: it is as wide as the
    file and does not grow with the number of subjects.
    """

    spark: SparkSession
    matrix: DataFrame
    header: DataFrame
    catalogue: DataFrame
    _layout: object = field(default=None, repr=False)

    @property
    def layout(self):
        if self._layout is None:
            from cohortscope.operators.rows import MatrixLayout
            self._layout = MatrixLayout.from_header(self.header)
        return self._layout


def load_inputs(spark: SparkSession, folder: str | tuple[str, str]) -> Inputs:
    """Open the three tables stored as ``<folder>/<table>.parquet``.

    Instead of a folder, a pair names the original comma-separated files: the
    expression file and the catalogue.
    """
    if not isinstance(folder, str):
        from cohortscope.sources.csv_files import load_csv_inputs
        return load_csv_inputs(spark, *folder)
    return Inputs(
        spark=spark,
        matrix=read_matrix(spark, table_path(folder, "expression_matrix")),
        header=read_header(spark, table_path(folder, "matrix_header")),
        catalogue=read_catalogue(spark, table_path(folder, "gene_clusters")),
    )
