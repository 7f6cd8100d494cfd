"""Reading the study's original comma-separated files.

* The expression file is read as text and split on commas outside quotes: it can
  be tens of thousands of columns wide, past the CSV reader's column limit, and its
  gene IDs may repeat, which the CSV reader would rename.  Quotes inside quoted fields
  are doubled; a field can't hold a line break.  The file's first line is its
  header; every line equal to it (repeated header lines) is dropped.
* The catalogue is read with the CSV reader, quotes honoured, and its ID and
  member list are taken by position (columns 0 and 4).

Both return the library's table layouts, so every job runs on them unchanged
(via :class:`~cohortscope.sources.tables.Inputs`).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators.rows import LEADING_LABELS
from cohortscope.sources.tables import CATALOGUE_SCHEMA, Inputs, MATRIX_SCHEMA


# One field with the comma after it.  Nothing is tried twice, however long the field.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def _split_lines(spark: SparkSession, path: str) -> DataFrame:
    # The last field keeps no trailing whitespace or carriage return.
    line = F.regexp_replace("value", r"\s+$", "")

    def unquoted(field):
        return F.when(field.startswith('"'), F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)

    # Lines without quotes, nearly all, are just split.
    quoted = F.transform(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), F.lit(1)), unquoted)
    return spark.read.text(path).select(F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1)).alias("fields"))


def read_matrix_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The wide file as (matrix rows, header): subject, diagnosis and cells by position.

    The header is the first line (of the first file), brought to the driver once:
    it is one line, as wide as the file.  Every line equal to it is dropped,
    wherever it occurs.  Batch and time columns are null for such files.
    """
    fields = _split_lines(spark, path)
    files = sorted(spark.read.text(path).inputFiles())  # as URIs, in which spaces and others are escaped
    first = _split_lines(spark, unquote(files[0])).first() if files else None
    if first is None:
        raise ValueError(f"no lines in {path}")
    names = list(first["fields"])
    if tuple(names[:2]) != LEADING_LABELS:
        raise ValueError(f"{path} must start with a header line with {', '.join(LEADING_LABELS)}; got {names[:2]}")
    header = spark.createDataFrame(list(enumerate(names)), "position int, name string")
    body = fields.where(~F.col("fields").eqNullSafe(F.lit(names)))
    matrix = body.select(
        F.col("fields")[0].alias("subject_id"), F.col("fields")[1].alias("diagnosis"),
        F.slice("fields", 3, F.greatest(F.size("fields") - 2, F.lit(0))).alias("cells"),
        F.lit(None).cast("string").alias("batch_id"), F.lit(None).cast("timestamp").alias("run_at"),
        F.lit(None).cast("timestamp").alias("loaded_at"))
    return matrix.select(*[F.col(f.name).cast(f.dataType) for f in MATRIX_SCHEMA.fields]), header


def _whole_number(text):
    """The number; null for null, and an error for text that isn't one."""
    wrong = F.raise_error(F.concat(F.lit("cluster ID is not a whole number: "), text)).cast("bigint")
    return F.coalesce(text.try_cast("bigint"), F.when(text.isNotNull(), wrong))


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue CSV in the library's layout: ID from column 0, name from
    column 1 and the member list from column 4; other columns are not needed."""
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").csv(path))
    cols = raw.columns
    if len(cols) < 5:
        raise ValueError("the catalogue needs at least five columns (ID first, members fifth)")
    return raw.select(
        _whole_number(F.col(f"`{cols[0]}`")).alias("cluster_id"),
        F.col(f"`{cols[1]}`").alias("cluster_name"),
        F.lit(None).cast("string").alias("organism"),
        F.lit(None).cast("string").alias("synonyms"),
        F.col(f"`{cols[4]}`").alias("subunits"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in CATALOGUE_SCHEMA.fields])


def load_csv_inputs(spark: SparkSession, matrix_path: str, catalogue_path: str) -> Inputs:
    """Inputs for every job from the two original files."""
    matrix, header = read_matrix_csv(spark, matrix_path)
    return Inputs(spark=spark, matrix=matrix, header=header,
                  catalogue=read_catalogue_csv(spark, catalogue_path))
