"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the folder of
tables.  Its result is written as Parquet and read again as the next stage's documents.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm import contamination, near_duplicates, packing, personal_data, quality
from cohortscope.llm.common import stored, table
from cohortscope.llm.tokens import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that the quality rules reject."""
    return quality.without_rejected(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that share a passage with the benchmark."""
    return contamination.without_contaminated(docs, table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.masked(docs).withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in sequences of one length."""
    return packing.packed(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_of_each), ("decontamination", keep_unseen),
          ("personal data", mask_personal_data), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages on the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
