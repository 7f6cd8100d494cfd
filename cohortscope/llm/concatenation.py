"""Packing by concatenation: all documents' tokens in one row, cut at fixed distances.

A first pass tokenises each partition and notes where in the partition's tokens every document
begins.  The sums of the partitions' totals before it give a partition's place in the whole, and
so every document's.  A second pass cuts the documents that lie over the edge of a sequence; no
token moves between partitions, and nothing but the last sequence depends on the total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.llm.common import slices, stored, table
from cohortscope.llm.tokens import WordTokens, once, tokenizer_file, with_checksums

CAPACITY = 2048
END = 1


def tokenised(docs: DataFrame, definition: str, end: int = END) -> DataFrame:
    """``docs`` (doc_id, text) as token ids with ``end`` after them.

    ``part`` is the row's partition and ``at`` the number of tokens before it there.
    """
    kind = dict(docs.dtypes)["doc_id"]
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = once(WordTokens, shared.value), 0
        for batch in batches:
            row = 0
            for texts in slices(batch.column("text"), size=8 << 20):
                ids, first = tokens.text_ids(texts)
                ids = np.insert(ids, first[1:], end)
                first = first + np.arange(len(first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), batch.column("part").slice(row, len(texts)),
                     pa.array(total + first[:-1]), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))],
                    ["doc_id", "part", "at", "ids"])
                row, total = row + len(texts), total + int(first[-1])

    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        encode, f"doc_id {kind}, part int, at long, ids array<int>")


def concatenated(docs: DataFrame, definition: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Pieces of all rows of ``docs`` (doc_id, text) with their token ids, sequence and place in it.

    Every sequence is full, except that the last tokens, fewer than ``capacity``, make sequences of
    falling powers of two, so that none needs padding.  Null texts are empty, and empty texts are just the end id.
    Repeated rows are packed each; other columns aren't looked at; no rows give no pieces.
    """
    rows = stored(tokenised(docs, definition, end), "tokens")
    totals = rows.groupBy("part").agg(F.sum(F.size("ids")).alias("n"))
    # One row for each partition, which holds thousands of documents.
    before = stored(totals.select("part", "n", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")), "totals")
    total = before.agg(F.sum("n")).first()[0] or 0
    edges, left = [total - total % capacity], total % capacity
    while left:
        edges.append(edges[-1] + (1 << (left.bit_length() - 1)))
        left -= 1 << (left.bit_length() - 1)
    last = F.array(*[F.lit(e).cast("long") for e in edges])

    def cut(begin, size):
        """Where the pieces of a document begin that has ``size`` tokens from ``begin`` on."""
        whole = F.transform(F.sequence(F.floor(begin / capacity), F.floor((begin + size - 1) / capacity)), lambda k: k * capacity)
        inside = F.array_union(F.filter(whole, lambda x: x < edges[0]), last)
        return F.concat(F.array(begin), F.filter(inside, lambda x: (x > begin) & (x < begin + size)))

    def piece(row, starts, i):
        start = starts[i]
        length = F.coalesce(F.get(starts, i + 1), row["begin"] + F.size(row["ids"])) - start
        sequence = F.when(start < edges[0], F.floor(start / capacity)).otherwise(
            edges[0] // capacity - 1 + F.size(F.filter(last, lambda x: x <= start)))
        first = F.when(start < edges[0], F.floor(start / capacity) * capacity).otherwise(F.array_max(F.filter(last, lambda x: x <= start)))
        return F.struct((start - row["begin"]).alias("start"), length.alias("length"),
                        F.slice(row["ids"], (start - row["begin"] + 1).cast("int"), length.cast("int")).alias("ids"),
                        sequence.cast("long").alias("sequence_id"), (start - first).alias("offset"))

    placed = rows.join(F.broadcast(before), "part").withColumn("begin", F.col("before") + F.col("at"))
    placed = placed.withColumn("starts", cut(F.col("begin"), F.size("ids").cast("long")))
    pieces = F.transform(F.sequence(F.lit(0), F.size("starts") - 1), lambda i: piece(placed, F.col("starts"), i))
    return placed.select("doc_id", F.size("ids").cast("long").alias("doc_tokens"), F.explode(pieces).alias("piece")).select(
        "doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")


def concatenated_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 2,048 tokens, with a checksum of their token ids."""
    docs = table(spark, folder, "documents")
    return with_checksums(concatenated(docs, tokenizer_file("word_bpe_49k.json", tokenizer_folder)))
