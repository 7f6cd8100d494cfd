"""Benchmark decontamination by winnowing.

Words are compared in lower case without punctuation.  A text's fingerprints are the least
hashes of five-word runs in every six neighbouring runs.  Two texts that share ten words in
a row share those six runs, and so a fingerprint: joining documents and benchmark items on
fingerprints misses no shared window.  Around each hit, the document's ten-word windows are
then compared word for word with the items' windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import let, rows_found, table
from cohortscope.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_bounded

WINDOW = 10
RUN = 5
REACH = WINDOW - RUN  # a window holds REACH + 1 runs
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words with A-Z lower-cased; none for null."""
    def lower(t: Column) -> Column:  # lower() is far quicker, and the same for ASCII
        return F.when(F.length(t) == F.octet_length(t), F.lower(t)).otherwise(F.translate(t, _UPPER, _UPPER.lower()))

    return F.regexp_extract_all(let(F.coalesce(text, F.lit("")), lower), F.lit(_WORD), F.lit(0))


def fingerprints(words: Column) -> Column:
    """Structs of a fingerprint ``v`` and the place ``p`` of its run; none for under ten words.

    The last three bits of a run's hash hold its place modulo 8, from which, as a window has
    six runs, the place follows.
    """
    def runs(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - RUN), lambda i: F.xxhash64(
            *[F.get(h, i + j) for j in range(RUN)]).bitwiseAND(F.lit(-8)).bitwiseOR(i.bitwiseAND(7).cast("long")))

    def least(g: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(g) - REACH), lambda i: F.array_min(F.slice(g, i, REACH + 1)))

    def places(m: Column) -> Column:
        seen = F.transform(m, lambda x, i: F.when((i == 0) | (F.get(m, i - 1) != x), F.struct(
            x.bitwiseAND(F.lit(-8)).alias("v"), (i + F.pmod(x.bitwiseAND(7) - i, F.lit(8))).cast("int").alias("p"))))
        return F.filter(seen, lambda x: x.isNotNull())

    none = F.array().cast("array<struct<v:bigint,p:int>>")
    return F.when(F.size(words) < WINDOW, none).otherwise(
        let(let(let(F.transform(words, lambda w: F.xxhash64(w)), runs), least), places))


def _window(words: Column, start: Column, length: Column | int = WINDOW) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _covered(spans: Column) -> Column:
    """Words in a sorted array of spans (s, n), which may overlap."""
    start = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda a, x: F.struct(
        (a["sum"] + F.greatest(F.lit(0), x["s"] + x["n"] - F.greatest(a["end"], x["s"]))).alias("sum"),
        F.greatest(a["end"], x["s"] + x["n"]).alias("end")))["sum"]


def _blocks(df: DataFrame, column: str, most: int) -> list[DataFrame]:
    """``df`` in as many parts as keep each within what may be broadcast."""
    parts = -(-df.count() // most) or 1
    return [F.broadcast(df.where(F.pmod(F.xxhash64(column), F.lit(parts)) == i)) for i in range(parts)]


def contamination(docs: DataFrame, items: DataFrame, most_broadcast: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): words, words inside windows of ``items`` (item_id,
    text), the number of items with occurring windows and a digest of their ids.

    A window is ten words in a row of an item; an item of one to nine words is one window.
    Null and wordless texts have none.  Items without an id count as hits only.
    ``row_key`` is of id and text; equal rows get equal results.
    """
    items = items.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("words"))
    n = F.size("words")
    windows = (items.where(n > 0).select("item", "words", F.explode(F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0)))).alias("s"))
               .groupBy(_window(F.col("words"), F.col("s")).alias("window")).agg(F.collect_set("item").alias("items")))
    prints = items.select(F.explode(fingerprints(F.col("words"))["v"]).alias("v")).distinct()
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    split = keyed.select("doc_id", "row_key", plain_words(F.col("text")).alias("words"))

    spans = []
    def around(f: Column) -> Column:
        """A fingerprint with the words of all windows that hold its run, so that no row carries a whole text."""
        first, last = F.greatest(f["p"] - REACH, F.lit(0)), F.least(f["p"], F.size("words") - WINDOW)
        return F.struct(f["v"].alias("v"), first.alias("first"), F.slice("words", first + 1, last - first + WINDOW).alias("near"))

    for block in _blocks(prints, "v", most_broadcast):
        near = split.select("doc_id", "row_key", F.explode(F.transform(fingerprints(F.col("words")), around)).alias("f")).select("doc_id", "row_key", "f.*")
        spans.append(near.join(block, "v").withColumn("i", F.explode(F.sequence(F.lit(0), F.size("near") - WINDOW)))
                     .select("doc_id", "row_key", (F.col("first") + F.col("i")).alias("s"), F.lit(WINDOW).alias("n"),
                             _window(F.col("near"), F.col("i")).alias("window")))
    short = items.where(n.between(1, WINDOW - 1)).select(n.alias("n"), F.array_join("words", " ").alias("window")).distinct()
    for length in sorted(r["n"] for r in short.select("n").distinct().collect()):
        every = F.transform(F.sequence(F.lit(0), F.size("words") - length), lambda s: F.struct(
            s.alias("s"), F.lit(length).alias("n"), _window(F.col("words"), s, length).alias("window")))
        runs = split.where(F.size("words") >= length).select("doc_id", "row_key", F.explode(every).alias("run")).select("doc_id", "row_key", "run.*")
        spans.append(runs.join(broadcast_bounded(short.where(F.col("n") == length).select("window")), "window", "left_semi")
                     .select("doc_id", "row_key", "s", "n", "window"))
    found = spans[0]
    for more in spans[1:]:
        found = found.unionByName(more)
    hits = (found.join(broadcast_bounded(windows, most_broadcast // 10), "window")
            .groupBy("doc_id", "row_key").agg(F.sort_array(F.collect_set(F.struct("s", "n"))).alias("spans"),
                                              F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("doc_id").alias("id"), F.col("row_key").alias("key"), _covered(F.col("spans")).alias("n_hit"), "items"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    counted = keyed.select("doc_id", "row_key", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    return (counted.join(hits, (F.col("row_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """The overlap of every document with the benchmark."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("row_key")


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no window with ``items``, unchanged."""
    key = F.xxhash64(docs["doc_id"], docs["text"])
    return rows_found(docs, contamination(docs, items).where("contaminated"), "left_anti", row_key=key, doc_id=docs["doc_id"])
