"""Quality rules: fixed limits, then robust outliers among texts of the same kind.

Every text gets a few counts.  Texts with fewer than ten words or with more than a
fifth of their words in repeated five-word windows fail at once.  The others are
judged by how far their transformed counts lie from the bulk of texts of the same
language and source: a minimum-covariance-determinant estimate of centre and spread
per group, and a limit on the squared Mahalanobis distance.

The estimate starts from the plainest texts of the group and repeats concentration
steps: measure all distances, keep the nearest three quarters, estimate again.  The
nearest are found from counts and sums per group and distance class, so a group of
any size is reduced before it is shuffled and never sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.llm.common import WORD, let, rows_found, stored, table

WINDOW = 5
#: The statistics of a text.
STATISTICS = ("z_length", "z_symbols", "z_repeats", "z_lines")
#: Words that a text of the usual kind is lengthened by before its shares are taken, so that
#: a few words can't make an outlier, and the word length of those.
PRIOR_WORDS, PRIOR_LENGTH = 30, 5.5
SHARE = 0.75


def _even_chi2_below(x: float, freedom: int) -> float:
    """Probability that chi-square with an even number of degrees of freedom is below x."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))


def _even_chi2_point(p: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if _even_chi2_below(mid, freedom) < p else (low, mid)
    return high


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five whose word sequence stands twice or more in the text."""
    def by_hash(h: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                              lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(WINDOW)]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0)
                   .otherwise(_covered(w)))

    return F.when(F.size(words) < WINDOW, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), by_hash))


def _covered(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs twice or more."""
    def repeated(s: Column) -> Column:
        same = F.filter(s, lambda x, i: (F.get(s, i + 1)["h"] == x["h"])
                        | (F.when(i > 0, F.get(s, i - 1)["h"]) == x["h"]))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def width(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.coalesce(F.least(F.lit(WINDOW), F.get(at, i + 1) - p),
                                                        F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return let(let(ordered, repeated), width)


def text_counts(text: Column) -> Column:
    """A struct of counts of one text; a null text counts as empty."""
    def of(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return let(F.regexp_extract_all(t, F.lit(WORD), F.lit(0)), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines")))

    return let(F.coalesce(text, F.lit("")), of)


def _vector() -> dict[str, Column]:
    words = F.col("n_words") + PRIOR_WORDS
    return {
        "z_length": F.log((F.col("word_chars") + PRIOR_WORDS * PRIOR_LENGTH) / words),
        "z_symbols": F.sqrt(F.col("n_symbols") / words),
        "z_repeats": F.sqrt(F.col("n_repeat_words") / words),
        "z_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)),
    }


def _chance() -> dict[str, Column]:
    """The variance that chance alone gives each statistic of a text of this length.

    The root of a count varies by a quarter, whatever the count; repeated words come at least two windows at a time.
    Word lengths differ by about half their mean.
    """
    words = F.col("n_words") + PRIOR_WORDS
    return {"c_length": 0.25 / words, "c_symbols": 0.25 / words, "c_repeats": 2 * WINDOW * 0.25 / words, "c_lines": 0.25 / (F.col("n_lines") + 5)}


def _grouped(counted: DataFrame, least: int) -> DataFrame:
    """Adds ``group``: language and source; the language's other sources together where a
    source has fewer than ``least`` texts; and all such rests together where those are few.
    Only texts within the fixed limits count, as the estimates are made from those."""
    by_lang = Window.partitionBy("lang")
    kinds = (counted.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
             .withColumn("rest", F.sum(F.when(F.col("n") < least, F.col("n"))).over(by_lang))
             .select(F.col("lang").alias("l"), F.col("source").alias("s"),
                     F.when(F.col("n") >= least, F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"}))
                     .when(F.col("rest") >= least, F.to_json(F.struct("lang"), {"ignoreNullFields": "false"}))
                     .otherwise("rest").alias("group")))
    return (counted.join(kinds, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
            .drop("l", "s"))


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the group's centre ``m_*`` by its Cholesky factor ``f_*``.

    Chance makes short texts differ more, so their deviations count for less: ``k_*`` is its usual variance in the group.
    """
    total, solved = F.lit(0.0), []
    for i, (name, chance) in enumerate(zip(names, _chance(), strict=True)):
        rest = (F.col(name) - F.col(f"m_{i}")) * F.least(F.lit(1.0), F.sqrt(F.col(f"k_{i}") / F.col(chance)))
        for j, y in enumerate(solved):
            rest = rest - F.col(f"f_{i}{j}") * y
        solved.append(rest / F.col(f"f_{i}{i}"))
        total = total + solved[-1] * solved[-1]
    return total


def _estimates(sums: DataFrame, names: list[str], widen: float) -> DataFrame:
    """Centre and Cholesky factor per group from summed statistics and products.

    Where most texts of a group share one value, such as no symbols at all, its spread is what chance gives
    texts of their length.
    """
    p = range(len(names))
    out = sums.select("group", "n", *[(F.col(f"s_{i}") / F.col("n")).alias(f"m_{i}") for i in p],
                      *[F.col(f"q_{i}{j}") for i in p for j in range(i + 1)], *[(F.col(f"k_{i}") / F.col("n")).alias(f"k_{i}") for i in p])
    for i in p:
        for j in range(i + 1):
            value = widen * (F.col(f"q_{i}{j}") / F.col("n") - F.col(f"m_{i}") * F.col(f"m_{j}"))
            if i == j:
                value = F.greatest(value, F.col(f"k_{i}"))
            for k in range(j):
                value = value - F.col(f"f_{i}{k}") * F.col(f"f_{j}{k}")
            out = out.withColumn(f"f_{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j
                                 else value / F.col(f"f_{j}{j}"))
    return out.drop(*[f"q_{i}{j}" for i in p for j in range(i + 1)])


def group_estimates(texts: DataFrame, steps: int = 4, share: float = SHARE) -> DataFrame:
    """Minimum-covariance-determinant centre and factor per ``group`` of ``texts``."""
    names = list(STATISTICS)
    p = range(len(names))
    inner = _even_chi2_point(share, len(names))
    widen = share / _even_chi2_below(inner, len(names) + 2)
    sums = ([F.sum(names[i]).alias(f"s_{i}") for i in p]
            + [F.sum(F.col(names[i]) * F.col(names[j])).alias(f"q_{i}{j}") for i in p for j in range(i + 1)]
            + [F.sum(c).alias(f"k_{i}") for i, c in enumerate(_chance())])
    columns = ["n", *[f"s_{i}" for i in p], *[f"q_{i}{j}" for i in p for j in range(i + 1)], *[f"k_{i}" for i in p]]
    # The first step takes the texts with the fewest symbols and repetitions as nearest.
    plain = sum((F.pow(F.col(z), 2) / F.col(c) for z, c in zip(STATISTICS, _chance(), strict=True) if z != "z_length"), F.lit(0.0))
    measured = texts.withColumn("far", plain)
    found = None
    for _ in range(steps + 1):
        classes = (measured.withColumn("class", F.floor(16 * F.log2(1 + F.least(F.col("far"), F.lit(1e9)))))
                   .groupBy("group", "class").agg(F.count("*").alias("n"), *sums))
        inward = Window.partitionBy("group").orderBy("class")
        nearest = (classes.withColumn("before", F.sum("n").over(inward) - F.col("n"))
                   .withColumn("all", F.sum("n").over(Window.partitionBy("group")))
                   .where(F.col("before") < share * F.col("all"))
                   .groupBy("group").agg(*[F.sum(c).alias(c) for c in columns]))
        found = stored(_estimates(nearest, names, widen), "quality-estimates")
        measured = texts.join(found.drop("n"), "group").withColumn("far", _distance(names))
    return found


def judged(docs: DataFrame, least: int = 50, tail: float = 1e-7) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): counts and verdict.

    A null text counts as empty; null languages and sources are kinds of their own.
    ``least``: texts within the fixed limits that a group needs for an estimate of its own; where even the rest of
    all has fewer, only the fixed limits hold.  ``tail``: the share of normally distributed
    texts that the distance would reject.  ``row_key`` tells rows apart that share an id.
    """
    counted = stored(docs.select(
        "doc_id", "lang", "source", F.xxhash64("doc_id", "text", "lang", "source").alias("row_key"),
        text_counts(F.col("text")).alias("c")).select("doc_id", "lang", "source", "row_key", "c.*")
        .withColumns({**_vector(), **_chance()}), "quality-counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    texts = _grouped(counted.withColumn("base_failed", failed), least)
    found = group_estimates(texts.where(~F.col("base_failed")))
    limit = _even_chi2_point(1 - tail, len(STATISTICS))
    far = F.when(F.col("n") >= least * SHARE, _distance(list(STATISTICS)))
    return (texts.join(found, "group", "left").withColumn("distance", far)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judged(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def without_rejected(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    key = F.xxhash64(docs["doc_id"], docs["text"], docs["lang"], docs["source"])
    return rows_found(docs, judged(docs).where(~F.col("kept")), "left_anti", row_key=key, doc_id=docs["doc_id"])
