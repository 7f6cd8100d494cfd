"""Near-duplicate documents by consistent weighted sampling.

A text is a bag of five-word shingles weighted by TF-IDF.  Improved consistent weighted
sampling draws, for each of a number of hash functions, one shingle and level such that two
texts draw the same with the probability of their weighted Jaccard similarity.  Texts that
agree in all draws of a band are candidates, and candidates are linked if their similarity,
computed from the texts, reaches the threshold.  A class is a connected component of links.

In a large group of copies the shared shingles are frequent, and weigh less than what a copy
has changed.  So the plain similarity, in which each distinct shingle counts the same, links
texts as well, and texts whose weights aren't all 1 are also drawn from with all weights 1.

Equal texts are one node throughout.  Texts connected by common bands are a neighbourhood; each
is brought together once, in blocks of bounded size, and searched for links there.  A text that is
connected already isn't compared again, so a group of copies takes about one comparison for each.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import Words, mixed, rows_found, settings, slices, stored, table

SHINGLE = 5
SIMILARITY = 0.8
ROUNDING = 1e-9
#: Each band is three of thirty draws, and each draw in two bands.  A pair with similarity 0.8 is
#: missed once in 20,000 times, one with 0.85 once in 400,000.
DRAWS = 30
BANDS = np.concatenate([np.random.default_rng(5).permutation(DRAWS).reshape(-1, 3),
                        np.random.default_rng(6).permutation(DRAWS).reshape(-1, 3)])
#: Shingles in fewer than this share of all texts count as equally rare.  That bounds the
#: table of frequent ones: it has at most the mean number of shingles of a text over this.
FREQUENT = 0.05
#: Text that a task compares at once; neighbourhoods with more are cut into blocks of this size.
BLOCK_BYTES = 8 << 20
_TEXT_BITS, _BUCKET_BITS = 16, 16
_MASK = np.uint64((1 << (64 - _TEXT_BITS)) - 1)


@dataclass
class Frequencies:
    """The number of distinct texts, and the frequent shingles (sorted) with the numbers of texts they are in."""

    texts: int
    shingles: np.ndarray
    counts: np.ndarray

    def weights(self, shingles: np.ndarray, times: np.ndarray) -> np.ndarray:
        """TF-IDF as a multiple of what a rare shingle weighs that occurs once."""
        share = np.ones(len(shingles))
        if len(self.shingles):
            at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
            known = self.shingles[at] == shingles
            rare = np.log(1 + self.texts / max(1.0, FREQUENT * self.texts))
            share[known] = np.log(1 + self.texts / self.counts[at[known]]) / rare
        return times * share


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle and times for all distinct shingles of up to 2**16 texts."""
    words = Words(texts)
    at = words.run_starts(SHINGLE)
    hashes = words.run_hashes(SHINGLE)[at]
    keys = np.sort(words.owner()[at].astype(np.uint64) << np.uint64(64 - _TEXT_BITS) | hashes >> np.uint64(_TEXT_BITS))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(first, append=len(keys))
    return (keys[first] >> np.uint64(64 - _TEXT_BITS)).astype(np.int64), keys[first] & _MASK, times


def frequencies(docs: DataFrame) -> Frequencies:
    """Document frequencies over the distinct texts of ``docs`` (node, text); copies count once.

    Rows are first counted per bucket of shingles.  Only shingles in buckets with enough of
    them can be frequent; just those are brought together by text and counted one by one.
    """
    n = docs.select("node").distinct().count()
    least = max(2.0, FREQUENT * n)
    shift = np.uint64(64 - _TEXT_BITS - _BUCKET_BITS)

    def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << _BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                sums += np.bincount((_bags(part)[1] >> shift).astype(np.int64), minlength=len(sums))
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], ["key", "n"])

    def total(df: DataFrame) -> list:
        return df.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()

    heavy = np.zeros(1 << _BUCKET_BITS, dtype=bool)
    heavy[[r["key"] for r in total(docs.select("text").mapInArrow(by_bucket, "key long, n long"))]] = True

    def by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                text, shingles, _ = _bags(part)
                some = heavy[(shingles >> shift).astype(np.int64)]
                ends = np.cumsum([0, *np.bincount(text[some], minlength=len(part))], dtype=np.int32)
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles[some].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(at, len(part)), found], ["node", "shingles"])
                at += len(part)

    def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    if not heavy.any():
        return Frequencies(n, np.zeros(0, np.uint64), np.zeros(0))
    once = (docs.select("node", "text").mapInArrow(by_text, "node binary, shingles array<long>").where(F.size("shingles") > 0)
            .groupBy("node").agg(F.first("shingles").alias("shingles")).select("shingles"))
    rows = sorted(total(once.mapInArrow(one_by_one, "key long, n long")))
    return Frequencies(n, np.array([r["key"] for r in rows], dtype=np.uint64), np.array([r["n"] for r in rows], dtype=float))


def _gamma_levels(n: int = 256) -> np.ndarray:
    """Middles of ``n`` equally likely ranges of Gamma(2, 1), where P(below x) = 1 - (1 + x) exp(-x)."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


#: r and b of a draw for 16 random bits, eight for each.
_R = np.repeat(_gamma_levels(), 256).astype(np.float32)
_B = np.tile((np.arange(256) + 0.5) / 256, 256).astype(np.float32)


def _draws(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, draws: int) -> np.ndarray:
    """For each text that has shingles, a 32-bit number per draw; equal where shingle and level are.

    Follows Ioffe's improved consistent weighted sampling: r and c from Gamma(2, 1), b uniform,
    level t = floor(log(weight) / r + b); the draw is the shingle with least c / exp(r (t - b + 1)).
    """
    first = np.flatnonzero(np.diff(text, prepend=-1))
    out = np.empty((len(first), draws), dtype=np.uint32)
    log_weight = np.log(weights).astype(np.float32)
    high, unit = np.uint64(32), np.float32(2.0**-32)
    for k in range(draws):
        a = (shingles + np.uint64((2 * k + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))) * np.uint64(0xBF58476D1CE4E5B9)
        a ^= a >> high
        a *= np.uint64(0x94D049BB133111EB)
        a ^= a >> high
        u = (a.view(np.uint32).astype(np.float32) + np.float32(1)) * unit  # two for each shingle
        log_c = np.log(np.maximum(-np.log(u[::2] * u[1::2]), np.float32(1e-7)))
        b = a * np.uint64(0xD6E8FEB86659FD93)
        at = (b >> np.uint64(48)).astype(np.int64)
        r, shift = _R[at], _B[at]
        level = np.floor(log_weight / r + shift)
        size = (log_c - r * (level - shift + 1)).view(np.uint32)
        size ^= np.where(size >> 31, np.uint32(0xFFFFFFFF), np.uint32(0x80000000))  # now ordered as the numbers are
        name = b.view(np.uint32)[::2] ^ level.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)
        out[:, k] = np.minimum.reduceat(size.astype(np.uint64) << high | name, first).astype(np.uint32)
    return out


def _node(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _band_keys(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text that has shingles, a key per band."""
    drawn = _draws(text, shingles, weights, DRAWS).astype(np.uint64)
    key = np.arange(len(BANDS), dtype=np.uint64)
    for k in BANDS.T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + drawn[:, k])
    return key.astype(np.int64)


def signatures(docs: DataFrame, frequent: Frequencies) -> DataFrame:
    """``docs`` (node, text) with a key per band; none for texts under five words.

    Texts whose weights aren't all 1 have as many keys again, drawn with all weights 1.  For
    others those would be the same.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                text, shingles, times = _bags(part)
                weights = shared.value.weights(shingles, times)
                uneven = np.bincount(text, weights != 1, minlength=len(part))[text] > 0
                owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for some, weight in ((slice(None), weights), (uneven, np.ones(len(text)))):
                    if len(text[some]):
                        owners.append(np.repeat(np.unique(text[some]), len(BANDS)))
                        keys.append(_band_keys(text[some], shingles[some], weight[some]).ravel())
                owner, key = np.concatenate(owners), np.concatenate(keys)
                ends = np.cumsum([0, *np.bincount(owner, minlength=len(part))], dtype=np.int32)
                bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(key[np.argsort(owner, kind="stable")]))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(at, len(part)), bands], ["node", "bands"])
                at += len(part)

    return docs.select("node", "text").mapInArrow(sign, "node binary, bands array<long>")


def _both_keys(bands: pa.ListArray) -> np.ndarray:
    """A row per text: its keys by weight, then those with all weights 1."""
    ends = np.cumsum(bands.value_lengths().to_numpy())
    first = np.concatenate([[0], ends[:-1]])
    own = np.arange(len(BANDS))
    return bands.flatten().to_numpy()[np.hstack([first[:, None] + own, ends[:, None] - len(BANDS) + own])]


class Bags:
    """The weighted shingles of several texts, to compare one with many at once."""

    def __init__(self, texts: pa.Array, frequent: Frequencies):
        found, at = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for part in slices(texts, size=1 << 20):
            text, shingles, times = _bags(part)
            found.append((text + at, shingles, times))
            at += len(part)
        text, shingles, times = map(np.concatenate, zip(*found, strict=True))
        self.weights = frequent.weights(shingles, times)
        distinct, self.codes = np.unique(shingles, return_inverse=True)
        self.first = np.searchsorted(text, np.arange(len(texts) + 1))
        self.total = np.bincount(text, self.weights, minlength=len(texts))
        self.distinct = np.diff(self.first)
        self.one = np.zeros(len(distinct))

    def comparable(self, x: int, others: np.ndarray) -> np.ndarray:
        """Whether the sizes of text ``x`` and each of ``others`` allow enough similarity."""
        return np.logical_or(*[np.minimum(n[others], n[x]) >= (SIMILARITY - ROUNDING) * np.maximum(n[others], n[x])
                               for n in (self.total, self.distinct)])

    def similarities(self, x: int, others: np.ndarray) -> np.ndarray:
        """Jaccard similarity of text ``x`` and each of ``others``, weighted or plain, whichever is more; all have shingles."""
        mine = slice(self.first[x], self.first[x + 1])
        self.one[self.codes[mine]] = self.weights[mine]
        counts = self.distinct[others]
        starts = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(self.first[others] - starts, counts)
        weights = self.one[self.codes[at]]
        both = np.add.reduceat(np.minimum(weights, self.weights[at]), starts)
        common = np.add.reduceat((weights > 0).astype(np.int64), starts)
        self.one[self.codes[mine]] = 0
        return np.maximum(both / (self.total[x] + self.total[others] - both), common / (self.distinct[x] + counts - common))


def spanning_links(bags: Bags, bands: np.ndarray, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the same texts as all links between texts with a common band.

    Searches breadth-first, from the texts with most company in their bands, and compares a text
    only with those not reached yet.  With ``side``, only links between the two sides count.
    """
    _, of, times = np.unique(bands, return_inverse=True, return_counts=True)
    left = np.argsort(-times[of].reshape(bands.shape).sum(axis=1), kind="stable")
    found = []
    while len(left):
        reached, left = [left[0]], left[1:]
        for x in reached:  # grows while it is read
            near = (bands[left] == bands[x]).any(axis=1)
            near &= bags.comparable(x, left)
            if side is not None:
                near &= side[left] != side[x]
            some = np.flatnonzero(near)
            if len(some):
                some = some[bags.similarities(x, left[some]) >= SIMILARITY - ROUNDING]
                found += [(x, y) for y in left[some]]
                reached += left[some].tolist()
                left = np.delete(left, some)
    return found


def links(texts: DataFrame, frequent: Frequencies, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Links (a, b) of ``texts`` (node, text, bands, hood) that give the same components as all links.

    Texts of different neighbourhoods (``hood``) have no band in common.  Small neighbourhoods share
    a task.  Those over ``block_bytes`` are cut into blocks, and each two blocks are compared in a
    task of their own, so that no task holds more than two.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def compare(group: pa.Table) -> pa.Table:
        bands = _both_keys(group.column("bands").combine_chunks())
        side = group.column("block").to_numpy() if group.column("low")[0] != group.column("high")[0] else None
        found = spanning_links(Bags(group.column("text").combine_chunks(), shared.value), bands, side)
        ends = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": group.column("node").take(pa.array(ends[:, 0])), "b": group.column("node").take(pa.array(ends[:, 1]))})

    size = F.greatest(F.octet_length("text"), F.lit(1024))
    sizes = stored(texts.groupBy("hood").agg(F.sum(size).alias("size")), "sizes")
    tasks = (sizes.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1
    # Only the few large neighbourhoods are joined, so that Spark needn't move the texts for it.
    large = stored(sizes.where(F.col("size") > block_bytes).select("hood", F.ceil(F.col("size") / F.lit(block_bytes)).cast("int").alias("blocks")), "large")
    dealt = (texts.join(large, "hood", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "text", "bands", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("hood"), F.lit(tasks))).otherwise(F.xxhash64("hood")).alias("task")))
    return dealt.groupBy("task", "low", "high").applyInArrow(compare, "a binary, b binary")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for all nodes of ``edges`` (a, b)."""
    both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root")), "roots")
    while True:
        around = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = (roots.join(around, roots["node"] == around["a"])
                 .select("node", F.least("root", "near").alias("root"), F.col("root").alias("before")))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        new = stored(lower.join(above, "root").select("node", F.least("root", "top").alias("root"), "before"), "roots")
        if not new.where(F.col("root") != F.col("before")).take(1):
            return new.select("node", "root")
        roots = new.select("node", "root")


def neighbourhoods(members: DataFrame) -> DataFrame:
    """``node`` and ``root`` for all nodes of ``members`` (node, band) that share a band, directly or through others.

    Nodes are first linked to one neighbour each.  Only what links the groups found so is looked at again.
    """
    shared = members.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    near = stored(members.join(shared, "band").where("node != a").groupBy("a", F.col("node").alias("b")).agg(F.lit(1)).select("a", "b"), "near")
    groups = components(near.groupBy("b").agg(F.min("a").alias("a")))
    a, b = (groups.select(F.col("node").alias(x), F.col("root").alias(f"of_{x}")) for x in "ab")
    between = stored(near.join(b, "b").where("a != of_b").join(a, "a").where("of_a != of_b").select(
        F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct(), "between")
    above = components(between).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return stored(groups.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "hoods")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its node and class.

    ``group_id`` is the least doc_id of the class, ``kept`` whether the row is the one to keep
    (equal rows are all marked).  Texts under five words only have equal texts as duplicates;
    null and blank texts have none.
    """
    rows = docs.select("doc_id", "text", _node(F.col("text")).alias("node")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    frequent = frequencies(rows)
    signed = stored(signatures(rows, frequent).groupBy("node").agg(F.first("bands").alias("bands")), "signatures")
    hoods = neighbourhoods(signed.select("node", F.explode("bands").alias("band")))
    # Most texts have no neighbours.  A filter of those that have keeps the others from being moved.
    with settings(docs.sparkSession, spark__sql__optimizer__runtime__bloomFilter__enabled="true",
                  spark__sql__optimizer__runtime__bloomFilter__applicationSideScanSizeThreshold="0",
                  spark__sql__optimizer__runtime__bloomFilter__creationSideThreshold="100GB"):
        texts = (rows.join(hoods.where(F.col("node") > F.lit(b"")), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
                 .join(hoods.join(signed, "node").withColumnRenamed("root", "hood"), "node"))
        texts = stored(texts, "texts")
    roots = components(links(texts, frequent))
    of = (docs.select("doc_id", _node(F.col("text")).alias("node"), F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("some"))
          .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    of = stored(of, "classes")
    least = of.where("some").groupBy("root").agg(F.min(F.struct("doc_id", "node")).alias("least"))
    alone = ~F.coalesce("some", F.lit(False))
    return of.join(least, "root", "left").select(
        "doc_id", "node", F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("group_id"),
        (alone | F.struct("doc_id", "node").eqNullSafe(F.col("least"))).alias("kept"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document; documents without duplicates are classes of their own."""
    return near_duplicates(table(spark, folder, "documents")).select("doc_id", "group_id", "kept")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class, unchanged; null and blank texts all stay."""
    kept = near_duplicates(docs).where("kept")
    node = f"node_{uuid.uuid4().hex}"
    keyed = docs.withColumn(node, _node(docs["text"]))
    blank = docs.where(~F.coalesce(docs["text"].rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    some = keyed.where(docs["text"].rlike(r"[^\x20\x09-\x0D]"))
    found = rows_found(some, kept, "left_semi", node=some[node], doc_id=some["doc_id"])
    return found.dropDuplicates(["doc_id", node]).drop(node).unionByName(blank)
