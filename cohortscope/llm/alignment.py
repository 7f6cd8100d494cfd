"""Which tokens of two tokenizers stand for the same text, and how common each pairing is.

Both tokenizers' tokens are laid along the bytes of a text.  Two tokens whose bytes overlap are
linked, and the places where both end a token cut the text into the smallest groups that
translate into each other.  A pair of ids counts in how many documents it is linked.

The counts of all documents live in plain vectors without keys: a minimal perfect hash gives each
distinct pair its place.  Each task adds up a vector of its own, and the vectors are summed as a
tree.  A second pass aligns the documents again and looks the counts up; the pairs themselves,
kept in the order of their places, show whether a looked-up pair is the one that was counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import mixed, slices, stored, table
from cohortscope.llm.tokens import ByteTokens, Parts, PieceTokens, Spelling, joined, once, spread, tokenizer_bytes, tokenizer_file

#: Distinct pairs whose counts are broadcast at once; more are looked up in further passes.  How
#: many pairs there are is bounded by the two vocabularies, not by the documents.
PAIRS = 8_000_000
_LOW = np.int64((1 << 32) - 1)


class PerfectHash:
    """Gives each of n distinct numbers its own place below n, in a few bits for each.

    On every level the numbers left are thrown into a row of bits; those that hit a bit alone
    keep it, and the others go on to the next level.  A number's place is the count of bits before its own.
    """

    def __init__(self, keys: np.ndarray, room: float = 1.5):
        self.starts, rows, left = [0], [], keys.astype(np.uint64)
        while len(left):
            size = int(room * len(left)) + 64 & ~63
            at = self._throw(left, len(rows), size)
            alone = np.bincount(at, minlength=size) == 1
            rows.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.starts.append(self.starts[-1] + size)
            left = left[~alone[at]]
        self.bits = np.concatenate([*rows, np.zeros(1, np.uint64)])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)[:-1]])

    @staticmethod
    def _throw(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (2**64 - 1))) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The places of ``keys``; those of numbers that weren't hashed may be any, or -1."""
        out, left, keys = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), keys.astype(np.uint64)
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:], strict=False)):
            at = start + self._throw(keys[left], level, end - start)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[at >> 6] + lower)[hit]
            left = left[~hit]
        return out


@dataclass
class Counts:
    """Pairs of ids, in the order of their places, with the number of documents that link each."""

    hash: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray  # whether no pair with the same first id has a higher count

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count and whether it is its first id's highest; 0 for pairs that aren't here."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = self.hash.places(keys)
        known = (at >= 0) & (self.keys[at] == keys)
        return self.counts[at] * known, self.best[at] & known


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for x in lists for i in x), np.int64, int(counts.sum())), counts


def _gives_back(ids: np.ndarray, counts: np.ndarray, spelling: Spelling, body: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each part of ``body``, whether its tokens' bytes are the part's."""
    n, size = len(counts), np.diff(bounds)
    part = np.repeat(np.arange(n), counts)
    good = np.bincount(part, spelling.length[ids], minlength=n) == size
    kept = ids[good[part]]
    same = spelling.bytes[spread(spelling.first[kept], spelling.length[kept])] == body[np.repeat(good, size)]
    good[np.repeat(np.flatnonzero(good), size[good])[~same]] = False
    return good


class Aligned:
    """The alignment of a batch of texts, made once for each distinct part of them.

    ``ok``: texts whose bytes both tokenizers give back; only these have tokens.
    """

    def __init__(self, texts: pa.Array, a: ByteTokens, b: PieceTokens):
        some = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
        spaced = pc.if_else(some, pc.binary_join_element_wise("", pc.fill_null(texts, ""), " "), "")
        self.parts = Parts(spaced)
        body, bounds = joined(self.parts.distinct)
        words = self.parts.distinct.to_pylist()
        (self.a, n_a), (self.b, n_b) = _flat(a.all_ids(words)), _flat(b.all_ids([w[1:] for w in words]))
        good = _gives_back(self.a, n_a, a.spelling, body, bounds) & _gives_back(self.b, n_b, b.spelling, body, bounds)
        self.a, self.b = self.a[np.repeat(good, n_a)], self.b[np.repeat(good, n_b)]
        self.n_a, self.n_b = n_a * good, n_b * good
        # Every part of the body between neighbouring ends belongs to just one pair of linked tokens.
        ends_a, ends_b = np.cumsum(a.spelling.length[self.a]), np.cumsum(b.spelling.length[self.b])
        size = int(ends_a[-1]) if len(ends_a) else 0
        is_a, is_b = np.zeros(size + 1, dtype=bool), np.zeros(size + 1, dtype=bool)
        is_a[ends_a], is_b[ends_b] = True, True
        ends = np.flatnonzero(is_a | is_b)
        of_a, of_b = np.cumsum(is_a)[ends] - is_a[ends], np.cumsum(is_b)[ends] - is_b[ends]
        self.pairs = self.a[of_a] << 32 | self.b[of_b]
        part_ends = np.cumsum(np.diff(bounds) * good)
        self.n_links = np.diff(np.searchsorted(ends, part_ends, side="right"), prepend=0)
        both = np.flatnonzero(is_a & is_b)
        self.n_groups = np.diff(np.searchsorted(both, part_ends, side="right"), prepend=0)
        self.group_a, self.group_b = np.searchsorted(ends_a, both, side="right"), np.searchsorted(ends_b, both, side="right")
        self.ok = self.of_texts(~good) == 0

    def of_texts(self, of_parts: np.ndarray) -> np.ndarray:
        """The texts' sums of a value that each part has."""
        sums = np.concatenate([[0], np.cumsum(of_parts[self.parts.code], dtype=np.int64)])
        return np.diff(sums[self.parts.first])

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs with the number of texts that link each."""
        pairs, code = np.unique(self.pairs, return_inverse=True)
        text = np.repeat(np.arange(len(self.ok)), np.diff(self.parts.first))
        once_each = np.unique((text << 32 | self.parts.code)[self.ok[text]])
        text, part = once_each >> 32, once_each & _LOW
        first = np.cumsum(self.n_links) - self.n_links
        linked = np.unique(np.repeat(text, self.n_links[part]) << 32 | code[spread(first[part], self.n_links[part])])
        n = np.bincount(linked & _LOW, minlength=len(pairs))
        return pairs[n > 0], n[n > 0]

    def groups(self) -> pa.Array:
        """Per text its groups, such as ``a1,a2|b1;a3|b2,b3``."""
        def lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
            strings = pa.array(ids).cast(pa.large_string())
            return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends])), strings), comma)

        comma, bar, semicolon = (pa.scalar(x, pa.large_string()) for x in ",|;")
        groups = pc.binary_join_element_wise(lists(self.a, self.group_a), lists(self.b, self.group_b), bar)
        parts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(self.n_groups)])), groups), semicolon)
        texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(self.parts.first), parts.take(pa.array(self.parts.code))), semicolon)
        return pc.if_else(pa.array(self.ok), texts, pa.scalar("", pa.large_string())).cast(pa.string())


type Aligner = Callable[[pa.Array], Iterator[Aligned]]


def _aligner(spark: SparkSession, definition: str, model: bytes) -> Aligner:
    """A function that aligns a batch's texts some at a time; the tokenizers last as long as the worker."""
    shared = spark.sparkContext.broadcast((definition, model))

    def align(texts: pa.Array) -> Iterator[Aligned]:
        a, b = once(ByteTokens, shared.value[0]), once(PieceTokens, shared.value[1])
        for part in slices(texts, size=4 << 20):
            yield Aligned(part.cast(pa.string()), a, b)

    return align


def linked_pairs(docs: DataFrame, align: Aligner) -> DataFrame:
    """Pairs linked in ``docs`` (text) with the number of texts, ``n``; a pair comes once or more from each task."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for found in align(batch.column("text")):
                new, counts = found.counted()
                together, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
                keys, n = together, np.bincount(at, np.concatenate([n, counts]), minlength=len(together)).astype(np.int64)
                if len(keys) > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["pair", "n"])
                    keys, n = keys[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["pair", "n"])

    return docs.select("text").mapInArrow(link, "pair long, n long")


def counted(linked: DataFrame, distinct: DataFrame) -> Counts:
    """The sums of ``linked`` (pair, n), whose pairs are ``distinct`` (pair) and few enough for a task."""
    parts = distinct.mapInArrow(_as_bytes, "keys binary").toLocalIterator()
    keys = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["keys"], np.int64) for r in parts)])
    hashed = PerfectHash(keys)
    ordered = np.empty_like(keys)
    ordered[hashed.places(keys)] = keys
    counts = _summed(linked, hashed, len(keys))
    first = ordered >> 32
    most = np.zeros(int(first.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(most, first, counts)
    return Counts(hashed, ordered, counts, counts == most[first])


def _as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"keys": [batch.column(0).to_numpy().tobytes()]})


def _summed(linked: DataFrame, hashed: PerfectHash, size: int, fan: int = 8) -> np.ndarray:
    """The counts of ``linked`` (pair, n) by place: a vector from each task, added up ``fan`` at a time."""
    shared = linked.sparkSession.sparkContext.broadcast(hashed)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:  # a batch may hold rows of several tasks, so a pair more than once
            np.add.at(total, shared.value.places(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    vectors = linked.mapInArrow(fill, "counts binary")
    while True:
        vectors = stored(vectors, "vectors")
        n = vectors.count()
        if n <= 1:
            break
        vectors = vectors.repartition(-(-n // fan)).mapInArrow(add, "counts binary")
    return np.frombuffer(vectors.first()["counts"], np.int64)


def _looked_up(rows: DataFrame, align: Aligner, counts: Counts) -> DataFrame:
    """``rows`` (row, doc_id, text) aligned, with what ``counts`` knows of their links."""
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found in align(batch.column("text")):
                pairs, code = np.unique(found.pairs, return_inverse=True)
                count, best = shared.value.look_up(pairs)
                ends = np.cumsum(found.n_links)
                count, best = (np.diff(np.concatenate([[0], np.cumsum(x[code], dtype=np.int64)])[np.concatenate([[0], ends])]) for x in (count, best))
                numbers = [pa.array(found.of_texts(x) * found.ok) for x in (found.n_a, found.n_b, found.n_groups, found.n_links, best, count)]
                n = len(found.ok)
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(at, n), batch.column("doc_id").slice(at, n), *numbers, found.groups()],
                                                 ["row", "doc_id", *_NUMBERS, "groups"])
                at += n

    return rows.mapInArrow(look_up, f"row long, doc_id {dict(rows.dtypes)['doc_id']}, {', '.join(f'{c} long' for c in _NUMBERS)}, groups string")


_NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def aligned(docs: DataFrame, definition: str, model: bytes, most_pairs: int = PAIRS) -> DataFrame:
    """How the tokens of two tokenizers correspond in each row of ``docs`` (doc_id, text).

    ``definition`` is a byte-level tokenizer's JSON text and ``model`` a piece model; both encode the
    text after a space.  ``groups`` lists the ids that translate into each other, such as
    ``a1,a2|b1;a3|b2,b3``.  ``n_links`` counts the overlapping pairs of tokens, ``count_sum`` adds up in how
    many rows of ``docs`` each such pair is linked, and ``n_best`` counts the links whose pair is the
    most common one of its first id, ties included.  Null and empty texts, and those that either
    tokenizer doesn't give back byte for byte, have zeros and no groups.  Repeated rows count each;
    other columns aren't looked at; no rows give none.
    """
    align = _aligner(docs.sparkSession, definition, model)
    linked = stored(linked_pairs(docs, align), "linked")
    distinct = stored(linked.select("pair").distinct(), "pairs")
    shards = -(-distinct.count() // most_pairs) or 1
    if shards == 1:
        rows = docs.select(F.lit(0).cast("long").alias("row"), "doc_id", "text")
        return _looked_up(rows, align, counted(linked, distinct)).drop("row")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered")
    of = F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(shards))  # all pairs of a first id come together
    whole, *more = (_looked_up(rows, align, counted(linked.where(of == s), distinct.where(of == s))) for s in range(shards))
    sums = whole.select("row", "n_best", "count_sum")
    for part in more:
        sums = sums.unionByName(part.select("row", "n_best", "count_sum"))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return whole.drop("n_best", "count_sum").join(sums, "row").select("doc_id", *_NUMBERS, "groups")


def aligned_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The correspondence of two public tokenizers in every document, with a checksum of the groups."""
    found = aligned(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_folder),
                    tokenizer_bytes("piece_bpe_32k.model", tokenizer_folder))
    checksum = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.withColumn("groups_sha256", checksum).drop("groups")
