"""Shared steps of the text operators: reading, storing, and words as arrays."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.session import run_folder

#: Characters that part words: space, and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_RANDOM = np.random.default_rng(20_240_601)
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 3  # odd and 3 modulo 4, so that it has an inverse and no short cycles
_STEP_BACK = pow(_STEP, -1, 2**64)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Cuts the lineage: later steps reread the files instead of computing again, also
    after executors were lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """All of ``rows``, or about ``most`` of them, chosen by a hash of ``keys`` where they are stored."""
    n, steps = rows.count(), 1 << 40
    return rows if n <= most else rows.where(F.pmod(F.xxhash64(*keys), F.lit(steps)) < most * steps // n)


def rows_found(docs: DataFrame, found: DataFrame, how: str, **keys: Column) -> DataFrame:
    """``docs`` with ("left_semi") or without ("left_anti") the rows whose ``keys`` are among ``found``'s columns of those names.

    The columns get names that no table has, so ``docs`` may have any columns.
    """
    names = {c: f"{c}_{uuid.uuid4().hex}" for c in keys}
    side = found.select(*[F.col(c).alias(names[c]) for c in keys]).distinct()
    return docs.join(side, reduce(and_, [value.eqNullSafe(F.col(names[c])) for c, value in keys.items()]), how)


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Spark SQL settings, with ``__`` for dots, for the jobs that run inside."""
    before = {k.replace("__", "."): spark.conf.get(k.replace("__", "."), None) for k in values}
    for k, v in values.items():
        spark.conf.set(k.replace("__", "."), v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a batch of texts as arrays: bounds in the UTF-8 bytes, hash and text number.

    ``first[i]:first[i + 1]`` are the words of text i.  A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        self.size = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + self.size + 1]
        data = texts.buffers()[2]
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.bytes = whole[offsets[0]:offsets[-1]] if self.size else whole[:0]
        self.bounds = offsets - offsets[0] if self.size else np.zeros(1, np.int64)
        inner = np.zeros(len(self.bytes) + 2, dtype=bool)  # one place more at either end
        inner[1:-1] = ~_IS_SPACE[self.bytes]
        edge = np.zeros(len(self.bytes) + 1, dtype=bool)
        edge[self.bounds] = True
        self.start = np.flatnonzero(inner[1:] & (~inner[:-1] | edge))
        self.end = np.flatnonzero(inner[:-1] & (~inner[1:] | edge))
        self.first = np.searchsorted(self.start, self.bounds)
        self.hash = self._hashes()

    def _hashes(self, block: int = 1 << 18) -> np.ndarray:
        """A polynomial in the word's bytes, from running sums over blocks of whole words."""
        out = np.empty(len(self.start), dtype=np.uint64)
        at = 0
        while at < len(out):
            low = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + block, side="right")))
            n = int(self.end[to - 1] - low)
            power, back = _powers(n)
            sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODE[self.bytes[low:low + n]] * power[:n], out=sums[1:])
            s, e = self.start[at:to] - low, self.end[at:to] - low
            out[at:to] = mixed((sums[e] - sums[s]) * back[s])
            at = to
        return out

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The number of the text that each word is from."""
        return np.repeat(np.arange(self.size), self.counts())

    def run_hashes(self, k: int) -> np.ndarray:
        """Hashes of ``k`` words from each word on, also where they cross into the next text."""
        n = max(0, len(self.hash) - k + 1)
        sums = np.zeros(n, dtype=np.uint64)
        for i in range(k):
            sums = sums * np.uint64(_STEP) + self.hash[i:i + n]
        return mixed(sums)

    def run_starts(self, k: int) -> np.ndarray:
        """The first words of all runs of ``k`` words within a text."""
        n = max(0, len(self.hash) - k + 1)
        return np.flatnonzero(np.arange(n) + k <= np.repeat(self.first[1:], self.counts())[:n])


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers 0 to n of the polynomial's step and of its inverse; kept up to the usual block."""
    if len(_POWERS[0]) > n:
        return _POWERS
    made = []
    for base in (_STEP, _STEP_BACK):
        p = np.full(n + 1, base, dtype=np.uint64)
        p[0] = 1
        made.append(np.cumprod(p))
    if n <= 1 << 19:
        _POWERS[:] = made
    return made


def slices(texts: pa.Array, size: int = 1 << 17, most: int = 1 << 15) -> list[pa.Array]:
    """``texts`` in order, in parts of about ``size`` bytes, or one longer text, and ``most`` texts."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    out, at, room = [], 0, size
    for i, n in enumerate(lengths.tolist()):
        if i > at and (room < n or i - at >= most):
            out.append(texts.slice(at, i - at))
            at, room = i, size
        room -= n
    return [*out, texts.slice(at)] if at < len(texts) else out
