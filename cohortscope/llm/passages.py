"""Passages that recur in other documents, and the texts without their repetitions.

A window is thirteen words in a row.  A window counts as repeated in a document if a document
with a smaller id has it too; all words inside repeated windows are removed.

Documents are dealt into shards.  First the shards exchange short phrases: of every window
the five-word run with the least hash, which equal windows share.  Only windows whose phrase
another shard has too are then exchanged themselves, with the smallest document id they occur
in.  That confirms the recurring passages.  Each shard compiles those of its documents into
Aho-Corasick automata, streams all its documents through them, and removes every occurrence
in a document that isn't the first.

Shards exchange sorted arrays of distinct hashes, so a passage takes one entry for each shard,
however many of its documents have it.  Hashes have 64 bits.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import Words, table

WINDOW = 13
PHRASE = 5
_MESSAGE = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), ("keys", pa.binary()), ("ids", pa.binary())])
_MESSAGE_SQL = "bucket int, shard int, keys binary, ids binary"


class Windows:
    """The windows of a shard's documents: hash, phrase, first word and document id."""

    def __init__(self, docs: pa.Table):
        self.words = Words(docs.column("text").combine_chunks())
        self.at = self.words.run_starts(WINDOW)
        self.hash = self.words.run_hashes(WINDOW)[self.at]
        self.ids = docs.column("order").to_numpy()
        self.id = self.ids[self.words.owner()[self.at]]

    def phrases(self) -> np.ndarray:
        least = self.words.run_hashes(PHRASE)
        reach = WINDOW - PHRASE + 1  # runs in a window
        step = 1
        while 2 * step <= reach:
            least = np.minimum(least[:len(least) - step], least[step:])
            step *= 2
        if reach > step:
            least = np.minimum(least[:len(least) - reach + step], least[reach - step:])
        return least[self.at]


def _firsts(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the least id of each."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.minimum.reduceat(ids, first) if len(first) else ids


def _members(keys: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in the sorted ``held``, and where."""
    if not len(held):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
    return held[at] == keys, at


def _messages(shard: int, keys: np.ndarray, ids: np.ndarray | None, buckets: int) -> pa.Table:
    """Sorted keys, cut into one message for each bucket that gets any."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(keys) else np.zeros(1, np.int64)
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.Table.from_arrays([
        pa.array(bucket[cuts[:-1]].astype(np.int32) if spans else [], pa.int32()), pa.array([shard] * len(spans), pa.int32()),
        pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
        pa.array([ids[a:b].tobytes() if ids is not None else b"" for a, b in spans], pa.binary())], schema=_MESSAGE)


def _answers(messages: pa.Table) -> pa.Table:
    """For each shard, its keys that others have too; with ids, those that another has a smaller id for."""
    read = [np.frombuffer(x, np.uint64) for x in messages.column("keys").to_pylist()]
    ids = np.concatenate([np.frombuffer(x, np.int64) for x in messages.column("ids").to_pylist()])
    shard = np.repeat(messages.column("shard").to_numpy(), list(map(len, read)))
    keys = np.concatenate(read)
    order = np.argsort(keys)
    keys, shard = keys[order], shard[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    times = np.diff(first, append=len(keys))
    if len(ids):
        least = np.repeat(np.minimum.reduceat(ids[order], first), times)
        chosen = ids[order] > least
    else:
        least, chosen = np.zeros(len(keys), np.int64), np.repeat(times, times) > 1
    keys, shard, least = keys[chosen], shard[chosen], least[chosen]
    order = np.argsort(shard, kind="stable")
    keys, shard, least = keys[order], shard[order], least[order]
    cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(keys) else np.zeros(1, np.int64)
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.Table.from_arrays([
        pa.array([0] * len(spans), pa.int32()), pa.array(shard[cuts[:-1]] if spans else [], pa.int32()),
        pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
        pa.array([least[a:b].tobytes() for a, b in spans], pa.binary())], schema=_MESSAGE)


def _read(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A shard's answers as sorted keys and ids."""
    keys = np.frombuffer(b"".join(answers.column("keys").to_pylist()), np.uint64)
    ids = np.frombuffer(b"".join(answers.column("ids").to_pylist()), np.int64)
    order = np.argsort(keys)
    return keys[order], ids[order]


def _covering(starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Of windows' first words, in order, enough to cover the same words: every 13th of a run and its last."""
    run = np.cumsum((np.diff(starts, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0))
    place = np.arange(len(starts)) - np.searchsorted(run, run)
    return starts[(place % WINDOW == 0) | (np.diff(run, append=-1) != 0)]


def _located(texts: list[list[str]], ids: np.ndarray, phrases: dict[str, int], most: int) -> list[np.ndarray]:
    """Per text, which words lie in an occurrence of a phrase whose first document has a smaller id.

    ``most``: phrases in one automaton, which bounds its memory; further ones go into further automata.
    """
    import ahocorasick

    covered = [np.zeros(len(words) + 1, dtype=np.int64) for words in texts]
    items = list(phrases.items())
    for at in range(0, len(items), most):
        automaton = ahocorasick.Automaton()
        for phrase, first in items[at:at + most]:
            automaton.add_word(phrase, (len(phrase), first))
        automaton.make_automaton()
        for words, doc, marks in zip(texts, ids.tolist(), covered, strict=True):
            starts = None
            for end, (n, first) in automaton.iter(f" {' '.join(words)} "):
                if first < doc:
                    if starts is None:
                        starts = np.cumsum([0, *[len(w) + 1 for w in words]]).tolist()
                    word = bisect_left(starts, end + 1 - n)
                    marks[word] += 1
                    marks[word + WINDOW] -= 1
    return [np.cumsum(marks[:-1]) > 0 for marks in covered]


def without_repeated_passages(docs: DataFrame, shard_bytes: int = 8 << 20, most_phrases: int = 20_000) -> DataFrame:
    """For each row of ``docs`` (doc_id integer, text): words, removed words, and the kept text.

    Kept words are joined by single spaces.  A null text has no words; a null id counts as the
    largest.  Rows that share an id aren't compared with each other.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // shard_bytes))
    kind = dict(docs.dtypes)["doc_id"]
    dealt = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("order"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard"))

    def phrases(docs: pa.Table) -> pa.Table:
        return _messages(docs.column("shard")[0].as_py(), np.unique(Windows(docs).phrases()), None, shards)

    def candidates(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows or not answers.num_rows:
            return _MESSAGE.empty_table()
        windows = Windows(docs)
        some, _ = _members(windows.phrases(), _read(answers)[0])
        return _messages(docs.column("shard")[0].as_py(), *_firsts(windows.hash[some], windows.id[some]), shards)

    def clean(docs: pa.Table, answers: pa.Table) -> pa.Table:
        windows = Windows(docs)
        keys, firsts = _firsts(windows.hash, windows.id)
        elsewhere, smaller = _read(answers)
        known, at = _members(elsewhere, keys)
        firsts[at[known]] = np.minimum(firsts[at[known]], smaller[known])
        first = firsts[np.searchsorted(keys, windows.hash)]
        repeated = first < windows.id
        del keys, firsts
        texts = [(t or "").encode().split() for t in docs.column("text").to_pylist()]
        texts = [[w.decode() for w in words] for words in texts]
        starts, owner = windows.at[repeated], windows.words.owner()
        by_start = dict(zip(starts.tolist(), first[repeated].tolist(), strict=True))
        found = {}
        for start in _covering(starts, owner[starts]).tolist():
            text = owner[start]
            word = start - windows.words.first[text]
            found[f" {' '.join(texts[text][word:word + WINDOW])} "] = by_start[start]
        removed = _located(texts, windows.ids, found, most_phrases)
        kept = [" ".join(w for w, gone in zip(words, marks.tolist(), strict=True) if not gone) if marks.any() else " ".join(words)
                for words, marks in zip(texts, removed, strict=True)]
        return pa.Table.from_arrays([docs.column("doc_id"), pa.array(list(map(len, texts)), pa.int64()),
                                     pa.array([int(m.sum()) for m in removed], pa.int64()), pa.array(kept, pa.string())],
                                    names=["doc_id", "n_words", "n_removed", "kept_text"])

    by_shard = dealt.groupBy("shard")
    shared = by_shard.applyInArrow(phrases, _MESSAGE_SQL).groupBy("bucket").applyInArrow(_answers, _MESSAGE_SQL)
    confirmed = (by_shard.cogroup(shared.groupBy("shard")).applyInArrow(candidates, _MESSAGE_SQL)
                 .groupBy("bucket").applyInArrow(_answers, _MESSAGE_SQL))
    return by_shard.cogroup(confirmed.groupBy("shard")).applyInArrow(
        clean, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, removed words and a digest of what is kept."""
    return without_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
