"""Language of texts, and of the parts of mixed texts.

Each word is scored for every language by its three-letter sequences.  The word's script,
from ranges of code points, narrows the candidates to languages written in it.  The Viterbi
algorithm then finds the likeliest languages of all words where each change of language
costs a fixed penalty, so that a text falls into few spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import sampled, table
from cohortscope.llm.letters import Letters, blocks

#: First code points of scripts' ranges; what lies before the first and after a None counts as other.
SCRIPT_RANGES = (
    (0x0041, "Latin"), (0x0250, None), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0700, None), (0x0750, "Arabic"), (0x0780, None),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, None), (0x0B80, "Tamil"), (0x0C00, None),
    (0x0E00, "Thai"), (0x0E80, None), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, None),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, None), (0x3040, "Kana"), (0x3100, None), (0x3400, "Han"),
    (0xA000, None), (0xAC00, "Hangul"), (0xD7B0, None))
_STARTS = np.array([a for a, _ in SCRIPT_RANGES])
_NAMES = [None, *sorted({b for _, b in SCRIPT_RANGES if b})]
_SCRIPT = np.array([0, *[_NAMES.index(b) for _, b in SCRIPT_RANGES]])
BITS = 16
UNKNOWN = "und"


def _grams(words: Letters) -> np.ndarray:
    """For each code point, the bucket of it and its neighbours; other signs than letters are alike."""
    c = np.where(words.letter, words.codes, 0).astype(np.uint64)
    left, right = np.roll(c, 1), np.roll(c, -1)
    h = (left * np.uint64(0x9E3779B97F4A7C15) + c) * np.uint64(0xBF58476D1CE4E5B9) + right
    return ((h ^ (h >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(64 - BITS)).astype(np.int64)


def _scripts(words: Letters) -> np.ndarray:
    """The script of each word's first letter."""
    return _SCRIPT[np.searchsorted(_STARTS, words.codes[words.start], side="right")]


@dataclass
class Model:
    """Log-likelihoods of letter sequences (bucket, language) and the scripts of each language."""

    languages: list[str]
    weights: np.ndarray
    written: np.ndarray

    def word_scores(self, words: Letters) -> np.ndarray:
        if not len(words.start):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        sums = np.zeros((len(words.codes) + 1, len(self.languages)))
        np.cumsum(self.weights[_grams(words)], axis=0, out=sums[1:])
        scores = sums[words.end] - sums[words.start]
        fits = self.written[_scripts(words)]
        return np.where(fits | ~fits.any(axis=1, keepdims=True), scores, scores - 1e4).astype(np.float32)


def fit(docs: DataFrame, most: int = 20_000, least_share: float = 0.01) -> Model:
    """Learn from ``docs`` (doc_id, text, lang): about ``most`` of its rows with a language,
    chosen by a hash of id and text, or all if they are fewer."""
    sample = sampled(docs.where("lang is not null and text is not null"), most, "doc_id", "text").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            by: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                by.setdefault(lang, []).append(text)
            for lang, texts in by.items():
                grams, scripts = sums.setdefault(lang, (np.zeros(1 << BITS), np.zeros(len(_NAMES))))
                for part in blocks(texts):
                    words = Letters(part)
                    grams += np.bincount(_grams(words)[words.letter], minlength=1 << BITS)
                    scripts += np.bincount(_scripts(words), minlength=len(_NAMES))
        yield pa.RecordBatch.from_pydict({"lang": list(sums), "grams": [g.tobytes() for g, _ in sums.values()],
                                          "scripts": [s.tobytes() for _, s in sums.values()]},
                                         pa.schema([("lang", pa.string()), ("grams", pa.binary()), ("scripts", pa.binary())]))

    sums: dict[str, list[np.ndarray]] = {}
    for row in sample.repartition(8).mapInArrow(count, "lang string, grams binary, scripts binary").toLocalIterator():
        new = [np.frombuffer(row["grams"]), np.frombuffer(row["scripts"])]
        sums[row["lang"]] = [a + b for a, b in zip(sums[row["lang"]], new, strict=True)] if row["lang"] in sums else new
    languages = sorted(sums)
    if not languages:
        return Model([], np.zeros((1 << BITS, 0)), np.zeros((len(_NAMES), 0), dtype=bool))
    grams = np.stack([sums[x][0] for x in languages], axis=1) + 0.05
    scripts = np.stack([sums[x][1] for x in languages], axis=1)
    weights = np.log(grams / grams.sum(axis=0))
    return Model(languages, weights - weights.mean(axis=1, keepdims=True),
                 scripts >= least_share * np.maximum(scripts.sum(axis=0), 1))


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The likeliest language of each word; all texts advance together, word by word."""
    n = np.diff(first)
    order = np.argsort(-n, kind="stable")
    begins = first[:-1][order]
    steps = int(n.max()) if len(n) else 0
    active = np.searchsorted(-n[order], -np.arange(steps), side="left")
    kinds = np.arange(scores.shape[1], dtype=np.int16)
    best = np.zeros((len(n), len(kinds)), dtype=np.float64)
    before = np.empty(scores.shape, dtype=np.int16)
    for t in range(steps):
        a = active[t]
        at, now = begins[:a] + t, best[:a]
        top = now.argmax(axis=1)
        changed = now[np.arange(a), top] - penalty
        stays = now >= changed[:, None]
        before[at] = np.where(stays, kinds, top[:, None])
        best[:a] = np.where(stays, now, changed[:, None]) + scores[at]
    state = best.argmax(axis=1)
    out = np.empty(len(scores), dtype=np.int16)
    for t in reversed(range(steps)):
        a = active[t]
        at = begins[:a] + t
        out[at] = state[:a]
        state[:a] = before[at, state[:a]]
    return out


def labelled(docs: DataFrame, model: Model, penalty: float = 12.0, most_scores: int = 20_000_000) -> DataFrame:
    """``docs`` (doc_id, text) with language, score and spans.

    The language is the one with most letters, the score its share of them.  Spans are the
    languages and the word numbers they begin at.  A null text, one without letters, and any
    text if ``model`` knows no language, is ``und`` with score 0 and no spans.
    ``most_scores`` bounds the memory of a batch.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)["doc_id"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found: list[tuple[str, float, list]] = []
            per_block = max(1, most_scores // (1 << 18) // max(1, len(model.languages)))
            parts = blocks(texts) if model.languages else []
            for i in range(0, len(parts), per_block):
                found += _label(parts[i:i + per_block], model, penalty)
            found = found or [(UNKNOWN, 0.0, [])] * len(texts)
            languages, scores, spans = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64()), pa.array(spans, pa.list_(pa.string()))],
                                             ["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        label, f"doc_id {kind}, lang_pred string, score double, spans array<string>")


def _label(parts: list[list[str]], model: Model, penalty: float) -> list[tuple[str, float, list]]:
    scores, letters, counts = [], [], []
    for part in parts:
        words = Letters(part)
        scores.append(model.word_scores(words))
        letters.append(words.end - words.start)
        counts.append(np.diff(words.first))
    first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    n = np.concatenate(letters)
    of = viterbi(np.concatenate(scores), first, penalty)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    k = len(model.languages)
    share = np.bincount(text * k + of, weights=n, minlength=(len(first) - 1) * k).reshape(-1, k)
    total = share.sum(axis=1)
    turns = np.flatnonzero(np.diff(of, prepend=-1) | np.diff(text, prepend=-1))
    bounds = np.searchsorted(turns, first)
    out = []
    for i, top in enumerate(share.argmax(axis=1).tolist()):
        if not total[i]:
            out.append((UNKNOWN, 0.0, []))
            continue
        spans = [f"{model.languages[of[j]]}:{j - first[i]}" for j in turns[bounds[i]:bounds[i + 1]]]
        out.append((model.languages[top], float(share[i, top] / total[i]), spans))
    return out


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside a held-out quarter."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = labelled(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")
