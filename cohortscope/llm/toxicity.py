"""Toxicity by multiple-instance learning.

Only whole documents are labelled.  Each sentence gets a probability from the weights of its
words and of their beginnings, which inflected forms share, and a document is toxic if any of its sentences is: the sentences' probabilities are
combined by noisy-or.  Training this against the documents' labels moves weight to the words
of offending sentences, so the trained model also locates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import sampled, stored, table
from cohortscope.llm.letters import Letters, blocks

BITS = 20
#: Code points that end a sentence.
STOPS = tuple(map(ord, ".!?\n。！？"))
#: Lengths of the words' beginnings.
STEMS = (4, 5, 6)


def _sentences(words: Letters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of words and beginnings, the number of each one's sentence, and each sentence's text."""
    breaks = np.cumsum(np.isin(words.codes, STOPS))[words.start]
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    new = (np.diff(breaks, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)
    hashes, word = words.hashes(STEMS)
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64), (np.cumsum(new) - 1)[word], text[new]


def _sure(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _no_toxic(z: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Per text, the logarithm of the probability that none of its sentences is toxic."""
    return np.bincount(text, weights=-np.logaddexp(0, np.clip(z, -40, 40)), minlength=n)


@dataclass
class Model:
    """A weight per bucket of words, and the log-odds of a sentence without any."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> list[tuple[float, int, float]]:
        """Per text: its probability, and number and probability of its worst sentence (-1 if none)."""
        out = []
        for part in blocks(texts):
            buckets, sentence, text = _sentences(Letters(part))
            z = self.bias + np.bincount(sentence, weights=self.weights[buckets], minlength=len(text))
            p = 1 - np.exp(_no_toxic(z, text, len(part)))
            first = np.searchsorted(text, np.arange(len(part) + 1))
            for i, (a, b) in enumerate(zip(first, first[1:], strict=False)):
                worst = int(z[a:b].argmax()) if b > a else -1
                out.append((float(p[i]), worst, float(_sure(z[a + worst])) if b > a else 0.0))
        return out


def fit(docs: DataFrame, labels: DataFrame, most: int = 12_000, steps: int = 300, least_chi2: float = 15.0, rate: float = 0.5,
        ridge: float = 1e-4) -> Model:
    """Learn from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic), about ``most`` of them,
    chosen by a hash of the id, or all if they are fewer.  An id labelled more than once is toxic if any
    label says so.  Only words whose number of toxic documents differs from the
    expected one by a chi-square of at least ``least_chi2`` carry weight."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen_ids = F.broadcast(sampled(known, most, "doc_id"))  # about ``most`` rows at any size
    sample = stored(docs.where("text is not null").join(chosen_ids, "doc_id").select("toxic", "text"), "labelled").repartition(8)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Labels, buckets, their sentences, and the sentences' texts, for some texts at a time."""
        for batch in batches:
            toxic, at = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int8), 0
            for part in blocks(batch.column("text").to_pylist()) if batch.num_rows else []:
                yield toxic[at:at + len(part)], *_sentences(Letters(part))
                at += len(part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 << BITS), dtype=np.int32)
        texts = np.zeros(2, dtype=np.int64)
        for y, buckets, sentence, text in parts(batches):
            seen = np.unique(text[sentence] << BITS | buckets)
            for kind in (0, 1):
                sums[kind] += np.bincount(seen[y[seen >> BITS] == kind] & ((1 << BITS) - 1), minlength=1 << BITS).astype(np.int32)
            texts += np.bincount(y, minlength=2)
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()], "texts": [texts.tobytes()]})

    sums, texts = np.zeros((2, 1 << BITS), dtype=np.int32), np.zeros(2, dtype=np.int64)
    for row in sample.mapInArrow(count, "sums binary, texts binary").toLocalIterator():
        sums += np.frombuffer(row["sums"], np.int32).reshape(2, -1)
        texts += np.frombuffer(row["texts"], np.int64)
    model = Model(np.zeros(1 << BITS, dtype=np.float32), -40.0)
    if not texts[1]:
        return model  # nothing is known to be toxic
    often, share = sums.sum(axis=0), texts[1] / texts.sum()
    words = np.flatnonzero((sums[1] - often * share) ** 2 >= least_chi2 * np.maximum(often, 1) * share * max(1 - share, 1e-3))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BITS, -1, dtype=np.int64)
        place[words] = np.arange(len(words))
        for y, buckets, sentence, text in parts(batches):
            known = place[buckets] >= 0
            pairs = np.unique(sentence[known] << BITS | place[buckets[known]])
            yield pa.RecordBatch.from_pydict({"toxic": [y.tobytes()], "pairs": [pairs.tobytes()], "text": [text.tobytes()]})

    y, word, sentence, of = [], [], [], []
    for row in sample.mapInArrow(chosen, "toxic binary, pairs binary, text binary").toLocalIterator():
        pairs = np.frombuffer(row["pairs"], np.int64)
        word.append(pairs & ((1 << BITS) - 1))
        sentence.append((pairs >> BITS) + sum(map(len, of)))
        of.append(np.frombuffer(row["text"], np.int64) + sum(map(len, y)))
        y.append(np.frombuffer(row["toxic"], np.int8))
    weights, bias = _trained(*map(np.concatenate, (y, word, sentence, of)), len(words), steps, rate, ridge)
    model.weights[words] = weights
    return Model(model.weights, bias)


def _trained(y, word, sentence, text, words: int, steps: int, rate: float, ridge: float) -> tuple[np.ndarray, float]:
    """Adaptive gradient steps on the cross-entropy of the documents' noisy-or."""
    w, bias, n = np.zeros(words), np.log(y.mean() * len(y) / max(len(text), 1)), len(y)
    past_w, past_b = np.full(words, 1e-8), 1e-8
    for _ in range(steps):
        z = bias + np.bincount(sentence, weights=w[word], minlength=len(text))
        none = _no_toxic(z, text, n)
        p = np.maximum(1 - np.exp(none), 1e-9)
        slope = _sure(z) * np.where(y == 1, -(np.exp(none) / p), 1.0)[text]
        by_word = np.bincount(word, weights=slope[sentence], minlength=words) / n + ridge * w
        by_bias = slope.sum() / n
        past_w, past_b = past_w + by_word**2, past_b + by_bias**2
        w, bias = w - rate * by_word / np.sqrt(past_w), bias - rate * by_bias / np.sqrt(past_b)
    return w, float(bias)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (doc_id, text) with score and the worst sentence's number and probability.

    Sentences without a letter aren't counted; a null or wordless text has score 0 and -1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)["doc_id"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.scores([t or "" for t in batch.column("text").to_pylist()]) if batch.num_rows else []
            p, worst, sure = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p, pa.float64()), pa.array(worst, pa.int32()),
                                              pa.array(sure, pa.float64())], ["doc_id", "score", "sentence", "sentence_score"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, sentence int, sentence_score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside a held-out fifth."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out)
    found = scored(docs, fit(docs, labels))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentence", "sentence_score")
