"""Token alignment, against a plain comparison of the tokens' places in whole texts."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortscope.llm.alignment import PerfectHash, aligned
from cohortscope.llm.tokens import ByteTokens, tokenizer_bytes, tokenizer_file

DEFINITION, MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Invented texts: null, blank, special strings, other scripts, runs of spaces, a character that the pieces use for spaces.
TEXTS = [None, "", " ", "  two  spaces ", "a\n  b \n c", "<s> <|endoftext|></s>", "Ünï 漢字 é \x00 \x7f", "under\u2581score", "unbelievable tokenization",
         "unbelievable", "same text", "same text", "word and another one " * 2000, "naïveté 1234567 <0x41>"]


def plain_rows(texts: list[str | None]) -> list[tuple]:
    own = Tokenizer.from_str(tokenizer_file(DEFINITION))
    own.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_bytes(MODEL))
    spelled = {i: t for t, i in ByteTokens(tokenizer_file(DEFINITION)).bytes.items()}
    made = []
    for text in texts:
        a = own.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        in_b = [bytes([i - 3]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("\u2581", " ").encode() for i in b]
        if not text or b"".join(in_b) != f" {text}".encode():
            made.append(([], [], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(spelled[i]) for i in a]).tolist(), np.cumsum(list(map(len, in_b))).tolist()
        links, at = [], 0
        for i, (start, end) in enumerate(zip([0, *ends_a], ends_a)):
            for j in range(bisect.bisect_right(ends_b, start), len(b)):
                if (ends_b[j - 1] if j else 0) >= end:
                    break
                links.append((a[i], b[j]))
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_i, to_j = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            i, j = to_i, to_j
        made.append((a, b, links, groups))
    counts = Counter(pair for _, _, links, _ in made for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), ";".join(groups))
            for a, b, links, groups in made]


@pytest.mark.parametrize("most_pairs", [20, 8_000_000])
def test_equals_a_plain_alignment(spark, most_pairs):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int").repartition(3)
    got = sorted(map(tuple, aligned(docs, tokenizer_file(DEFINITION), tokenizer_bytes(MODEL), most_pairs).collect()))
    assert got == [(i, *row) for i, row in enumerate(plain_rows(TEXTS))]


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert aligned(none, tokenizer_file(DEFINITION), tokenizer_bytes(MODEL)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 100_000])
def test_perfect_hash_gives_each_number_a_place(n):
    keys = np.random.default_rng(n).permutation(3 * n + 1)[:n] * 7
    assert sorted(PerfectHash(keys).places(keys).tolist()) == list(range(n))
