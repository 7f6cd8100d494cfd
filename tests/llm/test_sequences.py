"""Token ids and packed sequences, against the tokenizers' own encoding of whole texts."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortscope.llm import concatenation, packing
from cohortscope.llm.tokens import ByteTokens, WordTokens, once, tokenizer_file, with_checksums

# Invented texts: null, blank, special strings, accents, other scripts, long, repeated.
TEXTS = [None, "", " ", "a  b \n c<|endoftext|> d", "x y's z", " lead and trail ", "Ünï ÉTÉ 漢字 é ΣΑΣ", "DON'T 12 ½ \x7f x\x0by",
         "a word and another one " * 4000, "same", "same"]
ROWS = [(None if i == 3 else i, t, i) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, part int"  # a column whose name the operators use themselves


@cache
def own_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sabéÉ漢1½<|>."), st.characters(codec="utf-8")), max_size=30), max_size=6))
def test_ids_equal_the_encoding_of_whole_texts(texts):
    words, own = once(WordTokens, tokenizer_file("word_bpe_49k.json")), own_tokenizer("word_bpe_49k.json")
    ids, first = words.text_ids(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [own.encode(t, add_special_tokens=False).ids for t in texts]
    by_bytes, own = once(ByteTokens, tokenizer_file("byte_bpe_50k.json")), own_tokenizer("byte_bpe_50k.json")
    assert [by_bytes.ids(t).tolist() for t in texts] == [own.encode(t, add_special_tokens=False).ids for t in texts]


def expected_ids(name: str, end: int) -> list[list[int]]:
    tokenizer = own_tokenizer(name)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in TEXTS]


def assert_gapless(pieces) -> None:
    """Each sequence holds at most 2,048 tokens and its pieces follow each other."""
    for _, g in pieces.sort_values("offset").groupby("sequence_id"):
        assert g.length.sum() <= 2048 and (g.length.cumsum() - g.length == g.offset).all()


def whole_documents(pieces) -> list[list[int]]:
    """The ids of the documents, put together again from their pieces; repeated ids don't occur here."""
    return sorted(np.concatenate(g.sort_values("start").ids.tolist()).tolist() for _, g in pieces.groupby("doc_id", dropna=False))


def test_best_fit_packing_round_trip(docs, none):
    got = packing.packed(docs, tokenizer_file("byte_bpe_50k.json")).toPandas()
    assert_gapless(got)
    assert whole_documents(got) == sorted(expected_ids("byte_bpe_50k.json", packing.END))
    assert (got[got.piece > 0].length == 2048).all() and (got.ids.map(len) == got.length).all()
    assert packing.packed(none, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_concatenation_round_trip(docs, none):
    made = concatenation.concatenated(docs, tokenizer_file("word_bpe_49k.json"))
    got, expected = made.toPandas(), expected_ids("word_bpe_49k.json", concatenation.END)
    assert_gapless(got)
    assert whole_documents(got) == sorted(expected)
    full = got.groupby("sequence_id").length.sum()
    assert set(full.index) == set(range(len(full)))
    rest = full[full < 2048].tolist()
    assert all(n & (n - 1) == 0 for n in rest) and sum(rest) == sum(map(len, expected)) % 2048
    checked = with_checksums(made).toPandas()
    assert sorted(checked.ids_crc32) == sorted(zlib.crc32(np.array(x, "<u4")) for x in got.ids)
    assert concatenation.concatenated(none, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_concatenation_of_a_whole_number_of_sequences(spark):
    # Invented: "a" is one token, so each row has two with its end id.
    rows = spark.createDataFrame([(i, "a") for i in range(2048)], "doc_id long, text string")
    got = concatenation.concatenated(rows, tokenizer_file("word_bpe_49k.json")).toPandas()
    assert got.groupby("sequence_id").length.sum().tolist() == [2048, 2048] and len(got) == 2048
