"""Token ids of many texts at once, by the vocabularies of public tokenizer files.

Encoding is the costly step of packing and aligning, so texts are cut into parts before single
spaces, over which no token reaches, and each distinct part of a batch is encoded once.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

#: Bytes that may follow the space at a cut: not white space or controls, nor the first byte of
#: any character that is white space outside ASCII.
_AFTER_CUT = np.arange(256) > 0x20
_AFTER_CUT[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False

#: How byte-level vocabularies split texts into units before merging bytes.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``first[i]``, ``first[i] + 1``, ..., ``counts[i]`` of them, for one i after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - counts), counts)


def joined(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of large strings without nulls, one after the other, and where each begins (one place more)."""
    bounds = np.frombuffer(strings.buffers()[1], dtype=np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = strings.buffers()[2] or pa.py_buffer(b"")
    return np.frombuffer(data, dtype=np.uint8)[int(bounds[0]):int(bounds[-1])], bounds - bounds[0]


class Parts:
    """The parts of a batch of texts: ``code[first[i]:first[i + 1]]`` are text i's, as places in ``distinct``.

    Null texts are empty; empty texts have no parts.
    """

    def __init__(self, texts: pa.Array):
        body, bounds = joined(pc.fill_null(texts.cast(pa.large_string()), ""))
        cut = np.zeros(len(body) + 1, dtype=bool)
        if len(body) > 2:
            space = body == 0x20
            cut[1:-2] = space[1:-1] & ~space[:-2] & _AFTER_CUT[body[2:]]
        cut[bounds[1:][np.diff(bounds) > 0] - 1] = False  # what follows the last character is another text
        cut[bounds] = True
        starts = np.flatnonzero(cut)
        parts = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(body)])
        coded = parts.dictionary_encode()
        self.code = coded.indices.to_numpy()
        self.distinct = coded.dictionary
        self.first = np.searchsorted(starts, bounds)


class ByteTokens:
    """A byte-level tokenizer file: token bytes, and ids of whole texts.

    Special tokens are left out, so that their strings in texts are ordinary text.
    """

    def __init__(self, definition: str):
        read = json.loads(definition)
        special = {t["id"] for t in read["added_tokens"] if t["special"]}
        self.bytes = {_token_bytes(t): i for t, i in read["model"]["vocab"].items() if i not in special}

    @cached_property
    def _encoding(self):
        import tiktoken

        return tiktoken.Encoding("bytes", pat_str=UNITS, mergeable_ranks=self.bytes, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    def all_ids(self, texts: list[str]) -> list[list[int]]:
        return list(map(self._encoding.encode_ordinary, texts))

    @cached_property
    def spelling(self) -> Spelling:
        return Spelling([t for t, _ in sorted(self.bytes.items(), key=lambda x: x[1])])


class Spelling:
    """The tokens' bytes: id i has ``length[i]`` of them from ``first[i]`` on in ``bytes``."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array(list(map(len, tokens)), dtype=np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)


class PieceTokens:
    """A sentence-piece model, which reads each text as if a space stood before it."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)

    def all_ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    @cached_property
    def spelling(self) -> Spelling:
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        return Spelling([bytes([int(p[3:5], 16)]) if is_byte else p.replace("\u2581", " ").encode() for p, is_byte in pieces])


class WordTokens:
    """A tokenizer file whose tokens mark the ends of words; lower case, white space dropped.

    Parts of Latin letters, digits and ASCII signs, whose lower case and composition are
    beyond doubt, are split here and merged as bytes, with the byte 0x7F for the end of a word.
    All other parts go through the file's own tokenizer, which is several times slower.
    """

    _PLAIN = r"^[\x00-\x1b\x20-\x7e\x{a1}-\x{a9}\x{ab}-\x{b1}\x{b4}\x{b6}-\x{b8}\x{bb}\x{bf}-\x{12f}\x{131}-\x{148}\x{14a}-\x{17e}]*$"
    _LETTERS = r"a-z\x{df}-\x{f6}\x{f8}-\x{17e}"
    _WORD = rf"('s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\s\x0b0-9{_LETTERS}]+)"
    _END, _MARK = "</w>", "\x7f"

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def _tokenizer(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _encoding(self):
        import tiktoken

        read = json.loads(self.definition)
        special = {t["id"] for t in read["added_tokens"] if t["special"]}
        ranks = {_token_bytes(t.removesuffix(self._END)) + (b"\x7f" if t.endswith(self._END) else b""): i
                 for t, i in read["model"]["vocab"].items() if i not in special}
        return tiktoken.Encoding("words", pat_str=r"[^\x7f\n]*\x7f|\n", mergeable_ranks=ranks, special_tokens={})

    def _part_ids(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All parts' ids one after the other, and how many each has."""
        plain = pc.match_substring_regex(parts, self._PLAIN)
        some = pc.utf8_lower(parts.filter(plain))
        some = pc.replace_substring_regex(some, self._WORD, rf"\1{self._MARK}")
        some = pc.replace_substring_regex(some, r"[\s\x0b]+", "")
        some = pc.binary_join_element_wise(some, *(pa.scalar(x, pa.large_string()) for x in ("\n", "")))  # a line for each part
        ids = self._encoding.encode_to_numpy(joined(some)[0].tobytes().decode()).astype(np.int32)
        line = self._encoding.encode_single_token("\n")
        lines = np.flatnonzero(ids == line)
        is_plain = plain.to_numpy(zero_copy_only=False)
        counts = np.empty(len(parts), dtype=np.int64)
        counts[is_plain] = np.diff(lines, prepend=-1) - 1
        ids = ids[ids != line]
        if is_plain.all():
            return ids, counts
        others = [x.ids for x in self._tokenizer.encode_batch_fast(parts.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)]
        counts[~is_plain] = [len(x) for x in others]
        out = np.empty(counts.sum(), dtype=np.int32)
        from_plain = np.repeat(is_plain, counts)
        out[from_plain] = ids
        out[~from_plain] = np.fromiter((i for x in others for i in x), np.int32)
        return out, counts

    def text_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after the other, and where each text's begin (one place more)."""
        parts = Parts(texts)
        ids, counts = self._part_ids(parts.distinct)
        first = np.cumsum(counts) - counts
        counts = counts[parts.code]
        return ids[spread(first[parts.code], counts)], np.concatenate([[0], np.cumsum(counts)])[parts.first]


#: The bytes that byte-level vocabularies write as themselves; the others, in order, are written
#: as the characters from U+0100 on.
_AS_THEMSELVES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _AS_THEMSELVES} | {
    chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_AS_THEMSELVES)))}


def _token_bytes(token: str) -> bytes:
    return bytes(map(_BYTE_OF.__getitem__, token))


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file in ``folder`` (by default the folder in TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return tokenizer_bytes(name, folder).decode()


_MADE: dict[tuple, object] = {}


def once[T, D: (str, bytes)](make: Callable[[D], T], definition: D) -> T:
    """``make(definition)``, made once for as long as the Python worker lasts."""
    key = (make, hash(definition))
    if key not in _MADE:
        _MADE[key] = make(definition)
    return _MADE[key]


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, of the little-endian unsigned 32-bit ids, in place of ``ids``."""
    schema = StructType([StructField("ids_crc32", LongType()) if f.name == "ids" else f for f in pieces.schema])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data, ends = ids.flatten().to_numpy().astype("<i4"), np.cumsum([0, *ids.value_lengths().to_pylist()])
            crc = pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())
            yield pa.RecordBatch.from_arrays([crc if c == "ids" else batch.column(c) for c in batch.schema.names], schema.names)

    return pieces.mapInArrow(check, schema)
