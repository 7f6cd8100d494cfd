"""Words of letters in batches of texts, as arrays over code points."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np

from cohortscope.llm.common import mixed

_STEP = 0xD6E8FEB86659FD93 | 3
_BACK = pow(_STEP, -1, 2**64)


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    made = []
    for base in (_STEP, _BACK):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        made.append(np.cumprod(p))
    return made[0], made[1]


def blocks(texts: list[str], size: int = 1 << 20) -> list[list[str]]:
    """``texts`` in order, in lists of about ``size`` characters or one longer text."""
    out: list[list[str]] = [[]]
    room = size
    for text in texts:
        if room < len(text) and out[-1]:
            out.append([])
            room = size
        out[-1].append(text)
        room -= len(text)
    return out


class Letters:
    """Lower-cased code points of some texts, with the bounds of their words (runs of letters).

    ``first[i]:first[i + 1]`` are the words of text i.
    """

    def __init__(self, texts: list[str]):
        lower = [t.lower() for t in texts]
        joined = "\n".join(["", *lower, ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = _is_letter()[self.codes]
        self.start = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        self.end = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
        self.letter = letter
        at = np.cumsum([1] + [len(t) + 1 for t in lower])
        self.first = np.searchsorted(self.start, at)

    def hashes(self, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
        """64-bit hashes of all words and of their beginnings of some lengths, and the words' numbers.

        A beginning has the hash of the same letters as a word; a word no longer than it has none.
        """
        n = len(self.codes)
        power, back = _powers(1 << max(20, (n - 1).bit_length()))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(mixed(self.codes.astype(np.uint64) + np.uint64(1)) * power[:n], out=sums[1:])
        of = [np.arange(len(self.start))]
        ends = [self.end]
        for k in prefixes:
            of.append(np.flatnonzero(self.end - self.start > k))
            ends.append(self.start[of[-1]] + k)
        word = np.concatenate(of)
        start = self.start[word]
        return mixed((sums[np.concatenate(ends)] - sums[start]) * back[start]), word
