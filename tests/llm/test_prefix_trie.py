"""The trie of conversations on invented turns, against every beginning listed plainly."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from cohortscope.llm.prefix_trie import trie

TURNS = "conv_id long, turn long, role string, text string, path string, shard string"  # names that the operator uses itself


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), sum(not children[q] for q in below[p]),
             sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q),
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest())
            for p, m in members.items()}


@pytest.mark.parametrize("shard", [3, 20_000])
def test_equals_all_beginnings(spark, shard):
    # Invented: few different turns, so that many conversations begin alike; a third are the same one.
    chance = np.random.default_rng(1)
    made = {c: [("user" if i % 2 else "bot", "é" * int(chance.integers(0, 3))) for i in range(int(chance.integers(0, 6)))] for c in range(60)}
    made |= {c: [("user", "same"), ("bot", "again"), ("user", "same")] for c in range(60, 90)}
    rows = [(c, i if i else None, role, text or None, "x", "y") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", "x", "y")]
    ids = spark.createDataFrame([(c,) for c in made] + [(None,)], "conv_id long")
    got = [tuple(r) for r in trie(spark.createDataFrame(rows, TURNS), ids, shard=shard).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(made)


def test_a_long_conversation_and_none(spark):
    turns = spark.range(50_000).selectExpr("7L as conv_id", "id as turn", "'user' as role", "'text' as text", "'' as path", "'' as shard")
    assert trie(turns).count() == 50_001
    assert trie(spark.createDataFrame([], TURNS)).count() == 0
