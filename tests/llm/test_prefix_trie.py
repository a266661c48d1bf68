"""The tree of beginnings against one that plain Python builds from all prefixes."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from leadpulse.llm import prefix_trie as trie

KIND = "conv_id long, turn long, role string, text string"


def by_hand(turns, more=()) -> list[tuple]:
    convs = {c: [] for c in more}
    for c, turn, role, text in turns:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(x)) for c, x in convs.items()}
    members = {}
    for c, x in convs.items():
        for d in range(len(x) + 1):
            members.setdefault(x[:d], []).append(c)
    own = {p: [0, (len(m) - 1) * (len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0)] for p, m in members.items()}
    children = dict.fromkeys(members, 0)
    for p in members:
        if p:
            children[p[:-1]] += 1
    total = {p: [0, 0] for p in members}
    for p in members:
        for d in range(len(p) + 1):
            total[p[:d]][0] += not children[p]
            total[p[:d]][1] += own[p][1]
    return sorted(((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], *total[p],
                    hashlib.sha256(",".join(str(c) for c in sorted(m) if convs[c] == p).encode()).hexdigest())
                   for p, m in members.items()), key=repr)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(("stretch", "shard"), [(64, 4096), (2, 5)])
def test_any_cut_gives_the_same_tree(spark, monkeypatch, stretch, shard):
    rng = random.Random(3)
    turns = [(c, t, "user" if t % 2 else "assistant", f"words {rng.randrange(2)} of {'x ' * t}")
             for c in range(60) for t in range(rng.randrange(1, 7))]
    turns += [(c, t, "user", "the same") for c in range(100, 140) for t in range(3)]  # many equal conversations
    turns += [(200, t, "user", str(t % 3)) for t in range(20)]
    df = spark.createDataFrame(turns, KIND)
    monkeypatch.setattr(trie, "STRETCH", stretch)
    monkeypatch.setattr(trie, "SHARD", shard)
    assert rows(trie.prefix_trie(df)) == by_hand(turns)


def test_long_conversations_and_large_groups_of_equal_ones(spark):
    turns = [(c, t, "user", f"turn {t}") for c in (1, 2) for t in range(150 + c)]
    turns += [(c, 0, "user", "hello there") for c in range(10, 10_010)]
    turns += [(7, t, "user", f"turn {t}") for t in range(64)]
    df = spark.createDataFrame(turns, KIND)
    assert rows(trie.prefix_trie(df)) == by_hand(turns)


def test_odd_rows(spark):
    turns = [(3, None, None, None), (3, 0, "user", "b"), (3, 0, "user", "a"), (3, 0, "user", "a"), (4, 1, "", ""), (None, 1, "user", "x"),
             (5, 1, "user", "long " * 50_000)]
    df = spark.createDataFrame(turns, KIND).withColumns({"words": F.lit("x"), "position": F.lit(1)})
    more = spark.createDataFrame([(9,), (3,), (None,), (9,)], "conv_id long")
    assert rows(trie.prefix_trie(df, more)) == by_hand(turns, [9])
    assert rows(trie.prefix_trie(df.where("false"))) == []
    assert rows(trie.prefix_trie(df.where("false"), more)) == by_hand([], [3, 9])
