"""Shards are even, gapless and keep equal texts together where they fit."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from leadpulse.llm.sharding import document_shards, shards


def rows_with_copies(seed: int, hot: int, groups: int, alone: int):
    rng = random.Random(seed)
    texts = ["hot é"] * hot + [f"group {g}" for g in range(groups) for _ in range(rng.randint(2, 6))]
    texts += [f"alone {i}" for i in range(alone)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("hot,groups,alone", [(300, 60, 400), (0, 200, 0), (500, 0, 3), (0, 0, 10)])
def test_even_shards_with_few_cut_links(spark, hot, groups, alone):
    data = rows_with_copies(hot + groups, hot, groups, alone)
    got = shards(spark.createDataFrame(data, "doc_id long, text string").repartition(4), 8).collect()
    texts = dict(data)
    assert sorted(r.doc_id for r in got) == sorted(texts)
    slots, spread = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        spread[texts[r.doc_id]].add(r.shard)
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 8, zlib.crc32(texts[r.doc_id].encode()))
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = Counter(texts.values())
    cut = [t for t, s in spread.items() if copies[t] < 10 and len(s) > 1]
    assert len(cut) <= 0.2 * max(1, groups)
    if hot:
        assert len(spread["hot é"]) < 8 or hot > 0.8 * len(data)


def test_odd_rows(spark, tmp_path):
    data = [(1, None, 3), (1, "", 3), (None, "x", 3), (None, "x", 3), (4, "y", 3)]
    df = spark.createDataFrame(data, "doc_id long, text string, shard int")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = document_shards(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in got) == Counter(d[0] for d in data)
    assert len({r.shard for r in got}) == 5 and {r.slot for r in got} == {0}
    assert shards(df.limit(0)).count() == 0
