"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from leadpulse.llm import simhash as module
from leadpulse.llm.simhash import _links, fingerprint_links, near_duplicates, one_of_each_group, simhash


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], bits: int) -> list[int]:
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_fingerprint_follows_its_definition(spark):
    texts = ["", "One", "one TWO", "a b c d e f a b c", "É x\x0bé y z  w", "q " * 200]
    assert [simhash(t, 3) for t in texts] == [plain_fingerprint(t) for t in texts]
    df = spark.createDataFrame([("one two three four",)], "text string")
    # Spark's own xxhash64 has the same seed.
    h = df.select(F.xxhash64(F.lit("one two three"))).first()[0] % 2**64
    assert h == xxhash.xxh64_intdigest("one two three", 42)


def test_tree_finds_every_close_pair(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 16)
    monkeypatch.setattr(module, "SHARD", 64)
    monkeypatch.setattr(module, "SAMPLED", 4)
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(400):  # chains and dense groups
        p = rng.choice(prints[-100:])
        for b in rng.sample(range(64), rng.randint(1, 3)):
            p ^= 1 << b
        prints.append(p)
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    want = groups(prints, 2)
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    place = {p: i for i, p in enumerate(signed)}
    root = list(range(len(prints)))
    for r in links:
        assert (prints[place[r.src]] ^ prints[place[r.dst]]).bit_count() <= 64
        old, new = sorted((root[place[r.src]], root[place[r.dst]]), reverse=True)
        root = [new if x == old else x for x in root]
    assert root == want
    assert list(_links(np.zeros(0, np.uint64), np.zeros(0, bool), 2)) == []


def test_groups_with_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away from the farm at night"
    data = [(5, text), (3, text.upper()), (9, "something else entirely with other words in it"), (9, "something else "
            "entirely with other words in it"), (8, None), (7, ""), (None, text), (None, "only here and nowhere else")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in data], "doc_id long, text string, fingerprint string")
    got = [(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(5, 3), (3, 3), (9, 9), (9, 9), (8, 7), (7, 7), (None, 3), (None, None)], key=str)
    stay = one_of_each_group(spark, docs, "")
    assert stay.columns == docs.columns
    assert sorted((r.doc_id for r in stay.collect()), key=str) == [3, 7, 9, None, None]
    assert near_duplicates(docs.limit(0)).count() == 0
