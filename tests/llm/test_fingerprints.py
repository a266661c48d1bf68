"""Sketches against plain sets of paragraphs."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from leadpulse.llm import fingerprints as module
from leadpulse.llm.fingerprints import differing, document_fingerprints, paragraph_digests, table, with_next_text


def texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    lines = [" ".join(rng.choices(["ab", "é", "ccc", "dd", "🙂", "f"], k=rng.randint(1, 60))) for _ in range(60)]
    return ["\n".join(rng.choices(lines, k=rng.choice([1, 3, 10, 40]))) for _ in range(n)]


def test_peeling_recovers_the_difference(spark):
    a = texts(1, 60)
    data = [(x, y) for x, y in zip(a, [*a[:10], *a[11:], a[10]], strict=True)]
    df = spark.createDataFrame(data, "a string, b string").select(
        *[paragraph_digests(F.col(c)).alias(c) for c in "ab"])
    df = df.withColumns({"ta": table(F.col("a")), "tb": table(F.col("b"))})
    rows = df.select("a", "b", differing(F.col("ta"), F.col("tb")).alias("d"),
                     module._differing_in_parts(F.col("a"), F.col("b"), F.lit(20).cast("long")).alias("parts"),
                     module.likeness(*[F.col(c) for c in ("a", "b", "ta", "tb")]).alias("near")).collect()
    for r in rows:
        d = len(set(r.a) ^ set(r.b))
        assert r.d in (None, d) and (r.d is not None or d > 15)
        assert r.parts in (None, d)
        assert abs(r.near - len(set(r.a) & set(r.b)) / len(set(r.a) | set(r.b))) < 1e-9


def test_next_text_goes_round(spark, monkeypatch):
    monkeypatch.setattr(module, "WIDTH", 4)
    ids = [-7, 1, 2, 3, 9, 10, 40, 41, 300]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.next_text for r in with_next_text(df).collect()}
    assert got == {i: f"t{j}" for i, j in zip(ids, [ids[-1], *ids[:-1]], strict=True)}


def test_documents(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(texts(2, 40))] + [(90, None), (91, ""), (92, "one"), (None, "no id"), (5, "again")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, range string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = document_fingerprints(spark, str(tmp_path)).collect()
    order = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    edited = {}
    for (i, t), (_, after) in zip(order, [*order[1:], order[0]], strict=True):
        k = len(t) // 3
        edited[i, len(t)] = t[:len(t) - k] + after[:k]
    assert len(got) == len(rows)
    for r in got:
        assert r.edited_sha256 == hashlib.sha256(edited[r.doc_id, r.n_chars].encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    empty = spark.createDataFrame([], df.schema)
    empty.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_fingerprints(spark, f"{tmp_path}/none").count() == 0
