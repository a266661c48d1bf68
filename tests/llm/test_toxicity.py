"""The toxicity classifier on held-out documents and on odd rows."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from leadpulse.llm.toxicity import document_toxicity, held_out, score, train


def made_up_rows(n: int):
    """Made-up texts for this test: toxic ones hold one of three invented insults."""
    rng = random.Random(1)
    words = [a + b for a in ("ta", "re", "lo", "mi", "su") for b in ("n", "rk", "st", "lla")]
    texts, labels = [], []
    for i in range(n):
        toxic = rng.random() < 0.2
        text = rng.choices(words, k=rng.randint(5, 200))
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["Gribbler", "snodwit", "FUZZARD"]))
        texts.append((i, " ".join(text), 7))
        labels.append((i, int(toxic)))
    return texts, labels


def test_held_out_documents_are_told_apart(spark):
    texts, labels = made_up_rows(1200)
    docs = spark.createDataFrame(texts, "doc_id long, text string, score int")
    truth = dict(labels)
    model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held"), score(spark, model, F.col("text")).alias("s"))
    held = [r for r in rows.collect() if r.held]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2}
    right = sum((r.s >= 0.3) == truth[r.doc_id] for r in held)
    assert right / len(held) > 0.95


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (3, "x" * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 5)], "doc_id long, toxic int")
    for d in (docs, docs.limit(0)):
        model = train(d, labels)
        got = d.select(score(spark, model, F.col("text")).alias("s")).collect()
        assert len(got) == d.count() and all(0 <= r.s <= 1 for r in got)


def test_landed_documents(spark, tmp_path):
    texts, labels = made_up_rows(60)
    spark.createDataFrame(texts, "doc_id long, text string, n int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = document_toxicity(spark, str(tmp_path))
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    assert all(r.predicted == (r.score >= 0.3) for r in got.collect())
