"""Toxicity of texts by a linear classifier over character n-grams.

A text is the set of its hashed 3- to 5-grams of lower-case bytes.  Each n-gram is
scaled by its naive Bayes log-count ratio, log p(n-gram | toxic) / p(n-gram | clean),
and a logistic regression is fitted on the scaled features (Wang and Manning,
"Baselines and Bigrams", ACL 2012).  N-grams that are about as common in both
classes are left out.

Fitting takes a bounded number of labelled rows and runs in one task; scoring is a
column expression that needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.tables import read, slices

ORDERS = (3, 4, 5)
HASH_BITS = 20
TRAINING_ROWS = 5000
THRESHOLD = 0.3
FOLDS, HELD_OUT_FOLD = 4, 2

SLICE_CHARS = 500_000
LEAST_TEXTS = 3  # an n-gram seen in fewer training texts is left out
LEAST_RATIO = 0.7  # as is one whose log-count ratio is nearer to zero
SCALE = 10.0
STEPS, RATE, PENALTY = 120, 0.05, 1e-4


def _ngrams(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, n-gram) pairs without repeats, sorted; only ``wanted`` n-grams where given."""
    parts = [f" {t.lower()} ".encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    ends = np.cumsum([len(p) for p in parts])
    found = []
    rolled = data
    for n in range(2, max(ORDERS) + 1):
        rolled = rolled[:-1] * np.uint32(16777619) ^ data[n - 1:]
        if n in ORDERS and len(rolled):
            gram = (rolled + np.uint32(n)) * np.uint32(2654435769) >> np.uint32(32 - HASH_BITS)
            at = np.arange(len(gram)) if wanted is None else np.flatnonzero(wanted[gram])
            text = np.searchsorted(ends, at, side="right")
            inside = at + n <= ends[text]
            found.append(text[inside].astype(np.int64) << HASH_BITS | gram[at[inside]])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def _scaled_sums(text: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Sum of each text's values over the square root of how many there are."""
    return np.bincount(text, value, n) * SCALE / np.sqrt(np.maximum(np.bincount(text, minlength=n), 1))


@dataclass
class ToxicityModel:
    """``weights`` holds, per hashed n-gram, its ratio times its fitted weight."""

    weights: np.ndarray
    wanted: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        text, gram = _ngrams(texts, self.wanted)
        z = self.bias + _scaled_sums(text, self.weights[gram], len(texts))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    size, n = 1 << HASH_BITS, len(texts)
    rate = (toxic.sum() + 0.5) / (n + 1)
    if not 0 < toxic.sum() < n:  # nothing to tell apart: everyone gets the base rate
        return ToxicityModel(np.zeros(size, np.float32), np.zeros(size, bool), float(np.log(rate / (1 - rate))))
    found, first = [], 0
    for part in slices(texts, SLICE_CHARS):
        text, gram = _ngrams(part)
        found.append(((text + first).astype(np.int32), gram.astype(np.int32)))
        first += len(part)
    text, gram = (np.concatenate(x) for x in zip(*found, strict=True))
    seen = np.bincount(gram, minlength=size)
    bad = np.bincount(gram[toxic[text] == 1], minlength=size)
    ratio = np.log((bad + 1) / (bad + 1).sum()) - np.log((seen - bad + 1) / (seen - bad + 1).sum())
    wanted = (seen >= LEAST_TEXTS) & (np.abs(ratio) >= LEAST_RATIO)
    keep = wanted[gram]
    text, gram = text[keep], gram[keep]
    value = ratio[gram] * SCALE / np.sqrt(np.maximum(np.bincount(text, minlength=n), 1))[text]
    # Gradient descent with moments (Adam) on the logistic loss; the last entry is the bias.
    w, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    w[-1] = np.log(rate / (1 - rate))
    for step in range(1, STEPS + 1):
        z = np.bincount(text, value * w[gram], n) + w[-1]
        miss = (1 / (1 + np.exp(-np.clip(z, -500, 500))) - toxic) / n
        g = np.append(np.bincount(gram, value * miss[text], size) + PENALTY * w[:-1], miss.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel((w[:-1] * ratio * wanted).astype(np.float32), wanted, float(w[-1]))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from at most ``rows`` labelled documents, drawn by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are ignored, and a
    document with both labels counts as toxic).  Held-out documents are not used.
    """
    drawn = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # The broadcast side has at most ``rows`` rows of two numbers.
    examples = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .join(F.broadcast(drawn), "doc_id").select("text", "toxic"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        data = data.sort_values(["text", "toxic"])  # the same model for any order of the rows
        model = _fit(data.text.tolist(), data.toxic.to_numpy(float))
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "wanted": [np.packbits(model.wanted).tobytes()],
                            "bias": [model.bias]})

    row = examples.repartition(1).mapInPandas(fit, "weights binary, wanted binary, bias double").first()
    if row is None:
        return _fit([], np.zeros(0))
    return ToxicityModel(np.frombuffer(row.weights, np.float32),
                         np.unpackbits(np.frombuffer(row.wanted, np.uint8)).astype(bool), row.bias)


def score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Likelihood from 0 to 1 that a text is toxic; null counts as empty."""
    sent = spark.sparkContext.broadcast(model)  # a fixed 5 MB

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        parts = slices([t or "" for t in texts], SLICE_CHARS)
        return pd.Series(np.concatenate([np.zeros(0), *map(sent.value.scores, parts)]))

    return scores(text)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = read(spark, base_dir, "documents")
    model = train(docs, read(spark, base_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       score(spark, model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    model = train(docs, read(spark, base_dir, "labels"))
    return docs.where(score(spark, model, F.col("text")) < THRESHOLD)
