"""Removal of passages that recur across documents, wherever in their lines they stand.

A passage is a run of at least ``RUN`` words.  Word sequences are compared by rolling
hashes in two steps.  Of every document, first only the least hash of short sequences in
each stretch of ``RUN`` words is kept (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD
2003): two documents with a common passage always share one.  Only around shared ones are
all runs of ``RUN`` words compared, so that a passage is found from its first to its last word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = 50
SEED = 16  # words of the short sequences
NEAR, VARIED = 8, 10  # a run has this many words that differ from the ``NEAR`` words before them
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BLANK = np.array([chr(c).isspace() for c in range(0x3002)])  # by code point; the last entry stands for all higher ones


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def hashed_words(text: str, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word, for all words at once; ``blank`` tells what stands between words."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.flatnonzero(np.diff(blank[np.minimum(codes, len(blank) - 1)], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * _powers(BASE, len(codes)), out=sums[1:])
    mixed = (sums[end] - sums[start]) * _powers(pow(BASE, -1, 1 << 64), len(codes))[start]
    for shift in (32, 29):  # the low bits depend on few bits of the characters
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(BASE)
    return mixed ^ (mixed >> np.uint64(32)), start, end


def _rolling(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each place on."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(BASE, len(words)), _powers(pow(BASE, -1, 1 << 64), len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    mixed = (sums[n:] - sums[:-n]) * inverse[:len(words) - n + 1]
    return mixed ^ (mixed >> np.uint64(32))


def seeds(text: str) -> np.ndarray:
    """The least hash of ``SEED`` words in each run of ``RUN`` words."""
    least, width, wanted = _rolling(hashed_words(text)[0], SEED), 1, RUN - SEED + 1
    if len(least) < wanted:
        return np.zeros(0, np.int64)
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return np.unique(least).view(np.int64)


def _varied(words: np.ndarray) -> np.ndarray:
    """For each run of ``RUN`` words, whether it is more than a few words over and over, as in rules and empty tables."""
    new = np.ones(len(words) - NEAR, bool)
    for k in range(1, NEAR + 1):
        new &= words[NEAR:] != words[NEAR - k:-k]
    count = np.concatenate([[0], np.cumsum(new)])
    return count[RUN - NEAR:] - count[:len(count) - RUN + NEAR] >= VARIED


def runs_around(text: str, shared: np.ndarray) -> np.ndarray:
    """Hashes of the varied runs of ``RUN`` words that hold one of the ``shared`` seeds."""
    words = hashed_words(text)[0]
    if len(words) < RUN:
        return np.zeros(0, np.int64)
    count = np.concatenate([[0], np.cumsum(np.isin(_rolling(words, SEED).view(np.int64), shared))])
    inside = count[RUN - SEED + 1:] > count[:len(count) - RUN + SEED - 1]
    return np.unique(_rolling(words, RUN)[inside & _varied(words)]).view(np.int64)


def without_runs(text: str, runs: np.ndarray) -> str:
    """``text`` without the words of ``runs``; a line break beside them stays."""
    words, start, end = hashed_words(text)
    found = np.flatnonzero(np.isin(_rolling(words, RUN).view(np.int64), runs))
    places = list(zip(start.tolist(), end.tolist(), strict=True))
    spans: list[list[int]] = []
    for i in found.tolist():
        if spans and i <= spans[-1][1]:
            spans[-1][1] = i + RUN
        else:
            spans.append([i, i + RUN])
    out, at = [], 0
    for first, end in spans:
        start, stop = places[first][0], places[end - 1][1]
        before = places[first - 1][1] if first else 0
        after = places[end][0] if end < len(places) else len(text)
        gaps = text[before:start], text[stop:after]
        out.append(text[at:before])
        if first and end < len(places):
            out.append(gaps["\n" in gaps[1] and "\n" not in gaps[0]])
        at = after
    return "".join([*out, text[at:]])


def run_hashes(docs: DataFrame, find, *columns: str) -> DataFrame:
    """``doc_id`` and each ``hash`` that ``find`` gives for its ``columns``."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [find(*values) for values in zip(*(b[c] for c in columns), strict=True)]
            yield pd.DataFrame({"doc_id": np.repeat(b.doc_id.to_numpy(), [len(f) for f in found]),
                                "hash": np.concatenate([np.zeros(0, np.int64), *found])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", *columns).mapInPandas(each, f"doc_id {kind}, hash long")


def shared_hashes(hashes: DataFrame) -> DataFrame:
    """Each ``hash`` that several documents have, and the first of them, ``keeps``."""
    return hashes.groupBy("hash").agg(F.min("doc_id").alias("keeps"), F.max("doc_id").alias("last")).where(
        F.col("keeps") != F.col("last")).select("hash", "keeps")
