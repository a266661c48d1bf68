"""Word-piece counts of texts without building the pieces.

The greedy longest-match split of a word is found in one pass over its bytes by
an automaton over the vocabulary's trie (Song et al., "Fast WordPiece
Tokenization", EMNLP 2021).  Where the trie has no further edge, a failure link
leads to the node of what remains after the pieces found so far; how many pieces
that pops is worked out beforehand, so counting only adds numbers.
"""

from __future__ import annotations

import base64
from collections import deque
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.tables import read, slices, tokenizer_file

CACHED_WORDS = 1_000_000


class LongestMatch:
    """Counts pieces of words; every byte must be a piece, so each word can be split.

    Pieces that begin a word start with a space, as in byte-level vocabularies.
    """

    def __init__(self, pieces: list[bytes]):
        self.child: list[dict[int, int]] = [{}]
        final = [False]
        for p in pieces:
            node = 0
            for byte in p:
                if byte not in self.child[node]:
                    self.child[node][byte] = len(self.child)
                    self.child.append({})
                    final.append(False)
                node = self.child[node][byte]
            final[node] = True
        if len(self.child[0]) < 256 or not all(final[n] for n in self.child[0].values()):
            raise ValueError("the vocabulary must hold every single byte")
        self.link = [0] * len(final)  # the node of what is left once the popped pieces are gone
        self.popped = [0] * len(final)
        queue = deque((0, byte, node) for byte, node in self.child[0].items())
        while queue:
            parent, byte, node = queue.popleft()
            if final[node]:
                self.popped[node] = 1
            else:
                at, n = self.link[parent], self.popped[parent]
                while byte not in self.child[at]:
                    n += self.popped[at]
                    at = self.link[at]
                self.link[node], self.popped[node] = self.child[at][byte], n
            queue.extend((node, b, x) for b, x in self.child[node].items())
        self.known: dict[str, int] = {}

    def count(self, word: bytes) -> int:
        """Pieces in the greedy longest-match split of ``word``."""
        child, link, popped = self.child, self.link, self.popped
        node = n = 0
        for byte in word:
            while byte not in child[node]:
                n += popped[node]
                node = link[node]
            node = child[node][byte]
        while node:
            n += popped[node]
            node = link[node]
        return n

    def text_counts(self, texts: list[str]) -> list[tuple[int, int]]:
        """(words, pieces) of each text; each distinct word is matched once."""
        words = [t.split() for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        for w in set().union(*words).difference(self.known):
            self.known[w] = self.count(b" " + w.encode("utf-8", "replace"))
        return [(len(ws), sum(map(self.known.__getitem__, ws))) for ws in words]


@cache
def longest_match(path: str) -> LongestMatch:
    """The automaton of a rank file, one for each Python worker."""
    with open(path, "rb") as f:
        return LongestMatch([base64.b64decode(line.split()[0]) for line in f if line.strip()])


def token_counts(text: Column, vocabulary_path: str) -> Column:
    """Struct of ``n_words`` (split at white space) and ``n_tokens``; null and empty texts have none."""

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        match = longest_match(vocabulary_path)
        counts = [c for part in slices([t or "" for t in texts], 1_000_000) for c in match.text_counts(part)]
        return pd.DataFrame(counts, columns=["n_words", "n_tokens"])

    return count(text)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and word pieces of every document: ``doc_id``, ``n_words``, ``n_tokens``."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs = read(spark, base_dir, "documents").select("doc_id", token_counts(F.col("text"), path).alias("counts"))
    return docs.select("doc_id", "counts.n_words", "counts.n_tokens")
