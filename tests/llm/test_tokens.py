"""Token counts and sentence pieces against plain greedy matching and the tokenizer library."""

from __future__ import annotations

import base64
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leadpulse.llm import sentence_pieces
from leadpulse.llm.sentence_pieces import PieceCodec, decode, encode, encoded_documents
from leadpulse.llm.tables import tokenizer_file
from leadpulse.llm.token_counts import longest_match, token_counts

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
MODEL = tokenizer_file("piece_bpe_32k.model")


def random_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["the", "tion", "er", "An", "über", "çais", " ", "  ", "\n", ".", ",", "!!", "0", "17", "é", "漢", "🙂", "s", "ing",
             "zz", "\t", "a", "b", "▁", "\0", "----", "====", "            "]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(n)]


def greedy(word: bytes, pieces: set[bytes], longest: int) -> int:
    n = 0
    while word:
        size = next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in pieces)
        word, n = word[size:], n + 1
    return n


def test_token_counts_equal_greedy_longest_match(spark):
    with open(RANKS, "rb") as f:
        pieces = {base64.b64decode(line.split()[0]) for line in f}
    longest = max(map(len, pieces))
    texts = [None, "", *random_texts(1, 300), "x" * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = df.select("i", token_counts(F.col("text"), RANKS).alias("c")).collect()
    for r in got:
        words = (texts[r.i] or "").split()
        assert (r.c.n_words, r.c.n_tokens) == (
            len(words), sum(greedy(b" " + w.encode(), pieces, longest) for w in words))
    assert longest_match(RANKS).count(b"") == 0


def test_pieces_equal_the_library_and_decode_back(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    texts = [None, "", *random_texts(2, 400), "ab" * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = df.select("i", encode(F.col("text"), MODEL).alias("ids")).withColumn(
        "back", decode(F.col("ids"), MODEL)).collect()
    for r in got:
        text = texts[r.i] or ""
        assert r.ids == library.encode(text), repr(text)
        assert r.back == text.replace("▁", " ")


def test_decoding_broken_bytes_and_encoding_across_batches():
    c = PieceCodec(MODEL)
    assert c.decode(np.array([c.byte_id[0xE9]])) == "�"
    texts = random_texts(3, 50)
    assert [x.tolist() for x in c.encode(texts)] == [x.tolist() for t in texts for x in c.encode([t])]


def test_documents_are_encoded_once_and_compared_with_their_decoding(spark, tmp_path):
    library = SentencePieceProcessor(model_file=MODEL)
    texts = [None, "", "a ▁ mark", *random_texts(4, 100)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    coded = encoded_documents(spark, str(tmp_path))
    plan = coded._jdf.queryExecution().optimizedPlan().toString()
    assert "pythonUDF0" in plan and "pythonUDF1" not in plan
    rows = coded.collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.piece_ids, r.n_pieces) == (library.encode(text), len(r.piece_ids))
        assert r.restored == ("▁" not in text)


def test_texts_taken_in_parts_stay_whole_and_in_order(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "PART", 40)
    texts = pa.array([None, "", *random_texts(5, 60), "x" * 200, None])
    parts = list(sentence_pieces._parts(texts, pc.binary_length(texts)))
    assert len(parts) > 10 and pa.concat_arrays(parts).equals(texts)
    assert [len(p) for p in sentence_pieces._parts(texts.slice(0, 0), pc.binary_length(texts.slice(0, 0)))] == [0]
