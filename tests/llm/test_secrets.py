"""Patterns, the random field and redaction.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest

from leadpulse.llm.secrets import (SecretTagger, _broken, _made_up_secret, document_secrets, pattern_spans, redacted, train,
                                   with_tagged, without_secrets)

HEX = "0123456789abcdef" * 2
WORDS = "the a river of stones ran past Houses, where nobody lived; call 555-1234 or mail x@y.example by 2021-04-05.".split()


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(4)
    return train([" ".join(rng.choices(WORDS, k=60)) for _ in range(50)])


def test_patterns():
    text = f"é API_KEY: 'abc-def' token=abc passwd = \"{HEX}\" AKIA{'Q' * 16} AKIA12 token=token:secret1"
    got = [(text[a:b], k) for a, b, k in pattern_spans(text)]
    assert got == [("API_KEY: 'abc-def", "assign"), (f'passwd = "{HEX}', "assign"), (HEX, "hex"), ("AKIA" + "Q" * 16, "access")]


def test_unseen_secrets_are_tagged_and_prose_is_not(tagger):
    rng = random.Random(9)
    right = wrong = 0
    for _ in range(300):
        words, secret = rng.choices(WORDS, k=40), _made_up_secret(rng)
        wrong += len(tagger.tag(" ".join(words)))
        text = " ".join([*words[:20], *secret, *words[20:]])
        right += any(text[a:b] in secret[0] and b - a >= 16 for a, b in tagger.tag(text))
    assert right >= 285 and wrong <= 3


def test_broken_secrets_come_back_as_one_span(tagger):
    rng = random.Random(12)
    whole = 0
    for _ in range(300):
        words, secret = rng.choices(WORDS, k=40), "\n".join(_broken(rng, "".join(rng.choices(HEX + "ghKLMPQRxyz", k=48))))
        text = f"{' '.join(words[:20])} {secret} {' '.join(words[20:])}"
        whole += (text.index(secret), text.index(secret) + len(secret)) in tagger.tag(text)
    assert whole >= 285


def test_decoding_finds_the_best_tags():
    rng = np.random.default_rng(3)
    t = SecretTagger(np.zeros((4096, 3)), rng.normal(size=(3, 3)))
    scores = rng.normal(size=(6, 3))

    def value(tags):
        way = [0, *tags, 0]
        return sum(scores[i, s] for i, s in enumerate(tags)) + sum(t.moves[a, b] for a, b in zip(way, way[1:], strict=False))
    assert t._viterbi(scores) == list(max(itertools.product(range(3), repeat=6), key=value))


def test_skipping_words_changes_no_tag(tagger):
    rng = random.Random(21)
    for _ in range(60):
        words = rng.choices([*WORDS, "=", "{x};", "token:", "A1b2C3d4E5f6"], k=50)
        for _ in range(3):
            words[rng.randrange(50)] = rng.choice(_broken(rng, _made_up_secret(rng)[0]))
        text = " ".join(words)
        spans = tagger.tag(text)
        most, tagger.most_moves = tagger.most_moves, np.full(2, np.inf)  # no word can be left out
        assert tagger.tag(text) == spans
        tagger.most_moves = most


def test_a_tagged_secret_that_reaches_beyond_a_pattern_is_redacted_whole(spark):
    text = "use password=Xk29aBq!8Lw#tR2m here"
    spans = with_tagged(pattern_spans(text), [(4, 29)])
    assert spans == [(4, 20, "assign"), (4, 29, "tagged")]
    assert with_tagged(spans[:1], [(13, 20)]) == spans[:1]
    docs = spark.createDataFrame([(text, spans)], "text string, spans array<struct<start:int,end:int,kind:string>>")
    assert docs.select(redacted(docs.text, docs.spans)).first()[0] == "use [secret] here"


def test_documents_and_redaction(spark, tmp_path):
    secret = f'set token = "{HEX}" now 🙂 {HEX}'
    data = [(1, secret, 3, "x"), (2, None, None, None), (3, "", 0, ""), (None, "plain words", 1, "x"), (3, "", 0, "")]
    docs = spark.createDataFrame(data, "doc_id long, text string, n_chars int, spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_secrets(spark, str(tmp_path)).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(data)
    base = "assign:4:45,hex:13:45,hex:53:85"
    assert got[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex, got[1].spans) == (1, 0, 2, base)
    assert got[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = without_secrets(spark, docs, "")
    assert clean.dtypes == docs.dtypes
    text = {r.doc_id: r.text for r in clean.collect()}
    assert text == {1: 'set [secret]" now 🙂 [secret]', 2: None, 3: "", None: "plain words"}
    assert without_secrets(spark, docs.limit(0), "").count() == 0
