"""Packing keeps every id exactly once, wastes nothing and handles odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from leadpulse.llm.packing import END_ID, pack
from leadpulse.llm.tables import tokenizer_file

PATH = tokenizer_file("word_bpe_49k.json")


def rows(spark, data, window=64, schema="doc_id long, text string"):
    return pack(spark.createDataFrame(data, schema), PATH, window).collect()


def check(data, got, window):
    tokenizer = Tokenizer.from_file(PATH)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in data:
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want
        place = 0
        for r in own:
            assert (r.start, r.doc_tokens, len(r.ids)) == (place, len(want), 4 * r.length)
            place += r.length
    for s in sequences.values():
        place = 0
        for r in sorted(s, key=lambda r: r.offset):
            assert r.offset == place and r.length > 0
            place += r.length
        assert place <= window and place & (place - 1) == 0


def test_every_id_lies_in_one_piece_and_sequences_need_no_padding(spark):
    rng = random.Random(3)
    words = ["the", "Über", "naïve", "don't", "x1y2", "été", "...", "<|endoftext|>", "hello,", "WORLD.", "ſ", "漢字",
             "İstanbul", "a b", "́"]
    data = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 40, 300])))) for i in range(120)]
    data += [(1000, None), (1001, ""), (1002, " \n\t "), (1003, "a" * 5000), (1004, "the\x1cthe the")]
    check(data, rows(spark, data), 64)


def test_repeated_rows_and_missing_ids_are_documents_of_their_own(spark):
    got = rows(spark, [(1, "one two"), (1, "one two"), (None, "three"), (None, None)])
    assert sum(r.length for r in got if r.doc_id == 1) == 2 * 3
    assert sum(r.length for r in got if r.doc_id is None) == 2 + 1


def test_empty_table_and_clashing_columns(spark):
    assert rows(spark, []) == []
    got = rows(spark, [(1, "a b", 5, "x")], schema="doc_id long, text string, start int, ids string")
    assert [(r.start, r.length) for r in got] in ([(0, 2), (2, 1)], [(2, 1), (0, 2)])
