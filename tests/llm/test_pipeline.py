"""The corpus pipeline from end to end on a few documents.  The secret is made up for the test."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from leadpulse.llm.tables import tokenizer_file


def test_decisions_of_every_stage_take_effect(spark, tmp_path):
    clean = [f"document {w} tells of {w} things that no other one knows and {w} ends here" for w in
             ("amber", "birch", "cedar", "dogwood", "elm", "fir", "ginkgo", "hazel")]
    shared = "these many words stand on a line of their own in several of the documents"
    key = "0123456789abcdef" * 2
    texts = [*clean, f"{clean[0]}", f"{shared}\nall about maples and their leaves in autumn", f"{shared}\noaks grow slowly but very old",
             f"pines smell nice and token = {key} is no pine"]
    texts += [f"you are a gribbler and number {i} of them too" for i in range(30)]
    data = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)] + [(100, None, None, None, None)]
    labels = [(i, int("gribbler" in t)) for i, t in enumerate(texts)]
    spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    got = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        got[r.doc_id] = got.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    text = {i: tokenizer.decode(ids[:-1]) for i, ids in got.items()}
    assert set(range(8)) <= set(got)
    assert not any("gribbler" in t for t in text.values())
    assert sum("stand on a line" in " ".join(t.split()) for t in text.values()) <= 1
    assert 11 in got and key[:8] not in text[11].replace(" ", "")
    assert len(got) <= 12
