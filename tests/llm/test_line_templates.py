"""Recurring lines are dropped from all documents but the first."""

from __future__ import annotations

import numpy as np

from leadpulse.llm.line_templates import MASKED, deduplicated_lines, parse_leaf, without_recurring_lines

SCHEMA = "doc_id long, text string, n_chars int, lines string"
PASSAGE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))


def test_leaf_generalises_variable_words():
    a, b, c = np.arange(10), np.arange(10), np.arange(10) + 50
    b[9] = b[4] = 99
    assert parse_leaf([a, b, c, a, c]) == [0, 0, 2, 0, 2]


def test_masked_words_do_not_make_lines_alike():
    a, b, c = np.arange(15), np.arange(15), np.arange(15)
    for line in (a, b, c):
        line[6:] = MASKED
    b[2:6] += 50
    c[5] = 99
    assert parse_leaf([a, b, c]) == [0, 1, 0]


def test_code_and_number_tables_stay(spark):
    data = [(1, "def first(a):\n    pass\n         return x\n1 2 3 4 5\n  total 10 20 30 40 50", 0, "x"),
            (2, "def second(b):\n    stop\n         return y\n6 7 8 9 0\n  total 11 21 31 41 51", 0, "x"),
            (3, "    the very same words  stand here", 0, "x"), (4, "    the very same words  stand here", 0, "x")]
    text = {r.doc_id: r.text for r in without_recurring_lines(spark.createDataFrame(data, SCHEMA)).collect()}
    assert text == {1: data[0][1], 2: data[1][1], 3: data[2][1], 4: ""}


def test_documents_keep_what_is_theirs(spark):
    own = [f"{w} is a line that only one document {w} has {w}" for w in ("first", "second", "third", "fourth")]
    notice = "Page {} of 90 was printed for the reader {} today"
    data = [(1, f"{own[0]}\n{PASSAGE}\nYes.", 0, "x"), (2, f"Yes.\n{PASSAGE}\n{own[1]}", 0, "x"),
            (3, f"{own[2]}\n{notice.format(3, 'Ann')}", 0, "x"), (4, f"{notice.format(71, 'Bob')}\n{own[3]}", 0, "x"),
            (5, f"{own[0]}\n{PASSAGE}\nYes.", 0, "x"), (5, f"{own[0]}\n{PASSAGE}\nYes.", 0, "x"),
            (6, None, None, None), (7, "", 0, ""), (None, PASSAGE, 3, "x"), (8, "same words in here\nsame words in here", 0, "x")]
    docs = spark.createDataFrame(data, SCHEMA)
    got = without_recurring_lines(docs)
    assert got.dtypes == docs.dtypes
    text = {r.doc_id: r.text for r in got.collect()}
    assert got.count() == len(data)
    assert text == {1: data[0][1], 2: f"Yes.\n{own[1]}", 3: data[2][1], 4: own[3], 5: "Yes.", 6: None, 7: "", None: PASSAGE,
                    8: data[-1][1]}
    assert {r.doc_id: r.n_chars for r in got.collect()}[5] == 4
    assert without_recurring_lines(docs.limit(0)).count() == 0


def test_passages_inside_different_lines_are_cut_out(spark):
    sentences = PASSAGE.replace("wordfa ", "wordfa. ").replace("wordtb ", "wordtb. ")
    rule = "- + " * 40
    data = [(1, f"Early birds sing {PASSAGE} before it rains.\nThe end of one.", 0, "x"),
            (2, f"Nobody here knew the song\nso they hummed {PASSAGE}\nuntil late at night", 0, "x"),
            (3, f"Short start. And {sentences} so on", 0, "x"), (4, f"Then {sentences} came again, somewhere else", 0, "x"),
            (5, f"one table {rule} with a rule", 0, "x"), (6, f"another {rule} rule in some other table", 0, "x"),
            (7, PASSAGE.replace(" ", "\n"), 0, "x")]
    text = {r.doc_id: r.text for r in without_recurring_lines(spark.createDataFrame(data, SCHEMA)).collect()}
    assert text == {1: data[0][1], 2: "Nobody here knew the song\nso they hummed\nuntil late at night", 3: data[2][1],
                    4: "Then came again, somewhere else", 5: data[4][1], 6: data[5][1], 7: ""}


def test_landed_documents(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE, 0, ""), (2, PASSAGE, 0, "")], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in deduplicated_lines(spark, str(tmp_path)).collect())
    assert got == [(1, PASSAGE, 1, 1), (2, "", 1, 0)]


def test_the_result_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(6)
    same = "this line is nearly the same in every one of these documents but not".split()
    data = []
    for i in range(400):  # each differs from the others in up to three words
        words = list(same)
        for at in rng.integers(3, len(same), 3):
            words[at] = f"word{chr(97 + rng.integers(4))}"
        data.append((i, " ".join(words), 0, "x"))
    saved, got = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in (1, 8, 64):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            got.append(sorted(tuple(r) for r in without_recurring_lines(spark.createDataFrame(data, SCHEMA).repartition(n)).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert got[0] == got[1] == got[2]
    assert 100 < sum(t == "" for _, t, *_ in got[0]) < 400
