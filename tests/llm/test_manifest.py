"""The hash tree against one built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from leadpulse.llm import manifest

KIND = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands before and after it on each level."""
    where, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for k, at in enumerate(where):
            run, i = runs[at // 3], at % 3
            beside[k].append(("".join(run[:i]), "".join(run[i + 1:])))
            where[k] = at // 3
        nodes = [digest(*run) for run in runs]
    return nodes[0], beside


def by_hand(rows) -> list[tuple]:
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        own = sorted((r for r in rows if r.source == s), key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        trees.append((own, *climb([leaf(r, r.text) for r in own])))
    root, above = climb([t[1] for t in trees])
    out = []
    for (own, subroot, beside), up in zip(trees, above, strict=True):
        for r, b in zip(own, beside, strict=True):
            at = leaf(r, r.copy)
            for before, after in [*b, *up]:
                at = digest(before, at, after)
            out.append((r.doc_id, leaf(r, r.text), subroot, root, digest(*(x for p in [*b, *up] for x in p)), at, at == root))
    return sorted(out, key=repr)


def result(df):
    return sorted((tuple(r) for r in manifest.checked_documents(df).collect()), key=repr)


def with_copy(df):
    """``df`` and texts as another store might hold them: every third lacks its line ends, every fifth is lost."""
    copy = F.when(F.col("doc_id") % 3 == 0, F.replace("text", F.lit("\n"))).when(F.col("doc_id") % 5 == 0, None).otherwise(F.col("text"))
    return df.withColumn("copy", copy)


@pytest.mark.parametrize("levels", [1, 7])
def test_blocks_of_any_size_give_the_same_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "a": 2, "b": 3, "ä": 4, "c": 28, "": 10, "-": 1}
    rows = [(i, f"Line {i}\nend" if i % 3 else "x" * (i * 500), None, s, i)
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    df = with_copy(spark.createDataFrame(rows, KIND)).withColumn("tree", F.lit(1))
    got = result(df)
    assert got == by_hand(df.collect())
    assert 0 < sum(r[-1] for r in got) < len(got)


@pytest.mark.parametrize("rows", [[], [(5, "only\none", "en", "web", 8)],
                                  [(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0), (1 << 60, "a\n", "en", "b", 2)]])
def test_few_and_odd_rows(spark, rows):
    df = with_copy(spark.createDataFrame(rows, KIND))
    assert result(df) == (by_hand(df.collect()) if rows else [])


def test_landed_documents(spark, odd_dir):
    df = with_copy(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    assert result(df) == by_hand(df.collect())
