"""Names that differ by typing, the best of each company, and merged hosted rows, against plain Python."""

from __future__ import annotations

import csv
import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadpulse.plans import decisions, origins
from leadpulse.sources import Tables
from tests.conftest import duck_query, normalized


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_typing_errors_against_all_pairs(spark, request, folder):
    base = request.getfixturevalue(folder)
    pairs = duck_query(base, origins.CRM_TYPO_MATCHES_SQL)[1]
    want = [(*r[:4], d) for r in pairs if (d := edits(r[4], r[5])) <= 2]
    assert want
    assert normalized(origins.crm_typo_matches(spark, base).collect()) == normalized(want)


def test_similar_names_of_any_length(spark):
    names = ["a", "b", "ab", "abc", "abcd", "axcd", "bcde", "abcdefgh", "abdefgh", "xabcdefghy", "éa🙂", "éb🙂", "hgfedcba"]
    a, b = (spark.createDataFrame([(n,) for n in names], f"{c} string") for c in "ab")
    got = sorted(tuple(r) for r in origins.similar_names(a, b).collect())
    assert got == sorted((x, y, edits(x, y)) for x in names for y in names if edits(x, y) <= 2)


def test_names_with_a_common_particle_are_not_all_compared(spark):
    rng = np.random.default_rng(5)
    letters = rng.choice(list("abcdefghijklmnop"), (300, 2, 6))
    names = [f"{''.join(x)} van der {''.join(y)}" for x, y in letters]  # made up for this test
    a, b = (spark.createDataFrame([(n,) for n in names], f"{c} string") for c in "ab")
    assert len(names) <= origins.names_to_compare(a, b).distinct().count() < len(names) ** 2 / 20


def test_unbeaten_rows():
    rng = np.random.default_rng(8)
    rows = pd.DataFrame(rng.integers(0, 6, size=(80, 3)), columns=["x", "y", "z"])
    v = rows.to_numpy()
    want = [i for i in range(len(v)) if not ((v >= v[i]).all(axis=1) & (v > v[i]).any(axis=1)).any()]
    assert sorted(origins.unbeaten(rows, ["x", "y", "z"]).index) == want
    assert len(origins.unbeaten(rows[:0], ["x", "y", "z"])) == 0


def test_merging_hosted_rows_again_changes_nothing(spark, odd_dir):
    rows = Tables(spark, odd_dir).lead_rows
    once = decisions.merged_rows(rows)
    again = decisions.merged_rows(once.drop("merged_ids"))
    assert normalized(again.drop("merged_ids").collect()) == normalized(once.drop("merged_ids").collect())
    assert again.where(F.size("merged_ids") > 0).isEmpty()
    ids = sorted(r.i for r in once.select(F.explode(F.concat(F.array("id"), "merged_ids")).alias("i")).collect())
    assert ids == sorted(r.id for r in rows.select("id").collect())


def test_new_crm_records_are_written_for_import(spark, odd_dir, tmp_path):
    want = decisions.nurture_export(spark, odd_dir, f"{tmp_path}/import")
    records = []
    for part in glob.glob(f"{tmp_path}/import/*.csv"):
        with open(part, encoding="utf-8", newline="") as f:
            records += list(csv.DictReader(f))
    assert sorted(r["linkedin_identifier"] for r in records) == sorted(r.linkedin_identifier for r in want.collect())
    assert set(records[0]) == {"linkedin_identifier", "name", "linkedin_url", "org_name"}
