"""Upsert planning, merging, payload batching and strict-JSON guards."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from leadpulse.functions import bad_path_column, json_safe
from leadpulse.operators import upsert
from leadpulse.plans import sync


def _target(spark):
    return spark.createDataFrame(
        [(1, "kim", "Old", "t1", None), (2, "kim", "Old", "t2", None), (3, "rené", "Old", "t3", None),
         (4, "gone", "Stay", "t4", None), (5, "", "Blank", "t5", None), (6, None, "NoKey", "t6", None)],
        "id bigint, linkedin_identifier string, title string, tags string, updated_on timestamp",
    )


def _source(spark):
    return spark.createDataFrame(
        [("kim", "Owner", "new"), ("rené", "", "new"), ("a+b", "Dev", "new"), ("", "Lost", "new")],
        "linkedin_identifier string, title string, tags string",
    )


def test_merge_updates_newest_row_creates_and_keeps_tags(spark):
    src = upsert.clean_source(_source(spark))
    out = {(r.id, r.linkedin_identifier): r for r in upsert.merge(_target(spark), src).collect()}
    assert out[(1, "kim")].title == "Old" and out[(1, "kim")].tags == "t1"
    assert out[(2, "kim")].title == "Owner" and out[(2, "kim")].tags == "t2"
    assert out[(2, "kim")].updated_on is not None and out[(1, "kim")].updated_on is None
    assert out[(3, "rené")].title is None and out[(3, "rené")].tags == "t3"
    assert out[(4, "gone")].title == "Stay"
    assert out[(5, "")].title == "Blank" and out[(6, None)].title == "NoKey"
    assert out[(None, "a+b")].title == "Dev" and out[(None, "a+b")].tags is None
    assert len(out) == 7


def test_plan_classifies_and_drops_blank_keys(spark):
    src = upsert.clean_source(_source(spark))
    plan = {r.linkedin_identifier: (r.op, r.id) for r in upsert.plan_upsert(src, _target(spark)).collect()}
    assert plan == {"kim": ("update", 2), "rené": ("update", 3), "a+b": ("create", None)}


def test_missing_key_column_fails(spark):
    with pytest.raises(ValueError):
        upsert.clean_source(spark.createDataFrame([("x",)], "title string"))


def test_batches_cap_size_and_cover_every_row(spark):
    rows = [(f"k{i:04d}", "update", i) for i in range(401)]
    planned = spark.createDataFrame(rows, "linkedin_identifier string, op string, id bigint")
    batches = upsert.payload_batches(planned, ["linkedin_identifier"]).collect()
    assert sorted((b.op, b.batch, b.n_rows) for b in batches) == [
        ("update", 0, 200), ("update", 1, 200), ("update", 2, 1)]
    seen = []
    for b in batches:
        items = json.loads(b["items"])["items"]
        assert len(items) == b.n_rows
        assert all("id" in it for it in items)
        seen += [it["linkedin_identifier"] for it in items]
    assert sorted(seen) == sorted(r[0] for r in rows)


def test_batches_with_many_buckets_stay_contiguous(spark):
    rows = [(f"k{i:04d}", "create" if i % 3 else "update", None) for i in range(1000)]
    planned = spark.createDataFrame(rows, "linkedin_identifier string, op string, id bigint")
    batches = upsert.payload_batches(planned, ["linkedin_identifier"], batch_size=50).collect()
    for op in ("update", "create"):
        nums = sorted(b.batch for b in batches if b.op == op)
        assert nums == list(range(len(nums)))
        assert sum(b.n_rows for b in batches if b.op == op) == sum(1 for r in rows if r[1] == op)
    assert all(1 <= b.n_rows <= 50 for b in batches)
    creates = [json.loads(b["items"])["items"] for b in batches if b.op == "create"]
    assert all("id" not in it for batch in creates for it in batch)


def test_payload_keeps_nulls_and_fails_on_non_finite(spark):
    planned = spark.createDataFrame(
        [("a", "create", None, None, 1.5)], "linkedin_identifier string, op string, id bigint, t string, x double")
    item = json.loads(upsert.payload_batches(planned, ["linkedin_identifier", "t", "x"]).collect()[0]["items"])
    assert item == {"items": [{"linkedin_identifier": "a", "t": None, "x": 1.5}]}
    bad = spark.createDataFrame(
        [("a", "create", None, float("nan"))], "linkedin_identifier string, op string, id bigint, x double")
    with pytest.raises(Exception, match="non-finite"):
        upsert.payload_batches(bad, ["linkedin_identifier", "x"]).collect()


def test_json_safe_and_bad_path_at_depth(spark):
    df = spark.createDataFrame(
        [(1, [1.0, float("nan")], float("inf"), {"k": float("-inf")}, ("s", [2.0, float("inf")])),
         (2, None, None, None, None), (3, [None, 1.0], 2.0, {"k": 1.0}, ("s", []))],
        "id int, a array<double>, b double, m map<string,double>, s struct<n:string, v:array<double>>",
    )
    cleaned = {r.id: r for r in json_safe(df).collect()}
    assert cleaned[1].a == [1.0, None] and cleaned[1].b is None and cleaned[1].m == {"k": None}
    assert cleaned[1].s.v == [2.0, None] and cleaned[2].a is None and cleaned[2].s is None
    assert cleaned[3].a == [None, 1.0]
    paths = {r.id: r.p for r in df.select("id", bad_path_column(df).alias("p")).collect()}
    assert paths == {1: "root.a[1] = nan", 2: None, 3: None}
    only_b = df.select("id", "b", "s")
    paths = {r.id: r.p for r in only_b.select("id", bad_path_column(only_b).alias("p")).collect()}
    assert paths[1] == "root.b = inf"
    only_s = df.select("id", "s")
    assert only_s.select(bad_path_column(only_s)).collect()[0][0] == "root.s.v[1] = inf"


def test_engagement_sync_end_to_end(spark, sf_small):
    merged = sync.engagement_sync(spark, sf_small)
    target = spark.read.parquet(f"{sf_small}/lead_rows.parquet")
    assert merged.count() == target.count() + merged.where(F.col("id").isNull()).count()
    # Tags and the formula column are never written by a sync.
    before = {r.id: (r.tags, r.engagement_rate) for r in target.select("id", "tags", "engagement_rate").collect()}
    after = {r.id: (r.tags, r.engagement_rate) for r in merged.where(F.col("id").isNotNull()).collect()}
    assert set(before) == set(after)
    for k, (tags, rate) in before.items():
        assert after[k][0] == tags
        assert (after[k][1] == rate) or (after[k][1] != after[k][1] and rate != rate)


def test_first_per_key_keeps_the_earliest_row(spark):
    df = spark.createDataFrame(
        [("a", 3, "late"), ("a", 1, "early"), ("b", 2, None), (None, 0, "no key"), ("a", 2, "middle")],
        "k string, o int, v string")
    got = {r.k: (r.o, r.v) for r in upsert.first_per_key(df, "k", ["o"]).collect()}
    assert got == {"a": (1, "early"), "b": (2, None)}
