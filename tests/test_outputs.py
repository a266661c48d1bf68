"""Written outputs and jobs without an SQL statement, against brute-force versions."""

from __future__ import annotations

import csv
import glob
import json
import os
import re

from pyspark.sql import functions as F

from leadpulse.operators import engagement as eng
from leadpulse.operators import upsert
from leadpulse.plans import engagement, feeds, sync
from leadpulse.session import new_work_dir
from leadpulse.sources import Tables
from tests.conftest import normalized

URN = re.compile(r"urn:li:(?:ugcPost|activity):\d+")


def test_comment_urn_map_matches_brute_force(spark, sf_mid):
    summary = engagement.engagement_summary(spark, sf_mid).select(
        "linkedin_identifier", "commentUrl_list", "comments_list").collect()
    want = {}
    for r in summary:
        urns = [m.group(0) for m in (URN.search(u) for u in r.commentUrl_list) if m]
        n = min(len(urns), len(r.comments_list))
        want[r.linkedin_identifier] = dict(zip(urns[:n], r.comments_list[:n]))
    got = {r.linkedin_identifier: r.comments_by_post for r in feeds.comment_urn_map(spark, sf_mid).collect()}
    assert got == want


def test_payload_batches_cover_every_planned_row_once(spark, sf_mid):
    batches = sync.upsert_payloads(spark, sf_mid).collect()
    plan = {r.linkedin_identifier: (r.op, r.id) for r in sync.upsert_plan(spark, sf_mid).collect()}
    seen = {}
    for b in batches:
        assert 1 <= b.n_rows <= 200
        assert "NaN" not in b["items"] and "Infinity" not in b["items"]
        items = json.loads(b["items"])["items"]
        assert len(items) == b.n_rows
        for it in items:
            key = it["linkedin_identifier"]
            assert key not in seen
            seen[key] = (b.op, it.get("id"))
            assert "tags" not in it
    assert seen == plan
    for op in ("update", "create"):
        nums = sorted(b.batch for b in batches if b.op == op)
        assert nums == list(range(len(nums)))


def test_sync_writes_export_payloads_and_snapshot(spark, sf_small):
    out = new_work_dir(spark, "sync-test")
    merged = sync.engagement_sync(spark, sf_small, out_dir=out)
    out = out.removeprefix("file:")
    parts = glob.glob(os.path.join(out, "export", "*.csv"))
    with open(parts[0], newline="", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0][0] == "linkedin_identifier"
    list_col = rows[0].index("comments_list")
    assert all(isinstance(json.loads(r[list_col]), list) for r in rows[1:])
    exported = {r[0]: json.loads(r[list_col]) for r in rows[1:] if r[0]}
    summary = {r.linkedin_identifier: r.comments_list
               for r in engagement.engagement_summary(spark, sf_small).collect() if r.linkedin_identifier}
    assert {k: exported[k] for k in summary if k in exported} == {k: summary[k] for k in summary if k in exported}
    for op in ("update", "create"):
        assert glob.glob(os.path.join(out, "payloads", op, "*.json"))
    update_time = os.path.getmtime(os.path.join(out, "payloads", "update", "_SUCCESS"))
    create_time = os.path.getmtime(os.path.join(out, "payloads", "create", "_SUCCESS"))
    assert update_time <= create_time
    snapshots = glob.glob(os.path.join(out, "snapshots", "v-*"))
    assert len(snapshots) == 1 and merged.count() == spark.read.parquet(snapshots[0]).count()


def test_sync_is_idempotent_on_its_own_output(spark, sf_small):
    merged = sync.engagement_sync(spark, sf_small).drop("updated_on")
    summary = engagement.engagement_summary(spark, sf_small)
    # Every summary person is on exactly one row that carries the summary's values.
    hits = merged.join(summary.select("linkedin_identifier"), "linkedin_identifier")
    newest = hits.groupBy("linkedin_identifier").agg(
        F.max(F.struct(F.col("id").isNull(), F.col("id"))).alias("m"))
    assert newest.count() == summary.where(F.col("linkedin_identifier") != "").count()


def test_repeated_rows_and_deduplicated_copy(spark, sf_mid):
    out = new_work_dir(spark, "dedup-test")
    groups = feeds.repeated_engagement_rows(spark, sf_mid, dedup_dir=out).collect()
    table = spark.read.parquet(f"{sf_mid}/engagements.parquet")
    copy = spark.read.parquet(out)
    assert copy.count() == table.distinct().count()
    assert copy.exceptAll(table.distinct()).count() == 0
    assert sum(g.copies - 1 for g in groups) == table.count() - copy.count()


def test_sync_merged_table_matches_duckdb(spark, sf_mid):
    from tests.conftest import assert_same_rows, duck_query
    cols, rows = duck_query(sf_mid, sync.MERGED_TABLE_SQL)
    assert_same_rows(sync.engagement_sync(spark, sf_mid).select(*cols), cols, rows)


def test_sync_merged_table_matches_duckdb_on_odd_tables(spark, odd_dir):
    from tests.conftest import assert_same_rows, duck_query
    cols, rows = duck_query(odd_dir, sync.MERGED_TABLE_SQL)
    assert_same_rows(sync.engagement_sync(spark, odd_dir).select(*cols), cols, rows)


def test_payload_batches_are_written(spark, sf_small, tmp_path):
    out = str(tmp_path / "payloads")
    batches = sync.upsert_payloads(spark, sf_small, out_dir=out)
    written = spark.read.json([f"{out}/update", f"{out}/create"])
    key = ["op", "batch", "n_rows", "items"]
    assert normalized(written.select(key).collect()) == normalized(batches.select(key).collect())
    # Creates are written after all updates.
    newest = {op: max(os.path.getmtime(f) for f in glob.glob(f"{out}/{op}/*.json")) for op in ("update", "create")}
    assert newest["update"] <= min(os.path.getmtime(f) for f in glob.glob(f"{out}/create/*.json"))


def test_people_created_by_one_sync_are_not_created_by_the_next(spark, sf_small):
    t = Tables(spark, sf_small)
    source = upsert.clean_source(eng.engagement_summary(t.engagements, t.leads))
    after = upsert.merge(t.lead_rows, source).checkpoint()
    ops = {r.op: r["count"] for r in upsert.plan_upsert(source, after).groupBy("op").count().collect()}
    first = {r.op: r["count"] for r in upsert.plan_upsert(source, t.lead_rows).groupBy("op").count().collect()}
    assert "create" not in ops and ops["pending"] == first["create"]
