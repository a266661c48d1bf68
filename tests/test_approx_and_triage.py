"""Approximate statistics within their error bounds; triage model beats guessing."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadpulse.operators import engagement as eng
from leadpulse.operators import triage as tri
from leadpulse.plans import approx, feeds, sync
from leadpulse.plans.triage import tagged_rows, triage_model


def test_distinct_likers_within_five_percent(spark, sf_mid):
    exact = {r.post_urn: r.likers for r in feeds.post_engagement(spark, sf_mid).collect()}
    got = {r.post_urn: r.likers_approx for r in approx.approx_distinct_engagers(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for urn, n in exact.items():
        assert abs(got[urn] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, sf_mid):
    summary = sync._source(spark, sf_mid)
    for row in approx.approx_engagement_quantiles(spark, sf_mid).collect():
        vals = sorted(r[0] for r in summary.where(F.col(f"likescount_{row.source}") > 0)
                      .select(f"likescount_{row.source}").collect())
        n = len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_commenters_threshold(spark, sf_mid):
    from leadpulse.functions import profile_identifier, split_items
    e = spark.read.parquet(f"{sf_mid}/engagements.parquet")
    counts = {r[0]: r[1] for r in e.select(profile_identifier("profileUrl").alias("k"),
                                           F.size(split_items("comments")).alias("n"))
              .where(F.col("k").isNotNull()).groupBy("k").agg(F.sum("n")).collect()}
    total = sum(counts.values())
    got = {r.linkedin_identifier: r.comments_approx for r in approx.approx_top_commenters(spark, sf_mid).collect()}
    for k, c in counts.items():
        if c >= 0.01 * total:
            assert k in got and abs(got[k] - c) <= 0.005 * total
        if c < 0.005 * total:
            assert k not in got


def _made_up_decisions(spark, first: int, n: int):
    """Rows made up for the test: the title tells the decision, one row in ten aside, and most are disqualified."""
    titles = {"disqualified": "student assistant", "outreach": "head of sales", "nurture cold": "marketing advisor"}
    rows = []
    for i in range(first, first + n):
        label = ("disqualified", "disqualified", "disqualified", "disqualified", "disqualified",
                 "disqualified", "disqualified", "outreach", "outreach", "nurture cold")[i % 10]
        title = titles[label] if i % 11 else titles["disqualified"]
        rows.append((label, "2nd", "Example Ltd", title, i % 3, i % 4))
    data = spark.createDataFrame(rows, "label string, degree string, companyName string, linkedinJobTitle string, a int, b int")
    return data.withColumns({c: F.col(n) for s in eng.DEFAULT_SOURCES
                             for c, n in ((eng.likes_column(s), "a"), (eng.comments_column(s), "b"))})


def test_triage_model_finds_rare_decisions(spark):
    model = tri.train(_made_up_decisions(spark, 0, 600))
    scored = tri.suggest(model, _made_up_decisions(spark, 600, 300)).collect()
    for decision in tri.DECISIONS:
        rows = [r for r in scored if r.label == decision]
        assert sum(r.suggestion == decision for r in rows) >= 0.8 * len(rows)
    assert sum(r.label == r.suggestion for r in scored) >= 0.9 * len(scored)  # the most common answer has 0.7
    for r in scored:
        likelihoods = [r[tri.likelihood_column(d)] for d in tri.DECISIONS]
        assert abs(sum(likelihoods) - 1) < 1e-6 and r.confidence == max(likelihoods)


def test_triage_model_learns_from_landed_tags(spark, sf_mid):
    """Whatever the tags depend on, no decision takes all suggestions."""
    rows = tagged_rows(spark.read.parquet(f"{sf_mid}/lead_rows.parquet"))
    suggested = tri.suggest(tri.train(rows), rows).groupBy("suggestion").count().collect()
    assert {r.suggestion for r in suggested} == set(tri.DECISIONS)


def test_triage_model_scores_only_untagged_people(spark, sf_small):
    out = triage_model(spark, sf_small)
    rows = out.collect()
    assert rows and all(r.suggestion in tri.DECISIONS and 0 < r.confidence <= 1 for r in rows)
    assert out.select("linkedin_identifier").distinct().count() == len(rows)
