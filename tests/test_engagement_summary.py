"""Engagement rollup: hand-worked cases and the equivalent DuckDB statement."""

from __future__ import annotations

from pyspark.sql import Row

from leadpulse.operators import engagement as eng
from leadpulse.plans.engagement import ENGAGEMENT_SUMMARY_SQL, engagement_summary
from leadpulse.sources import schemas
from tests.conftest import assert_same_rows, duck_query

U = "https://social.example/in/"


def _eng(spark, rows):
    full = []
    for r in rows:
        d = {f.name: None for f in schemas.ENGAGEMENTS.fields}
        d.update(r)
        d.setdefault("run_id", 1)
        full.append(Row(**d))
    return spark.createDataFrame(full, schemas.ENGAGEMENTS)


def _leads(spark, rows):
    return spark.createDataFrame(
        [Row(seq=s, linkedinProfileSlug=slug, linkedinJobTitle=t, companyName=None,
             linkedinCompanyId=None, editionsHistory=None) for s, slug, t in rows],
        schemas.LEADS,
    )


def test_golden_rollup(spark):
    e = _eng(spark, [
        dict(source="company", seq=0, profileUrl=U + "ren%C3%A9/", firstName=None, postsUrl="p1 | p2",
             comments="nice", timestamp="2024-01-02T10:00:00Z"),
        dict(source="company", seq=1, profileUrl=U + "a+b", firstName="Ab", postsUrl="",
             comments=None, timestamp="2024-01-03T10:00:00Z"),
        dict(source="company", seq=2, profileUrl=U + "kim", firstName="Kim", postsUrl=None,
             comments="x | y", timestamp="2024-01-04T10:00:00Z"),
        dict(source="personal", seq=0, profileUrl=U + "rené", firstName="René", postsUrl="p3",
             comments="thanks | great", timestamp="2024-01-05T10:00:00Z"),
        # A row without a profile URL has no identifier and is left out.
        dict(source="personal", seq=1, profileUrl=None, firstName="Nobody", postsUrl="p9"),
    ])
    leads = _leads(spark, [(0, "ren%C3%A9", "Analyst"), (1, "kim", "Owner"), (2, "kim", "Founder")])
    out = {r["linkedin_identifier"]: r for r in eng.engagement_summary(e, leads).collect()}
    assert sorted(out) == ["a+b", "kim", "rené"]
    ab, kim, rene = out["a+b"], out["kim"], out["rené"]
    assert (ab.firstName, ab.linkedinJobTitle, ab.likescount_company, ab.likescount_personal) == ("Ab", None, 1, 0)
    assert ab.comments_list == [] and ab.timestamp == "2024-01-03"
    assert (kim.firstName, kim.linkedinJobTitle) == ("Kim", "Owner")
    assert (kim.likescount_company, kim.commentcount_company) == (0, 4)
    assert kim.comments_list == ["x", "y", "x", "y"]
    assert (rene.firstName, rene.linkedinJobTitle) == ("René", "Analyst")
    assert (rene.likescount_company, rene.likescount_personal) == (2, 1)
    assert (rene.commentcount_company, rene.commentcount_personal) == (1, 2)
    assert rene.comments_list == ["nice", "thanks", "great"]
    assert rene.timestamp == "2024-01-05"
    assert out["rené"].profileUrl == U + "ren%C3%A9/"


def test_blank_items_and_like_counting(spark):
    e = _eng(spark, [
        dict(source="company", seq=0, profileUrl=U + "a", postsUrl="a||b|", commentUrl=" u1 |\t| u2 ",
             comments="  hi  | | there"),
    ])
    r = eng.engagement_summary(e, _leads(spark, [])).collect()[0]
    assert r.likescount_company == 4
    assert r.commentUrl_list == ["u1", "u2"]
    assert r.comments_list == ["hi", "there"]
    assert r.commentcount_company == 2


def test_other_sources_order_after_configured_ones(spark):
    e = _eng(spark, [
        dict(source="newsletter", seq=0, profileUrl=U + "a", firstName="News", comments="n"),
        dict(source="personal", seq=5, profileUrl=U + "a", firstName=None, comments="p"),
        dict(source="company", seq=9, profileUrl=U + "a", firstName="Co", comments="c"),
    ])
    r = eng.engagement_summary(e, _leads(spark, [])).collect()[0]
    assert r.firstName == "Co"
    assert r.comments_list == ["c", "p", "n"]
    assert (r.commentcount_company, r.commentcount_personal) == (1, 1)


def test_source_names_are_parameters(spark):
    e = _eng(spark, [dict(source="brand", seq=0, profileUrl=U + "a", postsUrl="p")])
    df = eng.engagement_summary(e, _leads(spark, []), sources=("brand", "founder"))
    assert "likescount_brand" in df.columns and "commentcount_founder" in df.columns
    assert df.collect()[0].likescount_brand == 1


def test_matches_duckdb_statement(spark, sf_mid):
    cols, rows = duck_query(sf_mid, ENGAGEMENT_SUMMARY_SQL)
    assert_same_rows(engagement_summary(spark, sf_mid), cols, rows)


def test_odd_tables_match_duckdb_statement(spark, odd_dir):
    cols, rows = duck_query(odd_dir, ENGAGEMENT_SUMMARY_SQL)
    assert_same_rows(engagement_summary(spark, odd_dir), cols, rows)


def test_separately_landed_feeds_are_tagged_and_unioned(spark):
    company = _eng(spark, [dict(source="x", seq=0, profileUrl=U + "a", comments="c1")]).drop("source")
    personal = _eng(spark, [dict(source="x", seq=0, profileUrl=U + "a", comments="p1")]).drop("source", "occupation")
    feeds = eng.union_feeds({"company": company, "personal": personal})
    r = eng.engagement_summary(feeds, _leads(spark, [])).collect()[0]
    assert r.comments_list == ["c1", "p1"] and (r.commentcount_company, r.commentcount_personal) == (1, 1)
