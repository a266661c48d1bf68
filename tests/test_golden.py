"""Small hand-worked cases for the message summary, comment maps, CRM resolution and lead dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from leadpulse.operators import crm
from leadpulse.sources import schemas


def _messages(spark, rows):
    return spark.createDataFrame(
        [Row(seq=s, conversation_id=c, from_name=fn, sender_profile_url=su, to_names=tn,
             recipient_profile_urls=ru, date=d, content=None) for s, su, fn, ru, tn, c, d in rows],
        schemas.INBOX_MESSAGES,
    )


def test_crm_resolution_takes_lowest_id_across_rules(spark):
    people = spark.createDataFrame([("kim", "Kim Lee")], "linkedin_identifier string, fullName string")
    leads = spark.createDataFrame(
        [(7, "Kim Other", "https://social.example/in/kim/", "Org7", "t7", None),
         (3, "Kim Lee", None, "Org3", "t3", None),
         (1, None, "https://social.example/in/kim", "Org1", "t1", None)],
        schemas.CRM_LEADS,
    )
    r = crm.resolve(people, leads).collect()
    assert [(x.crm_id, x.matched_by, x.org_name) for x in r] == [(3, "name", "Org3")]


def test_comment_map_pairs_by_position_after_dropping_urls_without_urn(spark):
    from leadpulse.operators.comments import comments_by_post
    u1 = "https://social.example/feed/update/urn:li:activity:1/"
    u2 = "https://social.example/feed/update/urn:li:ugcPost:2/"
    rows = spark.createDataFrame(
        [("p", ["https://social.example/no-urn", u1], ["x", "y"]), ("q", [u1, u1], ["x", "y"]),
         ("r", [u1, u2], ["only"]), ("s", [], [])],
        "linkedin_identifier string, commentUrl_list array<string>, comments_list array<string>")
    got = {r.linkedin_identifier: r.comments_by_post for r in comments_by_post(rows).collect()}
    assert got == {"p": {"urn:li:activity:1": "x"}, "q": {"urn:li:activity:1": "y"},
                   "r": {"urn:li:activity:1": "only"}, "s": {}}


def test_lead_dates_use_first_and_last_positions(spark):
    from leadpulse.operators import engagement as eng
    leads = spark.createDataFrame(
        [Row(seq=0, linkedinProfileSlug="a", linkedinJobTitle=None, companyName=None, linkedinCompanyId=None,
             editionsHistory=[Row(timestamp=1700000000000), Row(timestamp=0)]),
         Row(seq=1, linkedinProfileSlug="b", linkedinJobTitle=None, companyName=None, linkedinCompanyId=None,
             editionsHistory=[])],
        schemas.LEADS)
    got = {r.slug: (r.first_engagement, r.last_engagement) for r in eng.lead_state(leads, with_dates=True).collect()}
    assert got == {"a": (dt.date(2023, 11, 14), dt.date(1970, 1, 1)), "b": (None, None)}
