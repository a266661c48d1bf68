"""From engagement to customer: how far engaged people get, and who to approach next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.functions import (
    first_non_null,
    inbox_timestamp,
    is_iso_utc,
    iso_utc_timestamp,
    profile_identifier,
    source_rank,
    split_urls,
)
from leadpulse.operators import crm as crm_ops
from leadpulse.operators import engagement as eng
from leadpulse.operators.lead_scores import cross_scored
from leadpulse.plans.messages import INBOX_OWNER
from leadpulse.plans.people import _IDENT, CRM_RESOLUTION_SQL
from leadpulse.session import ensure_checkpoint_dir
from leadpulse.sources import Tables

KEY = eng.KEY

LEAD_FUNNEL_SQL = f"""
WITH res AS ({CRM_RESOLUTION_SQL}),
p AS (
  SELECT {_IDENT.format('profileUrl')} AS ident, min(CAST(timestamp AS TIMESTAMPTZ)) AS since,
    left(min(timestamp), 7) AS cohort
  FROM engagements
  WHERE profileUrl IS NOT NULL
    AND regexp_matches(timestamp, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z$')
  GROUP BY 1),
m AS (
  SELECT conversation_id, sender_profile_url, recipient_profile_urls,
    try_strptime(date, '%Y-%m-%d %H:%M:%S UTC') AT TIME ZONE 'UTC' AS sent_at FROM inbox_messages),
a AS (
  SELECT r.conversation_id, r.sent_at, p.ident
  FROM (SELECT conversation_id, sent_at, unnest(string_split(recipient_profile_urls, ',')) AS url
        FROM m WHERE sender_profile_url = '{INBOX_OWNER}') r
  JOIN p ON p.ident = {_IDENT.format('r.url')} WHERE r.sent_at > p.since),
w AS (
  SELECT DISTINCT a.ident FROM a JOIN m ON m.conversation_id = a.conversation_id AND m.sent_at > a.sent_at
    AND {_IDENT.format('m.sender_profile_url')} = a.ident),
c AS (
  SELECT p.ident FROM p JOIN res ON res.linkedin_identifier = p.ident
  WHERE try_strptime(res.add_time, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' > p.since)
SELECT cohort, count(*) AS people, count(*) FILTER (WHERE ident IN (SELECT ident FROM a)) AS approached,
  count(*) FILTER (WHERE ident IN (SELECT ident FROM w)) AS answered,
  count(*) FILTER (WHERE ident IN (SELECT ident FROM c)) AS in_crm
FROM p GROUP BY 1
"""


def lead_funnel(spark: SparkSession, base_dir: str, owner: str = INBOX_OWNER,
                sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Per month of first engagement: people, those ``owner`` then messaged, who answered, who entered the CRM.

    Only what follows a person's first engagement counts.  An answer is a message of theirs in
    the conversation in which they were approached, so the first approach and the last message
    of each person and conversation tell whether there was one.
    """
    t = Tables(spark, base_dir)
    order = F.struct(source_rank("source", sources).alias("r"), F.col("seq").alias("s"))
    ensure_checkpoint_dir(spark)
    # Checkpointed, so that the join can split a person who is on a large share of the messages.
    people = eng.with_identifier(t.engagements).groupBy(KEY).agg(
        first_non_null("fullName", order).alias("fullName"),
        F.min(iso_utc_timestamp("timestamp")).alias("since"),
        F.min(F.when(is_iso_utc("timestamp"), F.substring("timestamp", 1, 7))).alias("cohort"),
    ).where(F.col("cohort").isNotNull()).checkpoint()

    sent = t.inbox_messages.withColumn("sent_at", inbox_timestamp("date"))
    approaches = (
        sent.where(F.col("sender_profile_url") == owner)
        .select("conversation_id", "sent_at", F.explode(split_urls("recipient_profile_urls")).alias("url"))
        .select("conversation_id", "sent_at", profile_identifier("url").alias(KEY))
        .join(people.select(KEY, "since"), KEY).where(F.col("sent_at") > F.col("since"))
        .groupBy(KEY, "conversation_id").agg(F.min("sent_at").alias("approached_at"))
    )
    own = sent.groupBy(profile_identifier("sender_profile_url").alias(KEY), "conversation_id").agg(
        F.max("sent_at").alias("last_sent_at"))
    answered = F.coalesce(F.col("last_sent_at") > F.col("approached_at"), F.lit(False))
    contact = approaches.join(own, [KEY, "conversation_id"], "left").groupBy(KEY).agg(F.max(answered).alias("answered"))

    added_at = inbox_timestamp(F.concat("add_time", F.lit(" UTC")))
    return crm_ops.resolve_all(people, t.crm_leads).join(contact, KEY, "left").groupBy("cohort").agg(
        F.count(F.lit(1)).alias("people"),
        F.count("answered").alias("approached"),
        F.count_if(F.col("answered")).alias("answered"),
        F.count_if(added_at > F.col("since")).alias("in_crm"),
    )


def lead_score(spark: SparkSession, base_dir: str, sources: Sequence[str] = eng.DEFAULT_SOURCES,
               folds: int = 5) -> DataFrame:
    """Per engaged person: whether they are in the CRM, and how much they resemble the people who are (0 to 1).

    The best scores outside the CRM are the next leads.  See ``operators.lead_scores`` for the model.
    """
    t = Tables(spark, base_dir)
    ensure_checkpoint_dir(spark)
    runs = eng.with_identifier(t.engagements).groupBy(KEY).agg(F.count_distinct("run_id").alias("runs"))
    summary = eng.engagement_summary(t.engagements, t.leads, sources).select(
        KEY, "fullName", "degree", "linkedinJobTitle", "companyName",
        sum((F.col(eng.likes_column(s)) for s in sources), F.lit(0)).alias("likes"),
        sum((F.col(eng.comments_column(s)) for s in sources), F.lit(0)).alias("comments"))
    people = crm_ops.resolve_all(summary.join(runs, KEY), t.crm_leads).withColumn("in_crm", F.col("crm_id").isNotNull())
    return cross_scored(people, KEY, "in_crm", folds)
