"""Per-person jobs built on the engagement summary: CRM, contact, report, rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.functions import first_non_null, percent_decode
from leadpulse.operators import crm as crm_ops
from leadpulse.operators import engagement as eng
from leadpulse.operators import messages as msg
from leadpulse.operators.ranking import top_k
from leadpulse.plans.engagement import ENGAGEMENT_SUMMARY_SQL, EXTENDED_SUMMARY_SQL
from leadpulse.plans.messages import MESSAGE_SUMMARY_SQL
from leadpulse.session import ensure_checkpoint_dir
from leadpulse.sources import Tables

KEY = eng.KEY

_IDENT = "url_decode(regexp_extract(rtrim({0}, '/'), '[^/]*$'))"
_PEOPLE_SQL = "people AS (" + ENGAGEMENT_SUMMARY_SQL + ")"

CRM_MATCH_BY_IDENTIFIER_SQL = "WITH " + _PEOPLE_SQL + f"""
SELECT p.linkedin_identifier, c.id AS crm_id, c.name
FROM people p JOIN crm_leads c ON {_IDENT.format('c.linkedin_url')} = p.linkedin_identifier
WHERE c.name IS NOT NULL
"""

CRM_MATCH_BY_NAME_SQL = "WITH " + _PEOPLE_SQL + """
SELECT p.linkedin_identifier, c.id AS crm_id, c.name
FROM people p JOIN crm_leads c ON c.name = p.fullName
"""

CRM_RESOLUTION_SQL = "WITH " + _PEOPLE_SQL + f""",
cand AS (
  SELECT p.linkedin_identifier, c.id AS crm_id, 0 AS via
  FROM people p JOIN crm_leads c ON {_IDENT.format('c.linkedin_url')} = p.linkedin_identifier
  WHERE c.name IS NOT NULL
  UNION ALL
  SELECT p.linkedin_identifier, c.id, 1 FROM people p JOIN crm_leads c ON c.name = p.fullName),
best AS (
  SELECT linkedin_identifier, min(crm_id) AS crm_id FROM cand GROUP BY 1)
SELECT b.linkedin_identifier, b.crm_id,
  CASE WHEN EXISTS (SELECT 1 FROM cand x WHERE x.linkedin_identifier = b.linkedin_identifier
                    AND x.crm_id = b.crm_id AND x.via = 0) THEN 'identifier' ELSE 'name' END AS matched_by,
  c.name, c.org_name, c.add_time
FROM best b JOIN crm_leads c ON c.id = b.crm_id
"""

_CONTACT_SQL = f"""
inv AS (
  SELECT DISTINCT seq, date, ident FROM (
    SELECT seq, date, {_IDENT.format('sender_profile_url')} AS ident FROM inbox_messages
    UNION ALL
    SELECT seq, date, {_IDENT.format('u')} FROM (
      SELECT seq, date, unnest(string_split(recipient_profile_urls, ',')) AS u FROM inbox_messages))
  WHERE ident IS NOT NULL),
contact AS (
  SELECT ident, count(*) AS n_messages, min(date) AS first_message, max(date) AS last_message
  FROM inv GROUP BY 1)
"""

FIRST_CONTACT_DATES_SQL = "WITH " + _PEOPLE_SQL + "," + _CONTACT_SQL + """
SELECT p.linkedin_identifier, coalesce(c.n_messages, 0) > 0 AS contacted,
  coalesce(c.n_messages, 0) AS n_messages, c.first_message, c.last_message
FROM people p LEFT JOIN contact c ON c.ident = p.linkedin_identifier
"""

ENGAGED_NOT_CONTACTED_SQL = "WITH " + _PEOPLE_SQL + "," + _CONTACT_SQL + """
SELECT p.linkedin_identifier, p.fullName, p.companyName, p.linkedinJobTitle,
  p.likescount_company + p.likescount_personal + p.commentcount_company + p.commentcount_personal AS total
FROM people p WHERE p.linkedin_identifier NOT IN (SELECT ident FROM contact)
"""

TOP_ENGAGERS_SQL = "WITH " + _PEOPLE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, linkedin_identifier) AS INTEGER) AS rank,
  linkedin_identifier, fullName, total
FROM (SELECT linkedin_identifier, fullName,
        likescount_company + likescount_personal + commentcount_company + commentcount_personal AS total
      FROM people)
QUALIFY rank <= 100
"""

COMPANY_ENGAGEMENT_SQL = "WITH " + _PEOPLE_SQL + """
SELECT companyName, count(*) AS n_people,
  CAST(sum(likescount_company + likescount_personal) AS BIGINT) AS likes,
  CAST(sum(commentcount_company + commentcount_personal) AS BIGINT) AS comments
FROM people WHERE companyName IS NOT NULL GROUP BY 1
"""

LEAD_IN_CRM_FLAGS_SQL = "WITH " + _PEOPLE_SQL + f""",
hits AS (
  SELECT p.linkedin_identifier FROM people p JOIN crm_leads c
    ON {_IDENT.format('c.linkedin_url')} = p.linkedin_identifier WHERE c.name IS NOT NULL
  UNION
  SELECT p.linkedin_identifier FROM people p JOIN crm_leads c ON c.name = p.fullName)
SELECT p.linkedin_identifier,
  p.linkedin_identifier IN (SELECT linkedin_identifier FROM hits) AS in_crm,
  coalesce(p.companyName IN (SELECT org_name FROM crm_leads WHERE org_name IS NOT NULL), false) AS account_in_crm
FROM people p
"""

CRM_LEADS_WITHOUT_ENGAGEMENT_SQL = "WITH " + _PEOPLE_SQL + f""",
matched AS (
  SELECT c.id FROM people p JOIN crm_leads c
    ON {_IDENT.format('c.linkedin_url')} = p.linkedin_identifier WHERE c.name IS NOT NULL
  UNION
  SELECT c.id FROM people p JOIN crm_leads c ON c.name = p.fullName)
SELECT id, name, org_name, label FROM crm_leads WHERE id NOT IN (SELECT id FROM matched)
"""

UNENRICHED_ENGAGERS_SQL = f"""
WITH e AS (
  SELECT {_IDENT.format('profileUrl')} AS linkedin_identifier, seq, fullName FROM engagements)
SELECT linkedin_identifier,
  first(fullName ORDER BY seq) FILTER (WHERE fullName IS NOT NULL) AS fullName,
  count(*) AS n_rows
FROM e
WHERE linkedin_identifier IS NOT NULL
  AND linkedin_identifier NOT IN (
    SELECT url_decode(linkedinProfileSlug) FROM leads WHERE linkedinProfileSlug IS NOT NULL)
GROUP BY 1
"""

LEAD_REPORT_SQL = "WITH people AS (" + EXTENDED_SUMMARY_SQL + f"""),
cand AS (
  SELECT p.linkedin_identifier, c.id AS crm_id
  FROM people p JOIN crm_leads c ON {_IDENT.format('c.linkedin_url')} = p.linkedin_identifier
  WHERE c.name IS NOT NULL
  UNION ALL
  SELECT p.linkedin_identifier, c.id FROM people p JOIN crm_leads c ON c.name = p.fullName),
res AS (
  SELECT b.linkedin_identifier, b.crm_id, c.name, c.add_time, c.org_name
  FROM (SELECT linkedin_identifier, min(crm_id) AS crm_id FROM cand GROUP BY 1) b
  JOIN crm_leads c ON c.id = b.crm_id),
ms AS (""" + MESSAGE_SUMMARY_SQL + f"""),
st AS (
  SELECT {_IDENT.format('Profile')} AS linkedin_identifier,
    CAST(sum(messages_sent) AS BIGINT) AS messages_sent, max(last_sent) AS last_sent,
    CAST(sum(messages_received) AS BIGINT) AS messages_received, max(last_received) AS last_received
  FROM ms GROUP BY 1)
SELECT p.linkedin_identifier, p.profileUrl, p.firstName, p.lastName, p.fullName, p.degree, p.occupation,
  p.first_engagement, p.last_engagement, p.lastCommentedAt, p.commentUrl_list, p.comments_list,
  p.likescount_company, p.likescount_personal, p.commentcount_company, p.commentcount_personal,
  r.crm_id, r.name, r.add_time, r.org_name,
  st.messages_sent, st.last_sent, st.messages_received, st.last_received
FROM people p LEFT JOIN res r USING (linkedin_identifier) LEFT JOIN st USING (linkedin_identifier)
"""

CRM_ACCOUNT_ENGAGEMENT_SQL = "WITH " + _PEOPLE_SQL + """,
orgs AS (SELECT org_name, count(*) AS crm_leads FROM crm_leads WHERE org_name IS NOT NULL GROUP BY 1),
eng AS (
  SELECT companyName AS org_name, count(*) AS engaged_people,
    CAST(sum(likescount_company + likescount_personal) AS BIGINT) AS likes,
    CAST(sum(commentcount_company + commentcount_personal) AS BIGINT) AS comments
  FROM people WHERE companyName IS NOT NULL GROUP BY 1)
SELECT o.org_name, o.crm_leads, coalesce(e.engaged_people, 0) AS engaged_people,
  coalesce(e.likes, 0) AS likes, coalesce(e.comments, 0) AS comments
FROM orgs o LEFT JOIN eng e USING (org_name)
"""


def _summary(t: Tables, sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    return eng.engagement_summary(t.engagements, t.leads, sources)


def crm_match_by_identifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of engaged people and CRM leads whose profile URL gives the same identifier."""
    t = Tables(spark, base_dir)
    return crm_ops.match_by_identifier(eng.engaged_identifiers(t.engagements), t.crm_leads)


def crm_match_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of engaged people and CRM leads whose name equals their full name exactly."""
    t = Tables(spark, base_dir)
    return crm_ops.match_by_name(eng.person_names(t.engagements), t.crm_leads)


def crm_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """One CRM lead per engaged person from identifier and name matches, lowest id first."""
    t = Tables(spark, base_dir)
    return crm_ops.resolve(eng.person_names(t.engagements), t.crm_leads)


def lead_in_crm_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each engaged person: are they, or is their company, already in the CRM?"""
    t = Tables(spark, base_dir)
    people = _summary(t).select(KEY, "fullName", "companyName")
    return crm_ops.with_crm_flags(people, t.crm_leads).select(KEY, "in_crm", "account_in_crm")


def crm_leads_without_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM leads that match no engaged person by identifier or by name."""
    t = Tables(spark, base_dir)
    matched = crm_ops.matched_crm_ids(eng.person_names(t.engagements), t.crm_leads)
    return t.crm_leads.join(matched, "id", "left_anti").select("id", "name", "org_name", "label")


def first_contact_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each engaged person: whether the inbox shows contact, how often, first and last date."""
    t = Tables(spark, base_dir)
    people = eng.engaged_identifiers(t.engagements)
    stats = msg.contact_stats(t.inbox_messages, KEY)
    n = F.coalesce(F.col("n_messages"), F.lit(0)).cast("long")
    return people.join(stats, KEY, "left").select(
        KEY, (n > 0).alias("contacted"), n.alias("n_messages"), "first_message", "last_message")


def engaged_not_contacted(spark: SparkSession, base_dir: str,
                          sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Outreach candidates: engaged people with no message to or from them."""
    t = Tables(spark, base_dir)
    contacted = msg.involvements(t.inbox_messages, KEY).select(KEY).distinct()
    return _summary(t, sources).join(contacted, KEY, "left_anti").select(
        KEY, "fullName", "companyName", "linkedinJobTitle", eng.total_engagement(sources).alias("total"))


def lead_report(spark: SparkSession, base_dir: str,
                sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Each engaged person with engagement totals, lead dates, one CRM lead and message statistics.

    The summary, the CRM resolution and the per-identifier message statistics
    are all aggregated on the identifier, so the two left joins reuse that
    partitioning.
    """
    t = Tables(spark, base_dir)
    # The report rows are materialised once; CRM resolution then reads a narrow
    # (key, name) projection of them instead of recomputing the rollup, and
    # its result joins back on the key the rows are partitioned by.
    ensure_checkpoint_dir(spark)
    people = eng.extended_summary(t.engagements, t.leads, sources).checkpoint(eager=True)
    crm_lead = crm_ops.resolve(people.select(KEY, "fullName"), t.crm_leads).drop("matched_by")
    stats = msg.stats_by_identifier(msg.message_summary(t.inbox_messages), KEY)
    return (
        people.join(crm_lead, KEY, "left")
        .join(stats, KEY, "left")
        .select(
            KEY, "profileUrl", "firstName", "lastName", "fullName", "degree", "occupation",
            "first_engagement", "last_engagement", "lastCommentedAt", "commentUrl_list", "comments_list",
            *[eng.likes_column(s) for s in sources], *[eng.comments_column(s) for s in sources],
            "crm_id", "name", "add_time", "org_name",
            "messages_sent", "last_sent", "messages_received", "last_received",
        )
    )


def top_engagers(spark: SparkSession, base_dir: str, k: int = 100,
                 sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """The ``k`` most engaged people over all feeds, ties by identifier."""
    t = Tables(spark, base_dir)
    scored = _summary(t, sources).select(KEY, "fullName", eng.total_engagement(sources).alias("total"))
    return top_k(scored, [F.desc("total"), F.asc(KEY)], k).select("rank", KEY, "fullName", "total")


def company_engagement(spark: SparkSession, base_dir: str,
                       sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Per company of the engaged people: how many engaged and their likes and comments."""
    t = Tables(spark, base_dir)
    likes = sum((F.col(eng.likes_column(s)) for s in sources), F.lit(0).cast("long"))
    comments = sum((F.col(eng.comments_column(s)) for s in sources), F.lit(0).cast("long"))
    return (
        _summary(t, sources).where(F.col("companyName").isNotNull())
        .groupBy("companyName")
        .agg(F.count(F.lit(1)).alias("n_people"), F.sum(likes).alias("likes"), F.sum(comments).alias("comments"))
    )


def unenriched_engagers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engaged people with no lead-list entry, so without title and company."""
    t = Tables(spark, base_dir)
    slugs = (
        t.leads.select(percent_decode("linkedinProfileSlug").alias(KEY))
        .where(F.col(KEY).isNotNull()).distinct()
    )
    per_person = eng.with_identifier(t.engagements).groupBy(KEY).agg(
        first_non_null("fullName", "seq").alias("fullName"), F.count(F.lit(1)).alias("n_rows"))
    return per_person.join(slugs, KEY, "left_anti").select(KEY, "fullName", "n_rows")


def crm_account_engagement(spark: SparkSession, base_dir: str,
                           sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Per CRM organisation: its CRM leads and how many engaged people work there, with their totals.

    Accounts are matched on the exact organisation text, like the account flag
    of ``lead_in_crm_flags``; both sides are aggregated per organisation
    before the join.
    """
    t = Tables(spark, base_dir)
    likes = sum((F.col(eng.likes_column(s)) for s in sources), F.lit(0).cast("long"))
    comments = sum((F.col(eng.comments_column(s)) for s in sources), F.lit(0).cast("long"))
    orgs = t.crm_leads.where(F.col("org_name").isNotNull()).groupBy("org_name").agg(
        F.count(F.lit(1)).alias("crm_leads"))
    engaged = (
        _summary(t, sources).where(F.col("companyName").isNotNull())
        .groupBy(F.col("companyName").alias("org_name"))
        .agg(F.count(F.lit(1)).alias("engaged_people"), F.sum(likes).alias("likes"), F.sum(comments).alias("comments"))
    )
    return orgs.join(engaged, "org_name", "left").select(
        "org_name", "crm_leads",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("engaged_people", "likes", "comments")])
