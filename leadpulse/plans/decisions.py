"""What triage decisions lead to: CRM records, follow-up, tag history, and a hosted table with one row a person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.functions import inbox_timestamp, iso_utc_timestamp, pipe_like_count, profile_identifier, split_items, split_urls
from leadpulse.operators import engagement as eng
from leadpulse.operators.crm import with_crm_identifier
from leadpulse.plans.feeds import _IDENT, _items
from leadpulse.plans.messages import INBOX_OWNER
from leadpulse.session import ensure_checkpoint_dir, new_work_dir
from leadpulse.sources import Tables, sinks

KEY = eng.KEY

_COUNTED = """SELECT * FROM lead_rows WHERE linkedin_identifier <> ''
  QUALIFY row_number() OVER (PARTITION BY linkedin_identifier ORDER BY id DESC) = 1"""

NURTURE_EXPORT_SQL = f"""
WITH r AS ({_COUNTED})
SELECT linkedin_identifier, fullName AS name, profileUrl AS linkedin_url, companyName AS org_name
FROM r WHERE tags = 'nurture cold'
  AND NOT EXISTS (SELECT 1 FROM crm_leads c WHERE {_IDENT.format('c.linkedin_url')} = r.linkedin_identifier)
  AND NOT EXISTS (SELECT 1 FROM crm_leads c WHERE c.name = r.fullName)
"""

OUTREACH_FOLLOWUP_SQL = f"""
WITH r AS ({_COUNTED}),
p AS (
  SELECT r.linkedin_identifier, max(c.changed_at) AS decided_at
  FROM r LEFT JOIN tag_changes c ON c.row_id = r.id AND c.new_tags = 'outreach' WHERE r.tags = 'outreach' GROUP BY 1),
m AS (
  SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S UTC') AT TIME ZONE 'UTC' AS sent_at FROM inbox_messages),
s AS (
  SELECT {_IDENT.format('u.url')} AS ident, sent_at
  FROM (SELECT sent_at, unnest(string_split(recipient_profile_urls, ',')) AS url FROM m
        WHERE sender_profile_url = '{INBOX_OWNER}') u),
a AS (
  SELECT linkedin_identifier, decided_at, min(s.sent_at) AS approached_at
  FROM p LEFT JOIN s ON s.ident = linkedin_identifier AND (decided_at IS NULL OR s.sent_at > decided_at) GROUP BY 1, 2)
SELECT linkedin_identifier, decided_at, approached_at, min(m.sent_at) AS answered_at
FROM a LEFT JOIN m ON {_IDENT.format('m.sender_profile_url')} = linkedin_identifier AND m.sent_at > approached_at
GROUP BY 1, 2, 3
"""

TAG_HISTORY_SQL = f"""
WITH c AS (
  SELECT row_id, changed_at, old_tags, new_tags, row_number() OVER o AS k, lead(changed_at) OVER o AS valid_to
  FROM tag_changes WINDOW o AS (PARTITION BY row_id ORDER BY changed_at, change_id)),
p AS (
  SELECT row_id, 0 AS k, old_tags AS tags, NULL AS valid_from, changed_at AS valid_to FROM c WHERE k = 1
  UNION ALL SELECT row_id, k, new_tags, changed_at, valid_to FROM c WHERE valid_to IS DISTINCT FROM changed_at),
h AS (
  SELECT r.id AS row_id, CAST(row_number() OVER (PARTITION BY r.id ORDER BY p.k) AS INTEGER) AS period, r.linkedin_identifier,
    CASE WHEN p.row_id IS NULL THEN r.tags ELSE p.tags END AS tags, p.valid_from, p.valid_to
  FROM lead_rows r LEFT JOIN p ON p.row_id = r.id),
e AS (
  SELECT {_IDENT.format('profileUrl')} AS ident, CAST(timestamp AS TIMESTAMPTZ) AS at,
    CASE WHEN postsUrl IS NULL THEN 0 ELSE len(string_split(postsUrl, '|')) END AS likes, len({_items('comments')}) AS comments
  FROM engagements WHERE regexp_matches(timestamp, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z$'))
SELECT h.*, CAST(coalesce(sum(e.likes), 0) AS BIGINT) AS likes, CAST(coalesce(sum(e.comments), 0) AS BIGINT) AS comments
FROM h LEFT JOIN e ON e.ident = linkedin_identifier AND linkedin_identifier <> ''
  AND (valid_from IS NULL OR e.at >= valid_from) AND (valid_to IS NULL OR e.at < valid_to)
GROUP BY ALL
"""

LEAD_TABLE_MERGE_SQL = """
WITH m AS (
  SELECT max(id) AS id, list_sort(list(id)) AS ids, max_by(tags, id) FILTER (WHERE tags IS NOT NULL) AS last_tags
  FROM lead_rows WHERE linkedin_identifier <> '' GROUP BY linkedin_identifier)
SELECT r.* REPLACE (coalesce(r.tags, m.last_tags) AS tags), coalesce(m.ids[:-2], []) AS merged_ids
FROM lead_rows r LEFT JOIN m ON m.id = r.id WHERE m.id IS NOT NULL OR coalesce(r.linkedin_identifier, '') = ''
"""


def counted_rows(lead_rows: DataFrame) -> DataFrame:
    """Of each person's hosted rows the one that syncs update, that with the greatest id."""
    keyed = lead_rows.where(F.col(KEY) != "")
    return keyed.groupBy(KEY).agg(F.max(F.struct("id", "tags", "fullName", "profileUrl", "companyName")).alias("r")).select(KEY, "r.*")


def nurture_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """CRM records for everyone triaged ``nurture cold`` who is not in the CRM, written as CSV for its import.

    The file goes to ``out_dir`` (by default a fresh folder under the shared checkpoint folder).
    """
    t = Tables(spark, base_dir)
    ensure_checkpoint_dir(spark)
    crm = with_crm_identifier(t.crm_leads)
    people = counted_rows(t.lead_rows).where(F.col("tags") == "nurture cold")
    new = people.join(crm.select(F.col("crm_identifier").alias(KEY)), KEY, "left_anti")
    new = new.join(crm.select(F.col("name").alias("fullName")), "fullName", "left_anti").select(
        KEY, F.col("fullName").alias("name"), F.col("profileUrl").alias("linkedin_url"), F.col("companyName").alias("org_name")).checkpoint()
    sinks.export_csv(new, out_dir or f"{new_work_dir(spark, 'nurture')}/csv")
    return new


def outreach_followup(spark: SparkSession, base_dir: str, owner: str = INBOX_OWNER) -> DataFrame:
    """For everyone triaged for outreach: when that was decided, when ``owner`` then wrote, and when they answered."""
    t = Tables(spark, base_dir)
    ensure_checkpoint_dir(spark)
    decided = t.tag_changes.where(F.col("new_tags") == "outreach").groupBy(F.col("row_id").alias("id")).agg(
        F.max("changed_at").alias("decided_at"))
    people = counted_rows(t.lead_rows).where(F.col("tags") == "outreach").join(decided, "id", "left").select(
        KEY, "decided_at").checkpoint()
    sent = t.inbox_messages.withColumn("sent_at", inbox_timestamp("date")).where(F.col("sent_at").isNotNull())
    received = sent.where(F.col("sender_profile_url") == owner).select(
        "sent_at", F.explode(split_urls("recipient_profile_urls")).alias("url")).select("sent_at", profile_identifier("url").alias(KEY))
    approached = people.join(received, KEY).where(F.col("decided_at").isNull() | (F.col("sent_at") > F.col("decided_at"))).groupBy(
        KEY).agg(F.min("sent_at").alias("approached_at")).checkpoint()
    own = sent.select(profile_identifier("sender_profile_url").alias(KEY), "sent_at")
    answered = approached.join(own, KEY).where(F.col("sent_at") > F.col("approached_at")).groupBy(KEY).agg(
        F.min("sent_at").alias("answered_at"))
    return people.join(approached, KEY, "left").join(answered, KEY, "left").select(KEY, "decided_at", "approached_at", "answered_at")


def _periods(changes: Column, tags: Column) -> Column:
    """From a row's ordered changes, the tags it carried and when; one endless period if nothing changed."""
    never = F.lit(None).cast("timestamp")

    def period(tags: Column, since: Column, until: Column) -> Column:
        return F.struct(tags.alias("tags"), since.alias("valid_from"), until.alias("valid_to"))
    following = F.concat(F.transform(F.slice(changes, 2, F.greatest(F.size(changes), F.lit(1))), lambda c: c.changed_at), F.array(never))
    later = F.filter(F.zip_with(changes, following, lambda c, until: period(c.new_tags, c.changed_at, until)),
                     lambda p: ~p.valid_from.eqNullSafe(p.valid_to))
    return F.when(changes.isNull(), F.array(period(tags, never, never))).otherwise(
        F.concat(F.array(period(changes[0].old_tags, never, changes[0].changed_at)), later))


def tag_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hosted row and period: the tag it carried, and the likes and comments of the person meanwhile."""
    t = Tables(spark, base_dir)
    ensure_checkpoint_dir(spark)
    changes = t.tag_changes.groupBy(F.col("row_id").alias("id")).agg(F.array_sort(F.collect_list(
        F.struct("changed_at", "change_id", "old_tags", "new_tags"))).alias("changes"))
    periods = t.lead_rows.select("id", KEY, "tags").join(changes, "id", "left").select(
        F.col("id").alias("row_id"), KEY, F.posexplode(_periods(F.col("changes"), F.col("tags"))).alias("k", "p")).select(
        "row_id", (F.col("k") + 1).alias("period"), KEY, "p.*").checkpoint()
    engaged = eng.with_identifier(t.engagements).withColumn("at", iso_utc_timestamp("timestamp")).where(
        F.col("at").isNotNull() & (F.col(KEY) != "")).groupBy(KEY, "at").agg(
        F.sum(pipe_like_count("postsUrl")).alias("likes"), F.sum(F.size(split_items("comments")).cast("long")).alias("comments")).checkpoint()
    meanwhile = (F.col("valid_from").isNull() | (F.col("at") >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    totals = periods.join(engaged, KEY).where(meanwhile).groupBy("row_id", "period").agg(
        F.sum("likes").alias("likes"), F.sum("comments").alias("comments"))
    return periods.join(totals, ["row_id", "period"], "left").select(
        *periods.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("likes", "comments")])


def merged_rows(lead_rows: DataFrame) -> DataFrame:
    """``lead_rows`` with one row for each key, that with the greatest id, and the ids merged into it.

    A kept row without tags takes those of the latest merged row that has some.  Rows whose key
    is null or blank stay as they are.
    """
    keyed = lead_rows.where(F.col(KEY) != "")
    repeated = keyed.groupBy(KEY).agg(
        F.max("id").alias("__kept"), F.array_sort(F.collect_list("id")).alias("__ids"),
        F.max_by("tags", F.when(F.col("tags").isNotNull(), F.col("id"))).alias("__tags")).where(F.size("__ids") > 1)
    roles = repeated.select(F.explode("__ids").alias("__id"), "__kept", "__ids", "__tags")
    kept = F.col("__id").isNull() | (F.col("__id") == F.col("__kept"))
    merged = F.when(F.col("__id").isNull(), F.array().cast("array<bigint>")).otherwise(F.array_remove("__ids", F.col("id")))
    return lead_rows.join(roles, F.col("id") == F.col("__id"), "left").where(kept).withColumn(
        "tags", F.coalesce("tags", "__tags")).select(*lead_rows.columns, merged.alias("merged_ids"))


def lead_table_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hosted table with the rows of each person merged, written as a new snapshot under ``out_dir``."""
    merged = merged_rows(Tables(spark, base_dir).lead_rows)
    return spark.read.parquet(sinks.write_snapshot(merged, out_dir or new_work_dir(spark, "merged-leads")))
