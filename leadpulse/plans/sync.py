"""Jobs around syncing the engagement summary into the hosted lead table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.functions import bad_path_column, json_safe, text_after_colon
from leadpulse.operators import engagement as eng
from leadpulse.operators import upsert
from leadpulse.plans.engagement import ENGAGEMENT_SUMMARY_SQL
from leadpulse.session import ensure_checkpoint_dir, new_work_dir
from leadpulse.sources import Tables, sinks

KEY = eng.KEY
_PEOPLE_SQL = "people AS (" + ENGAGEMENT_SUMMARY_SQL + ")"

TARGET_KEY_INDEX_SQL = """
SELECT linkedin_identifier, max(id) AS id, count(*) AS n_rows
FROM lead_rows WHERE linkedin_identifier IS NOT NULL GROUP BY 1
"""

TARGET_DUPLICATE_KEYS_SQL = """
SELECT linkedin_identifier, count(*) AS n_rows, max(id) AS kept_id,
  list_sort(list(id) FILTER (WHERE id <> (SELECT max(id) FROM lead_rows r2
                                          WHERE r2.linkedin_identifier = r.linkedin_identifier))) AS other_ids
FROM lead_rows r WHERE linkedin_identifier IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

UPSERT_PLAN_SQL = "WITH " + _PEOPLE_SQL + """,
idx AS (SELECT linkedin_identifier, max(id) AS id FROM lead_rows
        WHERE linkedin_identifier IS NOT NULL GROUP BY 1)
SELECT p.linkedin_identifier, CASE WHEN i.id IS NULL THEN 'create' ELSE 'update' END AS op, i.id
FROM people p LEFT JOIN idx i USING (linkedin_identifier)
WHERE p.linkedin_identifier <> ''
"""

STALE_TARGET_ROWS_SQL = "WITH " + _PEOPLE_SQL + """,
idx AS (SELECT linkedin_identifier, max(id) AS id FROM lead_rows
        WHERE linkedin_identifier IS NOT NULL GROUP BY 1)
SELECT r.id, r.linkedin_identifier,
  CASE WHEN r.linkedin_identifier IS NULL OR r.linkedin_identifier = '' THEN 'no key'
       WHEN r.id < i.id THEN 'shadowed'
       ELSE 'no engagement' END AS reason
FROM lead_rows r LEFT JOIN idx i USING (linkedin_identifier)
WHERE r.linkedin_identifier IS NULL OR r.linkedin_identifier = '' OR r.id < i.id
   OR r.linkedin_identifier NOT IN (SELECT linkedin_identifier FROM people)
"""

DISQUALIFIED_BY_REASON_SQL = r"""
WITH d AS (
  SELECT linkedin_identifier,
    CASE WHEN strpos(tags, ':') = 0 THEN NULL
         ELSE nullif(regexp_replace(substr(tags, strpos(tags, ':') + 1),
           '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')
    END AS reason
  FROM lead_rows WHERE starts_with(tags, 'disqualified'))
SELECT reason, count(*) AS n_rows, count(DISTINCT linkedin_identifier) AS n_keys FROM d GROUP BY 1
"""

WORK_LIST_SQL = "WITH " + _PEOPLE_SQL + """,
dec AS (SELECT linkedin_identifier, arg_max_null(tags, id) AS decision FROM lead_rows
        WHERE linkedin_identifier IS NOT NULL GROUP BY 1)
SELECT p.linkedin_identifier, p.fullName, p.companyName, p.linkedinJobTitle, p.degree,
  p.likescount_company + p.likescount_personal AS total_likes,
  p.commentcount_company + p.commentcount_personal AS total_comments,
  d.decision
FROM people p LEFT JOIN dec d USING (linkedin_identifier)
WHERE d.decision IS NULL OR NOT starts_with(d.decision, 'disqualified')
"""


JSON_SAFE_ROWS_SQL = """
SELECT linkedin_identifier, profileUrl, firstName, lastName, fullName, degree, linkedinJobTitle, companyName, companyID, timestamp, lastCommentedAt, commentUrl_list, comments_list, likescount_company, likescount_personal, commentcount_company, commentcount_personal, id, tags,
  CASE WHEN isnan(engagement_rate) OR isinf(engagement_rate) THEN NULL ELSE engagement_rate END AS engagement_rate,
  list_transform(weekly_counts, lambda x: CASE WHEN isnan(x) OR isinf(x) THEN NULL ELSE x END) AS weekly_counts,
  updated_on
FROM lead_rows
"""

NAN_PATH_AUDIT_SQL = """
SELECT id, bad_path FROM (
  SELECT id, CASE
    WHEN isnan(r) THEN 'root.engagement_rate = nan'
    WHEN isinf(r) THEN 'root.engagement_rate = ' || CASE WHEN r > 0 THEN 'inf' ELSE '-inf' END
    WHEN bi IS NOT NULL THEN 'root.weekly_counts[' || (bi - 1) || '] = '
      || CASE WHEN isnan(w[bi]) THEN 'nan' WHEN w[bi] > 0 THEN 'inf' ELSE '-inf' END
    END AS bad_path
  FROM (
    SELECT id, engagement_rate AS r, weekly_counts AS w,
      list_filter(list_transform(weekly_counts, lambda x, i: CASE WHEN isnan(x) OR isinf(x) THEN i END),
                  lambda j: j IS NOT NULL)[1] AS bi
    FROM lead_rows))
WHERE bad_path IS NOT NULL
"""

SYNC_DIFF_SQL = "WITH " + _PEOPLE_SQL + """,
src AS (SELECT p.linkedin_identifier, nullif(p.profileUrl, '') AS profileUrl, nullif(p.firstName, '') AS firstName, nullif(p.lastName, '') AS lastName, nullif(p.fullName, '') AS fullName, nullif(p.degree, '') AS degree, nullif(p.linkedinJobTitle, '') AS linkedinJobTitle, nullif(p.companyName, '') AS companyName, nullif(p.companyID, '') AS companyID, nullif(p.timestamp, '') AS timestamp, nullif(p.lastCommentedAt, '') AS lastCommentedAt, p.commentUrl_list, p.comments_list, p.likescount_company, p.likescount_personal, p.commentcount_company, p.commentcount_personal FROM people p WHERE p.linkedin_identifier <> ''),
idx AS (SELECT linkedin_identifier, max(id) AS id FROM lead_rows WHERE linkedin_identifier IS NOT NULL GROUP BY 1),
d AS (
  SELECT s.linkedin_identifier, i.id, list_filter([
    CASE WHEN s.profileUrl IS DISTINCT FROM t.profileUrl THEN 'profileUrl' END,
    CASE WHEN s.firstName IS DISTINCT FROM t.firstName THEN 'firstName' END,
    CASE WHEN s.lastName IS DISTINCT FROM t.lastName THEN 'lastName' END,
    CASE WHEN s.fullName IS DISTINCT FROM t.fullName THEN 'fullName' END,
    CASE WHEN s.degree IS DISTINCT FROM t.degree THEN 'degree' END,
    CASE WHEN s.linkedinJobTitle IS DISTINCT FROM t.linkedinJobTitle THEN 'linkedinJobTitle' END,
    CASE WHEN s.companyName IS DISTINCT FROM t.companyName THEN 'companyName' END,
    CASE WHEN s.companyID IS DISTINCT FROM t.companyID THEN 'companyID' END,
    CASE WHEN s.timestamp IS DISTINCT FROM t.timestamp THEN 'timestamp' END,
    CASE WHEN s.lastCommentedAt IS DISTINCT FROM t.lastCommentedAt THEN 'lastCommentedAt' END,
    CASE WHEN s.commentUrl_list IS DISTINCT FROM t.commentUrl_list THEN 'commentUrl_list' END,
    CASE WHEN s.comments_list IS DISTINCT FROM t.comments_list THEN 'comments_list' END,
    CASE WHEN s.likescount_company IS DISTINCT FROM t.likescount_company THEN 'likescount_company' END,
    CASE WHEN s.likescount_personal IS DISTINCT FROM t.likescount_personal THEN 'likescount_personal' END,
    CASE WHEN s.commentcount_company IS DISTINCT FROM t.commentcount_company THEN 'commentcount_company' END,
    CASE WHEN s.commentcount_personal IS DISTINCT FROM t.commentcount_personal THEN 'commentcount_personal' END
  ], lambda x: x IS NOT NULL) AS changed
  FROM src s JOIN idx i USING (linkedin_identifier) JOIN lead_rows t ON t.id = i.id)
SELECT * FROM d WHERE len(changed) > 0
"""

# The hosted table after a sync, without the open update times: the newest row
# of each matched key takes the summary values (nulls included), other rows
# stay, and unmatched people become new rows with no id.
MERGED_TABLE_SQL = "WITH " + _PEOPLE_SQL + """,
src AS (SELECT p.linkedin_identifier, nullif(p.profileUrl, '') AS profileUrl, nullif(p.firstName, '') AS firstName, nullif(p.lastName, '') AS lastName, nullif(p.fullName, '') AS fullName, nullif(p.degree, '') AS degree, nullif(p.linkedinJobTitle, '') AS linkedinJobTitle, nullif(p.companyName, '') AS companyName, nullif(p.companyID, '') AS companyID, nullif(p.timestamp, '') AS timestamp, nullif(p.lastCommentedAt, '') AS lastCommentedAt, p.commentUrl_list, p.comments_list, p.likescount_company, p.likescount_personal, p.commentcount_company, p.commentcount_personal FROM people p WHERE p.linkedin_identifier <> ''),
idx AS (SELECT linkedin_identifier, max(id) AS id FROM lead_rows WHERE linkedin_identifier IS NOT NULL GROUP BY 1),
u AS (SELECT i.id, s.* FROM src s JOIN idx i USING (linkedin_identifier))
SELECT CASE WHEN u.id IS NULL THEN r.linkedin_identifier ELSE u.linkedin_identifier END AS linkedin_identifier,
  CASE WHEN u.id IS NULL THEN r.profileUrl ELSE u.profileUrl END AS profileUrl,
  CASE WHEN u.id IS NULL THEN r.firstName ELSE u.firstName END AS firstName,
  CASE WHEN u.id IS NULL THEN r.lastName ELSE u.lastName END AS lastName,
  CASE WHEN u.id IS NULL THEN r.fullName ELSE u.fullName END AS fullName,
  CASE WHEN u.id IS NULL THEN r.degree ELSE u.degree END AS degree,
  CASE WHEN u.id IS NULL THEN r.linkedinJobTitle ELSE u.linkedinJobTitle END AS linkedinJobTitle,
  CASE WHEN u.id IS NULL THEN r.companyName ELSE u.companyName END AS companyName,
  CASE WHEN u.id IS NULL THEN r.companyID ELSE u.companyID END AS companyID,
  CASE WHEN u.id IS NULL THEN r.timestamp ELSE u.timestamp END AS timestamp,
  CASE WHEN u.id IS NULL THEN r.lastCommentedAt ELSE u.lastCommentedAt END AS lastCommentedAt,
  CASE WHEN u.id IS NULL THEN r.commentUrl_list ELSE u.commentUrl_list END AS commentUrl_list,
  CASE WHEN u.id IS NULL THEN r.comments_list ELSE u.comments_list END AS comments_list,
  CASE WHEN u.id IS NULL THEN r.likescount_company ELSE u.likescount_company END AS likescount_company,
  CASE WHEN u.id IS NULL THEN r.likescount_personal ELSE u.likescount_personal END AS likescount_personal,
  CASE WHEN u.id IS NULL THEN r.commentcount_company ELSE u.commentcount_company END AS commentcount_company,
  CASE WHEN u.id IS NULL THEN r.commentcount_personal ELSE u.commentcount_personal END AS commentcount_personal,
  r.id, r.tags, r.engagement_rate, r.weekly_counts
FROM lead_rows r LEFT JOIN u ON u.id = r.id
UNION ALL
SELECT s.linkedin_identifier, s.profileUrl, s.firstName, s.lastName, s.fullName, s.degree, s.linkedinJobTitle, s.companyName, s.companyID, s.timestamp, s.lastCommentedAt, s.commentUrl_list, s.comments_list, s.likescount_company, s.likescount_personal, s.commentcount_company, s.commentcount_personal, NULL, NULL, NULL, NULL
FROM src s WHERE s.linkedin_identifier NOT IN (SELECT linkedin_identifier FROM idx)
"""

HOSTED_COLUMNS = [*eng.summary_columns(), "id", "tags", "engagement_rate", "weekly_counts", "updated_on"]


def _lead_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).lead_rows


def _source(spark: SparkSession, base_dir: str, sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    t = Tables(spark, base_dir)
    return eng.engagement_summary(t.engagements, t.leads, sources)


def target_key_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each business key of the hosted table mapped to the row id a sync updates."""
    return upsert.key_index(_lead_rows(spark, base_dir), KEY)


def target_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys held by two or more hosted rows, the kept (greatest) id and the other ids."""
    rows = _lead_rows(spark, base_dir).where(F.col(KEY).isNotNull())
    grouped = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("id").alias("kept_id"),
        F.array_sort(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("n_rows") >= 2).select(
        KEY, "n_rows", "kept_id", F.array_remove("ids", F.col("kept_id")).alias("other_ids"))


def upsert_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each summary person classified as an update (with the row id) or a create."""
    t = Tables(spark, base_dir)
    source = upsert.clean_source(eng.engaged_identifiers(t.engagements))
    return upsert.plan_upsert(source, t.lead_rows, KEY).select(KEY, "op", "id")


def stale_target_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosted rows a sync will not update, with the first reason that applies.

    Rows without a usable key are answered directly; only keyed rows go
    through the joins, so a large share of blank keys never lands in one task.
    """
    rows = _lead_rows(spark, base_dir).select("id", KEY)
    no_key = F.col(KEY).isNull() | (F.col(KEY) == F.lit(""))
    keyed = rows.where(~no_key)
    people = eng.engaged_identifiers(Tables(spark, base_dir).engagements).withColumn("__engaged", F.lit(True))
    newest = keyed.groupBy(KEY).agg(F.max("id").alias("__newest"))
    j = keyed.join(newest, KEY).join(people, KEY, "left")
    reason = (
        F.when(F.col("id") < F.col("__newest"), F.lit("shadowed"))
        .when(F.col("__engaged").isNull(), F.lit("no engagement"))
    )
    stale = j.select("id", KEY, reason.alias("reason")).where(F.col("reason").isNotNull())
    return rows.where(no_key).withColumn("reason", F.lit("no key")).unionByName(stale)


def json_safe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hosted row with NaN and infinities turned into null at any depth."""
    return json_safe(_lead_rows(spark, base_dir)).select(*HOSTED_COLUMNS)


def nan_path_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each hosted row holding a non-finite number, the path of the first one."""
    rows = _lead_rows(spark, base_dir)
    return rows.select("id", bad_path_column(rows).alias("bad_path")).where(F.col("bad_path").isNotNull())


def sync_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each planned update, the summary columns whose stored value would change."""
    source = upsert.clean_source(_source(spark, base_dir))
    target = _lead_rows(spark, base_dir)
    planned = upsert.plan_upsert(source, target, KEY).where(F.col("op") == "update")
    columns = [c for c in eng.summary_columns() if c != KEY]
    return upsert.changed_columns(planned, target, columns, KEY)


def disqualified_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disqualified hosted rows counted by the reason after the colon."""
    rows = _lead_rows(spark, base_dir).where(F.col("tags").startswith("disqualified"))
    return rows.groupBy(text_after_colon("tags").alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(KEY).alias("n_keys"))


def work_list(spark: SparkSession, base_dir: str, sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Triage list hiding people already disqualified, with totals and the last decision."""
    rows = _lead_rows(spark, base_dir).where(F.col(KEY).isNotNull())
    decisions = rows.groupBy(KEY).agg(F.max_by("tags", "id").alias("decision"))
    likes = sum((F.col(eng.likes_column(s)) for s in sources), F.lit(0).cast("long"))
    comments = sum((F.col(eng.comments_column(s)) for s in sources), F.lit(0).cast("long"))
    people = _source(spark, base_dir, sources)
    return (
        people.join(decisions, KEY, "left")
        .where(F.col("decision").isNull() | ~F.col("decision").startswith("disqualified"))
        .select(KEY, "fullName", "companyName", "linkedinJobTitle", "degree",
                likes.alias("total_likes"), comments.alias("total_comments"), "decision")
    )


def upsert_payloads(spark: SparkSession, base_dir: str, batch_size: int = upsert.BATCH_SIZE,
                    out_dir: str | None = None) -> DataFrame:
    """Write the sync's requests as JSON batches of at most ``batch_size`` rows, updates first.

    The batches go to ``out_dir`` (a fresh folder under the shared checkpoint folder by
    default) and are returned.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, base_dir)
    source = upsert.clean_source(eng.engagement_summary(t.engagements, t.leads))
    planned = upsert.plan_upsert(source, t.lead_rows, KEY)
    columns = [c for c in source.columns if c not in upsert.PROTECTED]
    # Checkpointed, so that what is written and what is returned are the same batches.
    batches = upsert.payload_batches(planned, columns, KEY, batch_size).checkpoint(eager=True)
    sinks.write_payloads(batches, out_dir or new_work_dir(spark, "payloads"))
    return batches


def engagement_sync(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    sources: Sequence[str] = eng.DEFAULT_SOURCES, key: str = KEY,
                    protected: Sequence[str] = upsert.PROTECTED,
                    batch_size: int = upsert.BATCH_SIZE) -> DataFrame:
    """Sync the engagement summary into the hosted lead table and return the merged table.

    Steps, each writing under ``out_dir`` (a fresh folder under the shared
    checkpoint folder by default):

    1. build the summary once and checkpoint it, so every later step reads
       the same rows without recomputing the rollup;
    2. clean it (top-level ``""`` to null, NaN and infinities to null) and
       validate that nothing non-finite remains, failing before any write;
    3. export the uncleaned summary as CSV with a header, arrays as JSON text;
    4. write update payload batches, then create payload batches;
    5. write the merged table as a new snapshot folder and return it read back.
    """
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or new_work_dir(spark, "engagement_sync")
    t = Tables(spark, base_dir)
    summary = eng.engagement_summary(t.engagements, t.leads, sources, key).checkpoint(eager=True)
    source = upsert.clean_source(summary, key)  # the summary has one row per key
    sinks.fail_on_non_finite(source)
    sinks.export_csv(summary.orderBy(key), f"{out_dir}/export")
    target = t.lead_rows
    planned = upsert.plan_upsert(source, target, key)
    columns = [c for c in source.columns if c not in set(protected)]
    payloads = upsert.payload_batches(planned, columns, key, batch_size)
    sinks.write_payloads(payloads, f"{out_dir}/payloads")
    merged = upsert.merge(target, source, key, protected)
    snapshot = sinks.write_snapshot(merged, f"{out_dir}/snapshots")
    summary_cols = eng.summary_columns(sources, key)
    ordered = summary_cols + [c for c in target.columns if c not in summary_cols]
    return spark.read.parquet(snapshot).select(*ordered)
