"""Analytics over the scraped feeds, the lead list and the scraper runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.functions import (
    epoch_ms_utc_date,
    inbox_timestamp,
    is_iso_utc,
    iso_utc_timestamp,
    percent_decode,
    pipe_like_count,
    post_urn,
    profile_identifier,
    raw_items,
    split_items,
    starts_with_day,
    strip_ws,
)
from leadpulse.operators import engagement as eng
from leadpulse.operators.comments import comments_by_post
from leadpulse.operators import messages as msg
from leadpulse.operators.ranking import positions_within_groups, top_k_per_group
from leadpulse.session import ensure_checkpoint_dir, new_work_dir
from leadpulse.sources import Tables, landed, schemas

KEY = eng.KEY
_IDENT = "url_decode(regexp_extract(rtrim({0}, '/'), '[^/]*$'))"
_WS = (r"'^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
       r"|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$'")


def _items(col: str) -> str:
    """DuckDB: ``col`` split on pipes, items trimmed, blanks dropped."""
    return ("list_filter(list_transform(string_split(coalesce(" + col + ", ''), '|'), "
            "lambda p: regexp_replace(p, " + _WS + ", '', 'g')), lambda p: p <> '')")


_URN = "nullif(regexp_extract({0}, 'urn:li:(?:ugcPost|activity):[0-9]+', 0), '')"
_ISO = r"regexp_matches({0}, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?Z$')"

DEGREE_MIX_SQL = f"""
SELECT source, degree, count(*) AS n_rows, count(DISTINCT {_IDENT.format('profileUrl')}) AS engagers
FROM engagements GROUP BY 1, 2
"""

CROSS_FEED_ENGAGERS_SQL = f"""
SELECT * FROM (
  SELECT {_IDENT.format('profileUrl')} AS linkedin_identifier,
    count(*) FILTER (WHERE source = 'company') AS company_rows,
    count(*) FILTER (WHERE source = 'personal') AS personal_rows
  FROM engagements GROUP BY 1)
WHERE linkedin_identifier IS NOT NULL AND company_rows > 0 AND personal_rows > 0
"""

LEAD_DUPLICATE_SLUGS_SQL = """
SELECT url_decode(linkedinProfileSlug) AS slug, count(*) AS n_rows,
  count(DISTINCT linkedinJobTitle) AS n_titles, list_sort(list(seq)) AS seqs
FROM leads WHERE linkedinProfileSlug IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

REPEATED_ENGAGEMENT_ROWS_SQL = """
SELECT seq, count(*) AS copies FROM engagements
GROUP BY ALL_COLUMNS_PLACEHOLDER HAVING count(*) >= 2
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(f.name for f in schemas.ENGAGEMENTS.fields))

DAILY_ENGAGEMENT_SQL = f"""
SELECT left(timestamp, 10) AS day, source, count(*) AS n_rows,
  count(DISTINCT {_IDENT.format('profileUrl')}) AS engagers,
  CAST(sum(CASE WHEN postsUrl IS NULL THEN 0
                ELSE length(postsUrl) - length(replace(postsUrl, '|', '')) + 1 END) AS BIGINT) AS likes,
  CAST(sum(len({_items('comments')})) AS BIGINT) AS comments
FROM engagements WHERE regexp_matches(timestamp, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
GROUP BY 1, 2
"""

POST_ENGAGEMENT_SQL = f"""
WITH e AS (SELECT {_IDENT.format('profileUrl')} AS ident, postsUrl, commentUrl FROM engagements),
likes AS (SELECT {_URN.format('u')} AS urn, ident FROM (SELECT ident, unnest({_items('postsUrl')}) AS u FROM e)),
comm AS (SELECT {_URN.format('u')} AS urn, ident FROM (SELECT ident, unnest({_items('commentUrl')}) AS u FROM e)),
l AS (SELECT urn, count(*) AS likes, count(DISTINCT ident) AS likers FROM likes WHERE urn IS NOT NULL GROUP BY 1),
c AS (SELECT urn, count(*) AS comments, count(DISTINCT ident) AS commenters FROM comm WHERE urn IS NOT NULL GROUP BY 1)
SELECT coalesce(l.urn, c.urn) AS post_urn, coalesce(likes, 0) AS likes, coalesce(likers, 0) AS likers,
  coalesce(comments, 0) AS comments, coalesce(commenters, 0) AS commenters
FROM l FULL OUTER JOIN c ON l.urn = c.urn
"""

TOP_POSTS_SQL = f"""
WITH l AS (
  SELECT source, {_URN.format('u')} AS post_urn FROM (
    SELECT source, unnest({_items('postsUrl')}) AS u FROM engagements)),
c AS (SELECT source, post_urn, count(*) AS likes FROM l WHERE post_urn IS NOT NULL GROUP BY 1, 2)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY likes DESC, post_urn) AS INTEGER) AS rank,
  post_urn, likes
FROM c QUALIFY rank <= 10
"""

PROFILE_IDENTIFIERS_SQL = f"""
SELECT DISTINCT profileUrl, {_IDENT.format('profileUrl')} AS linkedin_identifier
FROM engagements WHERE profileUrl IS NOT NULL
"""

IDENTIFIER_VARIANTS_SQL = "WITH p AS (" + PROFILE_IDENTIFIERS_SQL + """)
SELECT linkedin_identifier, count(*) AS n_variants, list_sort(list(profileUrl)) AS variants
FROM p GROUP BY 1 HAVING count(*) >= 2
"""

LEAD_ENGAGEMENT_DATES_SQL = """
SELECT seq, url_decode(linkedinProfileSlug) AS slug,
  CAST(epoch_ms(editionsHistory[1].timestamp) AS DATE) AS first_engagement,
  CAST(epoch_ms(editionsHistory[-1].timestamp) AS DATE) AS last_engagement
FROM leads
"""

FEED_QUALITY_REPORT_SQL = f"""
WITH g AS (
  SELECT run_id, source, profileUrl, fullName, timestamp, postsUrl, count(*) AS c FROM engagements
  GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT run_id, any_value(source) AS source, CAST(sum(c) AS BIGINT) AS n_rows,
  CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,
  CAST(coalesce(sum(c) FILTER (WHERE profileUrl IS NULL), 0) AS BIGINT) AS null_profile,
  CAST(coalesce(sum(c) FILTER (WHERE fullName IS NULL), 0) AS BIGINT) AS null_name,
  CAST(coalesce(sum(c) FILTER (WHERE timestamp IS NULL OR NOT {_ISO.format('timestamp')}), 0) AS BIGINT) AS bad_timestamp,
  CAST(coalesce(sum(c * len(list_filter(string_split(postsUrl, '|'),
        lambda p: regexp_replace(p, {_WS}, '', 'g') = ''))) FILTER (WHERE postsUrl IS NOT NULL), 0) AS BIGINT)
    AS blank_items
FROM g GROUP BY run_id
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(f.name for f in schemas.ENGAGEMENTS.fields))

RUN_HEALTH_SQL = r"""
WITH r AS (
  SELECT run_id, source, status,
    nullif(regexp_extract(output, 'https://store\.scrape\.example/[^\n]+?/result\.json', 0), '') AS result_url
  FROM run_logs),
e AS (SELECT run_id, count(*) AS n FROM engagements GROUP BY 1)
SELECT r.source, r.status, count(*) AS n_runs, count(*) FILTER (WHERE result_url IS NULL) AS no_result,
  CAST(coalesce(sum(e.n), 0) AS BIGINT) AS n_rows, count(*) FILTER (WHERE e.n IS NULL) AS empty_runs
FROM r LEFT JOIN e USING (run_id) GROUP BY 1, 2
"""

LATE_ROWS_SQL = f"""
SELECT DISTINCT seq, source, timestamp, landed_at,
  (epoch_us(landed_at) - epoch_us(CAST(timestamp AS TIMESTAMPTZ))) / 3600000000.0 AS delay_hours
FROM engagements
WHERE timestamp IS NOT NULL AND {_ISO.format('timestamp')}
  AND epoch_us(landed_at) - epoch_us(CAST(timestamp AS TIMESTAMPTZ)) > 72 * 3600000000
"""

MONTHLY_ENGAGER_COHORTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT {_IDENT.format('profileUrl')} AS ident, left(timestamp, 7) AS month
  FROM engagements WHERE timestamp IS NOT NULL AND {_ISO.format('timestamp')}),
c AS (SELECT ident, min(month) AS cohort FROM a WHERE ident IS NOT NULL GROUP BY 1)
SELECT cohort, month, count(*) AS people FROM a JOIN c USING (ident) GROUP BY 1, 2
"""

POST_URNS_SQL = f"""
WITH d AS (SELECT DISTINCT seq, commentUrl FROM engagements),
x AS (SELECT seq, unnest({_items('commentUrl')}) AS comment_url,
        unnest(range(len({_items('commentUrl')}))) AS position FROM d)
SELECT seq, CAST(position AS INTEGER) AS position, comment_url, {_URN.format('comment_url')} AS post_urn FROM x
"""

PREVIOUS_ENGAGEMENT_SQL = f"""
WITH ev AS (
  SELECT {_IDENT.format('profileUrl')} AS linkedin_identifier, run_id, min(timestamp) AS event_time
  FROM engagements WHERE regexp_matches(timestamp, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T')
  GROUP BY 1, 2),
dec AS (SELECT linkedin_identifier, arg_max_null(tags, id) AS last_decision FROM lead_rows
        WHERE linkedin_identifier IS NOT NULL GROUP BY 1)
SELECT ev.linkedin_identifier, run_id, event_time,
  row_number() OVER w = 1 AS is_first,
  lag(run_id) OVER w AS previous_run_id, lag(event_time) OVER w AS previous_time,
  dec.last_decision
FROM ev LEFT JOIN dec USING (linkedin_identifier)
WHERE ev.linkedin_identifier IS NOT NULL
WINDOW w AS (PARTITION BY ev.linkedin_identifier ORDER BY event_time, run_id)
"""

PERSON_TIMELINE_SQL = f"""
WITH e AS (
  SELECT DISTINCT {_IDENT.format('profileUrl')} AS linkedin_identifier, 'engagement' AS kind,
    CAST(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) AS at_ts, seq AS ref
  FROM engagements WHERE timestamp IS NOT NULL AND {_ISO.format('timestamp')}),
e2 AS (SELECT * FROM e WHERE linkedin_identifier IS NOT NULL),
inv AS (
  SELECT DISTINCT seq, date, ident FROM (
    SELECT seq, date, {_IDENT.format('sender_profile_url')} AS ident FROM inbox_messages
    UNION ALL
    SELECT seq, date, {_IDENT.format('u')} FROM (
      SELECT seq, date, unnest(string_split(recipient_profile_urls, ',')) AS u FROM inbox_messages))
  WHERE ident IS NOT NULL),
m AS (
  SELECT ident AS linkedin_identifier, 'message' AS kind,
    CAST(strptime(date, '%Y-%m-%d %H:%M:%S UTC') AS TIMESTAMP) AS at_ts, seq AS ref
  FROM inv WHERE ident IN (SELECT linkedin_identifier FROM e2)),
a AS (SELECT * FROM e2 UNION ALL SELECT * FROM m)
SELECT linkedin_identifier,
  CAST(row_number() OVER (PARTITION BY linkedin_identifier ORDER BY at_ts NULLS FIRST, kind, ref) AS INTEGER)
    AS position,
  kind, at_ts AS "at", ref
FROM a
"""

ENGAGEMENT_BY_WEEK_SQL = f"""
SELECT {_IDENT.format('profileUrl')} AS linkedin_identifier,
  CAST(date_trunc('week', CAST(left(timestamp, 10) AS DATE)) AS DATE) AS week_start, source,
  count(*) AS n_rows,
  CAST(sum(CASE WHEN postsUrl IS NULL THEN 0
                ELSE length(postsUrl) - length(replace(postsUrl, '|', '')) + 1 END) AS BIGINT) AS likes,
  CAST(sum(len({_items('comments')})) AS BIGINT) AS comments
FROM engagements
WHERE timestamp IS NOT NULL AND {_ISO.format('timestamp')} AND profileUrl IS NOT NULL
GROUP BY 1, 2, 3
"""


def _keyed(t: Tables) -> DataFrame:
    return t.engagements.withColumn(KEY, profile_identifier("profileUrl"))


def degree_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and connection degree: scraped rows and distinct engaged people."""
    return _keyed(Tables(spark, base_dir)).groupBy("source", "degree").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(KEY).alias("engagers"))


def cross_feed_engagers(spark: SparkSession, base_dir: str) -> DataFrame:
    """People engaging with both the company and the personal feed, with row counts on each."""
    rows = eng.with_identifier(Tables(spark, base_dir).engagements)
    per = rows.groupBy(KEY).agg(
        F.count(F.when(F.col("source") == "company", F.lit(1))).alias("company_rows"),
        F.count(F.when(F.col("source") == "personal", F.lit(1))).alias("personal_rows"),
    )
    return per.where((F.col("company_rows") > 0) & (F.col("personal_rows") > 0))


def lead_duplicate_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded lead-list slugs listed more than once, which multiply joined counts."""
    leads = Tables(spark, base_dir).leads.withColumn("slug", percent_decode("linkedinProfileSlug"))
    grouped = leads.where(F.col("slug").isNotNull()).groupBy("slug").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("linkedinJobTitle").alias("n_titles"),
        F.array_sort(F.collect_list("seq")).alias("seqs"),
    )
    return grouped.where(F.col("n_rows") >= 2)


def _row_digest(df: DataFrame) -> F.Column:
    """A 64-bit hash of a whole row, in which a null counts as a value of its own."""
    return F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])


def repeated_engagement_rows(spark: SparkSession, base_dir: str, dedup_dir: str | None = None) -> DataFrame:
    """Scraped rows that arrived more than once, identical in every column.

    Also writes a deduplicated copy of the table (one row per group) to
    ``dedup_dir``.  Only that copy shuffles whole rows; copies are counted by
    ``seq`` and a hash of the row.
    """
    rows = Tables(spark, base_dir).engagements
    rows.distinct().write.mode("errorifexists").parquet(dedup_dir or new_work_dir(spark, "engagements-dedup"))
    copies = rows.groupBy("seq", _row_digest(rows).alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2).select("seq", "copies")


def _daily(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumns({
            "day": F.substring("timestamp", 1, 10),
            KEY: profile_identifier("profileUrl"),
            "__likes": pipe_like_count("postsUrl"),
            "__comments": F.size(split_items("comments")).cast("long"),
        })
        .groupBy("day", "source")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(KEY).alias("engagers"),
            F.sum("__likes").alias("likes"),
            F.sum("__comments").alias("comments"),
        )
    )


def daily_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily likes, comments and distinct engagers per feed."""
    rows = Tables(spark, base_dir).engagements.where(starts_with_day("timestamp"))
    return _daily(rows)


def post_items(engagements: DataFrame) -> DataFrame:
    """One row per liked or commented item that names a post: (kind, post_urn, identifier, source)."""
    items = F.explode(F.concat(
        F.transform(split_items("postsUrl"), lambda u: F.struct(F.lit("like").alias("kind"), u.alias("u"))),
        F.transform(split_items("commentUrl"), lambda u: F.struct(F.lit("comment").alias("kind"), u.alias("u"))),
    ))
    return (
        engagements.select("source", profile_identifier("profileUrl").alias(KEY), items.alias("i"))
        .select("source", KEY, F.col("i.kind").alias("kind"), post_urn(F.col("i.u")).alias("post_urn"))
        .where(F.col("post_urn").isNotNull())
    )


def post_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per post: likes and comments it drew and from how many distinct people.

    Distinct people are counted per (post, kind) as a single distinct
    aggregate, then the two kinds are folded into one row per post.
    """
    items = post_items(Tables(spark, base_dir).engagements)
    per_kind = items.groupBy("post_urn", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(KEY).alias("people"))
    like, comment = F.col("kind") == "like", F.col("kind") == "comment"
    return per_kind.groupBy("post_urn").agg(
        F.coalesce(F.sum(F.when(like, F.col("n"))), F.lit(0)).cast("long").alias("likes"),
        F.coalesce(F.sum(F.when(like, F.col("people"))), F.lit(0)).cast("long").alias("likers"),
        F.coalesce(F.sum(F.when(comment, F.col("n"))), F.lit(0)).cast("long").alias("comments"),
        F.coalesce(F.sum(F.when(comment, F.col("people"))), F.lit(0)).cast("long").alias("commenters"),
    )


def top_posts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per feed, the ``k`` posts with the most likes (ties by URN)."""
    items = post_items(Tables(spark, base_dir).engagements).where(F.col("kind") == "like")
    counts = items.groupBy("source", "post_urn").agg(F.count(F.lit(1)).alias("likes"))
    ranked = top_k_per_group(counts, ["source"], [F.desc("likes"), F.asc("post_urn")], k, spread_on=["post_urn"])
    return ranked.select("source", F.col("rank").cast("int"), "post_urn", "likes")


def profile_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct scraped profile URL with its identifier."""
    urls = Tables(spark, base_dir).engagements.select("profileUrl").where(F.col("profileUrl").isNotNull()).distinct()
    return urls.select("profileUrl", profile_identifier("profileUrl").alias(KEY))


def identifier_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers reached from more than one raw profile URL, with those URLs sorted."""
    grouped = profile_identifiers(spark, base_dir).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_variants"), F.array_sort(F.collect_list("profileUrl")).alias("variants"))
    return grouped.where(F.col("n_variants") >= 2)


def lead_engagement_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each lead-list entry, the UTC days of its first and last listed edits."""
    hist = F.col("editionsHistory")
    return Tables(spark, base_dir).leads.select(
        "seq", percent_decode("linkedinProfileSlug").alias("slug"),
        epoch_ms_utc_date(F.try_element_at(hist, F.lit(1))["timestamp"]).alias("first_engagement"),
        epoch_ms_utc_date(F.try_element_at(hist, F.lit(-1))["timestamp"]).alias("last_engagement"),
    )


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scraper run: row counts and the main defects of its scraped rows.

    Copies of a row share its ``seq`` and hash, so rows are reduced to a few
    numbers before the first shuffle.
    """
    e = Tables(spark, base_dir).engagements
    blanks = F.size(F.filter(raw_items("postsUrl"), lambda p: strip_ws(p) == F.lit("")))
    defects = {
        "null_profile": F.col("profileUrl").isNull().cast("long"),
        "null_name": F.col("fullName").isNull().cast("long"),
        "bad_timestamp": (~is_iso_utc("timestamp")).cast("long"),
        "blank_items": F.when(F.col("postsUrl").isNotNull(), blanks).otherwise(0).cast("long"),
    }
    rows = e.select("run_id", "source", "seq", _row_digest(e).alias("row"), *[v.alias(k) for k, v in defects.items()])
    distinct = rows.groupBy("run_id", "seq", "row").agg(
        F.first("source").alias("source"), F.count(F.lit(1)).alias("copies"), *[F.sum(k).alias(k) for k in defects])
    return distinct.groupBy("run_id").agg(
        F.first("source").alias("source"),
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in defects],
    )


def run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and run status: runs, runs naming no result file, rows landed, empty runs."""
    t = Tables(spark, base_dir)
    per_run = t.engagements.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    runs = landed.result_urls(t.run_logs).join(per_run, "run_id", "left")
    return runs.groupBy("source", "status").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("result_url").isNull(), F.lit(1))).alias("no_result"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.when(F.col("n").isNull(), F.lit(1))).alias("empty_runs"),
    )


def late_rows(spark: SparkSession, base_dir: str, max_delay_hours: int = 72) -> DataFrame:
    """Scraped rows that reached storage more than ``max_delay_hours`` after their scrape time."""
    e = Tables(spark, base_dir).engagements
    ts = iso_utc_timestamp("timestamp")
    delay = (F.unix_micros("landed_at") - F.unix_micros(ts)) / F.lit(3_600_000_000.0)
    return (
        e.select("seq", "source", "timestamp", "landed_at", delay.alias("delay_hours"))
        .where(F.col("delay_hours") > F.lit(float(max_delay_hours)))
        .distinct()
    )


def monthly_engager_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """People by month of first engagement, and how many of each cohort are active per month."""
    e = eng.with_identifier(Tables(spark, base_dir).engagements).where(is_iso_utc("timestamp"))
    # A person's active months form a small set, so one shuffle by person
    # yields both the cohort and the months without a second join.
    months = e.groupBy(KEY).agg(F.collect_set(F.substring("timestamp", 1, 7)).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    return active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("people"))


def person_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per engaged person, scraped engagements and inbox messages in one numbered history."""
    t = Tables(spark, base_dir)
    engaged = (
        eng.with_identifier(t.engagements).where(is_iso_utc("timestamp"))
        .select(KEY, F.lit("engagement").alias("kind"), iso_utc_timestamp("timestamp").alias("at"),
                F.col("seq").alias("ref"))
        .distinct()
    )
    # Checkpointed, so that the join can split the inbox owner, who is on nearly every message.
    ensure_checkpoint_dir(spark)
    people = engaged.select(KEY).distinct().checkpoint()
    messages = (
        msg.involvements(t.inbox_messages, KEY).join(people, KEY, "left_semi")
        .select(KEY, F.lit("message").alias("kind"), inbox_timestamp("date").alias("at"), F.col("seq").alias("ref"))
    )
    entries = engaged.unionByName(messages)
    order = [F.col("at").asc_nulls_first(), F.col("kind"), F.col("ref")]
    return positions_within_groups(entries, [KEY], order).select(KEY, "position", "kind", "at", "ref")


def post_urns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scraped comment URL with the post URN it refers to (null when it names none)."""
    rows = Tables(spark, base_dir).engagements.select("seq", "commentUrl").distinct()
    return rows.select("seq", F.posexplode(split_items("commentUrl")).alias("position", "comment_url")).select(
        "seq", F.col("position").cast("int"), "comment_url", post_urn("comment_url").alias("post_urn"))


def comment_urn_map(spark: SparkSession, base_dir: str, sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Per engaged person, a map from post URN to their comment text on it (last one wins)."""
    t = Tables(spark, base_dir)
    summary = eng.engagement_summary(t.engagements, t.leads, sources).select(KEY, "commentUrl_list", "comments_list")
    return comments_by_post(summary, KEY)


def previous_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and scraper run: first engagement or not, the previous one, and the last decision."""
    t = Tables(spark, base_dir)
    decisions = t.lead_rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max_by("tags", "id").alias("last_decision"))
    return eng.run_events(t.engagements).join(decisions, KEY, "left").select(
        KEY, "run_id", "event_time", "is_first", "previous_run_id", "previous_time", "last_decision")


def engagement_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person, week (starting Monday) and feed: scraped rows, likes and comments.

    Shows how a person's engagement develops instead of lifetime totals; rows
    without a valid scrape time or identifier are left out.
    """
    e = eng.with_identifier(Tables(spark, base_dir).engagements).where(is_iso_utc("timestamp"))
    week = F.date_trunc("week", F.to_date(F.substring("timestamp", 1, 10))).cast("date")
    return e.groupBy(KEY, week.alias("week_start"), "source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(pipe_like_count("postsUrl")).alias("likes"),
        F.sum(F.size(split_items("comments"))).cast("long").alias("comments"),
    )
