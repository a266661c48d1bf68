"""Triage of engaged people: the list to decide on, suggested decisions, and what followed past ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadpulse.functions import pipe_like_count, split_items, utc_date, utc_text
from leadpulse.operators import crm as crm_ops
from leadpulse.operators import engagement as eng
from leadpulse.operators import messages as msg
from leadpulse.operators import triage as tri
from leadpulse.plans.engagement import ENGAGEMENT_SUMMARY_SQL
from leadpulse.plans.feeds import _IDENT, PREVIOUS_ENGAGEMENT_SQL, _items
from leadpulse.plans.people import FIRST_CONTACT_DATES_SQL, LEAD_IN_CRM_FLAGS_SQL
from leadpulse.session import ensure_checkpoint_dir
from leadpulse.sources import Tables

KEY = eng.KEY

TRIAGE_FEEDBACK_SQL = f"""
WITH e AS (
  SELECT {_IDENT.format('profileUrl')} AS ident, TRY_CAST(left(timestamp, 10) AS DATE) AS day,
    CASE WHEN postsUrl IS NULL THEN 0 ELSE len(string_split(postsUrl, '|')) END AS likes,
    len({_items('comments')}) AS comments
  FROM engagements WHERE regexp_matches(timestamp, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')),
span AS (SELECT min(day) AS earliest, max(day) AS latest FROM e),
d AS (
  SELECT min(c.change_id) AS change_id, r.linkedin_identifier, c.new_tags AS decision,
    CAST(c.changed_at AT TIME ZONE 'UTC' AS DATE) AS decided_on
  FROM tag_changes c JOIN lead_rows r ON r.id = c.row_id
  WHERE c.new_tags IS NOT NULL AND r.linkedin_identifier <> ''
  GROUP BY c.row_id, c.changed_at, c.old_tags, c.new_tags, r.linkedin_identifier)
SELECT change_id, linkedin_identifier, decision, decided_on,
  CAST(coalesce(sum(likes) FILTER (WHERE day <= decided_on), 0) AS BIGINT) AS likes_before,
  CAST(coalesce(sum(likes) FILTER (WHERE day > decided_on), 0) AS BIGINT) AS likes_after,
  CAST(coalesce(sum(comments) FILTER (WHERE day <= decided_on), 0) AS BIGINT) AS comments_before,
  CAST(coalesce(sum(comments) FILTER (WHERE day > decided_on), 0) AS BIGINT) AS comments_after,
  greatest(date_diff('day', (SELECT earliest FROM span), decided_on) + 1, 0) AS days_before,
  greatest(date_diff('day', decided_on, (SELECT latest FROM span)), 0) AS days_after
FROM d LEFT JOIN e ON e.ident = d.linkedin_identifier GROUP BY 1, 2, 3, 4
"""

TRIAGE_QUEUE_SQL = f"""
WITH ev AS ({PREVIOUS_ENGAGEMENT_SQL}),
s AS ({ENGAGEMENT_SUMMARY_SQL}), f AS ({LEAD_IN_CRM_FLAGS_SQL}), c AS ({FIRST_CONTACT_DATES_SQL}),
ch AS (
  SELECT r.linkedin_identifier, t.change_id, t.changed_at, t.new_tags
  FROM tag_changes t JOIN lead_rows r ON r.id = t.row_id),
l AS (
  SELECT ev.linkedin_identifier, ev.run_id, ch.new_tags AS decision, ch.changed_at AS decided_at
  FROM ev JOIN ch ON ch.linkedin_identifier = ev.linkedin_identifier
    AND strftime(ch.changed_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') < ev.event_time
  QUALIFY row_number() OVER (PARTITION BY ev.linkedin_identifier, ev.run_id
                             ORDER BY ch.changed_at DESC, ch.change_id DESC) = 1)
SELECT ev.run_id, linkedin_identifier, event_time, degree, linkedinJobTitle, companyName, is_first,
  previous_run_id, previous_time, decision, decided_at, in_crm, account_in_crm, contacted
FROM ev JOIN s USING (linkedin_identifier) JOIN f USING (linkedin_identifier) JOIN c USING (linkedin_identifier)
LEFT JOIN l USING (linkedin_identifier, run_id)
WHERE decision IS NULL OR NOT starts_with(decision, 'disqualified')
"""


def tagged_rows(lead_rows: DataFrame) -> DataFrame:
    """Hosted rows with a known decision, as training rows with a ``label``."""
    return lead_rows.withColumn("label", tri.decision_class("tags")).where(F.col("label").isNotNull())


def triage_model(spark: SparkSession, base_dir: str, sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Per untagged engaged person: the suggested decision, its likelihood and that of each decision.

    A person is untagged when the hosted row a sync would update (greatest id
    for their key) has no tags, or when no hosted row holds their key.
    """
    t = Tables(spark, base_dir)
    model = tri.train(tagged_rows(t.lead_rows), sources)
    decisions = t.lead_rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max_by("tags", "id").alias("decision"))
    people = eng.engagement_summary(t.engagements, t.leads, sources).join(decisions, KEY, "left").where(
        F.col("decision").isNull())
    return tri.suggest(model, people, sources).select(
        KEY, "suggestion", "confidence", *map(tri.likelihood_column, tri.DECISIONS))


def keyed_changes(tag_changes: DataFrame, lead_rows: DataFrame) -> DataFrame:
    """The log of tag changes with the identifier of the hosted row; changes of deleted rows are dropped."""
    rows = lead_rows.where(F.col(KEY).isNotNull()).select(F.col("id").alias("row_id"), KEY)
    return tag_changes.join(rows, "row_id")


def triage_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per triage decision: the person's likes and comments up to its day and after it.

    ``days_before`` and ``days_after`` are the days the feeds cover on either side, to turn the
    totals into rates.  A person's engagement is reduced to one entry a day first, so each
    decision meets a list no longer than the calendar.
    """
    t = Tables(spark, base_dir)
    changes = keyed_changes(t.tag_changes, t.lead_rows).where(F.col("new_tags").isNotNull() & (F.col(KEY) != ""))
    decisions = changes.groupBy("row_id", "changed_at", "old_tags", "new_tags", KEY).agg(
        F.min("change_id").alias("change_id")).withColumn("decided_on", utc_date("changed_at"))

    day = F.try_to_date(F.regexp_extract("timestamp", r"^\d{4}-\d{2}-\d{2}", 0), "yyyy-MM-dd")
    dated = t.engagements.withColumn("day", day).where(F.col("day").isNotNull())
    per_day = eng.with_identifier(dated).groupBy(KEY, "day").agg(
        F.sum(pipe_like_count("postsUrl")).alias("likes"),
        F.sum(F.size(split_items("comments")).cast("long")).alias("comments"))
    per_person = per_day.groupBy(KEY).agg(F.collect_list(F.struct("day", "likes", "comments")).alias("days"))

    def total(what: str, chosen) -> F.Column:
        days = F.filter(F.coalesce("days", F.array()), lambda d: chosen(d["day"]))
        return F.aggregate(days, F.lit(0).cast("long"), lambda n, d: n + d[what])

    before, after = (lambda d: d <= F.col("decided_on")), (lambda d: d > F.col("decided_on"))
    earliest, latest = dated.select(F.min("day")).scalar(), dated.select(F.max("day")).scalar()
    none = F.lit(0)
    return decisions.join(per_person, KEY, "left").select(
        "change_id", KEY, F.col("new_tags").alias("decision"), "decided_on",
        total("likes", before).alias("likes_before"), total("likes", after).alias("likes_after"),
        total("comments", before).alias("comments_before"), total("comments", after).alias("comments_after"),
        F.greatest(F.date_diff("decided_on", earliest) + 1, none).cast("long").alias("days_before"),
        F.greatest(F.date_diff(latest, "decided_on"), none).cast("long").alias("days_after"))


def with_last_change(events: DataFrame, changes: DataFrame) -> DataFrame:
    """``events`` with ``decision`` and ``decided_at`` of the person's last tag change before each.

    Each change is assigned to the first event after it, which leaves at most one change an event;
    events without one of their own take that of the event before.
    """
    times = events.groupBy(KEY).agg(F.array_sort(F.collect_set("event_time")).alias("times"))
    after = F.array_min(F.filter("times", lambda t: t > utc_text("changed_at")))
    last = (
        changes.join(times, KEY).withColumn("event_time", after).where(F.col("event_time").isNotNull())
        .groupBy(KEY, "event_time")
        .agg(F.max(F.struct("changed_at", "change_id", "new_tags")).alias("change"))
    )
    so_far = Window.partitionBy(KEY).orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return events.join(last, [KEY, "event_time"], "left").withColumn(
        "change", F.last("change", ignorenulls=True).over(so_far)).select(
        *events.columns, F.col("change.new_tags").alias("decision"), F.col("change.changed_at").alias("decided_at"))


def triage_queue(spark: SparkSession, base_dir: str, hide_disqualified: bool = True,
                 sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Per scraper run, who engaged: whether before, what was decided by then, and whether CRM and inbox know them.

    With ``hide_disqualified``, people who were disqualified when they engaged are left out.
    """
    t = Tables(spark, base_dir)
    ensure_checkpoint_dir(spark)
    events = eng.run_events(t.engagements).checkpoint()
    queue = with_last_change(events, keyed_changes(t.tag_changes, t.lead_rows))
    if hide_disqualified:
        queue = queue.where(~F.coalesce(F.col("decision").startswith("disqualified"), F.lit(False)))
    people = eng.engagement_summary(t.engagements, t.leads, sources).select(
        KEY, "fullName", "degree", "linkedinJobTitle", "companyName")
    contacted = msg.involvements(t.inbox_messages, KEY).select(KEY).distinct().withColumn("contacted", F.lit(True))
    known = crm_ops.with_crm_flags(people, t.crm_leads).join(contacted, KEY, "left")
    return queue.join(known, KEY).select(
        "run_id", KEY, "event_time", "degree", "linkedinJobTitle", "companyName", "is_first", "previous_run_id",
        "previous_time", "decision", "decided_at", "in_crm", "account_in_crm",
        F.coalesce("contacted", F.lit(False)).alias("contacted"))
