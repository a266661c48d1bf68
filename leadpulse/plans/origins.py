"""Where leads come from: new connections, contacts within companies, posts and the way into the CRM."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadpulse.functions import (inbox_timestamp, iso_utc_timestamp, percent_decode, pipe_like_count, post_urn, split_items)
from leadpulse.functions.text import WHITESPACE
from leadpulse.operators import crm as crm_ops
from leadpulse.operators import engagement as eng
from leadpulse.operators.upsert import first_per_key
from leadpulse.plans.feeds import _IDENT, _items
from leadpulse.plans.people import CRM_LEADS_WITHOUT_ENGAGEMENT_SQL, CRM_RESOLUTION_SQL, crm_leads_without_engagement
from leadpulse.plans.engagement import ENGAGEMENT_SUMMARY_SQL
from leadpulse.plans.sync import WORK_LIST_SQL, work_list
from leadpulse.session import ensure_checkpoint_dir
from leadpulse.sources import Tables

KEY = eng.KEY
MAX_DISTANCE = 2
SAME_PARTS = 3  # of a name, that must stand in another one before the two are compared
BUCKETS = 64
NEVER = -(1 << 63)

_VALID = r"regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$')"
_ENTRY = "try_strptime(add_time, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC'"
_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

CONNECTED_SINCE_SQL = f"""
WITH s AS (
  SELECT DISTINCT {_IDENT.format('profileUrl')} AS ident, degree, CAST(timestamp AS TIMESTAMPTZ) AS ts, seq
  FROM engagements WHERE profileUrl IS NOT NULL AND degree IS NOT NULL AND {_VALID}),
b AS (SELECT *, lag(degree) OVER (PARTITION BY ident ORDER BY ts, seq) AS before FROM s)
SELECT ident AS linkedin_identifier, arg_max(degree, (ts, seq)) AS degree,
  arg_max(ts, (ts, seq)) FILTER (WHERE before IS DISTINCT FROM degree) AS since,
  arg_max_null(before, (ts, seq)) FILTER (WHERE before IS DISTINCT FROM degree) AS previous_degree
FROM b GROUP BY 1
"""

ACCOUNT_CONTACTS_SQL = f"""
WITH w AS ({WORK_LIST_SQL}),
l AS (SELECT url_decode(linkedinProfileSlug) AS slug, arg_min_null(companyName, seq) AS companyName FROM leads GROUP BY 1),
e AS (
  SELECT DISTINCT seq, {_IDENT.format('profileUrl')} AS ident, CASE WHEN {_VALID} THEN CAST(timestamp AS TIMESTAMPTZ) END AS ts,
    CASE WHEN postsUrl IS NULL THEN 0 ELSE len(string_split(postsUrl, '|')) END AS likes, len({_items('comments')}) AS comments
  FROM engagements),
p AS (
  SELECT w.linkedin_identifier, l.companyName, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(comments) AS BIGINT) AS comments,
    max(ts) AS last_engaged, coalesce(epoch_us(max(ts)), -9e18) AS t
  FROM w JOIN l ON l.slug = w.linkedin_identifier JOIN e ON e.ident = w.linkedin_identifier
  WHERE l.companyName IS NOT NULL GROUP BY 1, 2)
SELECT linkedin_identifier, companyName, likes, comments, last_engaged FROM p
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.companyName = p.companyName AND q.likes >= p.likes AND q.comments >= p.comments
  AND q.t >= p.t AND (q.likes > p.likes OR q.comments > p.comments OR q.t > p.t))
"""

_URNS = (f"list_distinct(list_filter(list_transform(list_concat({_items('postsUrl')}, {_items('commentUrl')}), "
         "lambda u: regexp_extract(u, 'urn:li:(?:ugcPost|activity):\\d+')), lambda u: u <> ''))")

POST_ATTRIBUTION_SQL = f"""
WITH res AS ({CRM_RESOLUTION_SQL}),
e AS (
  SELECT {_IDENT.format('profileUrl')} AS ident, CAST(timestamp AS TIMESTAMPTZ) AS ts, seq, {_URNS} AS urns
  FROM engagements WHERE profileUrl IS NOT NULL AND {_VALID}),
f AS (
  SELECT * FROM e WHERE len(urns) > 0 QUALIFY row_number() OVER (PARTITION BY ident ORDER BY ts, seq) = 1),
x AS (
  SELECT unnest(f.urns) AS post_urn, len(f.urns) AS n, coalesce({_ENTRY} > f.ts, false) AS entered
  FROM f LEFT JOIN res ON res.linkedin_identifier = f.ident)
SELECT post_urn, count(*) AS people, count(*) FILTER (WHERE entered) AS entered,
  coalesce(sum(1.0::DOUBLE / n) FILTER (WHERE entered), 0) AS credit
FROM x GROUP BY 1
"""

CRM_CONVERSION_CURVE_SQL = f"""
WITH res AS ({CRM_RESOLUTION_SQL}),
e AS (SELECT {_IDENT.format('profileUrl')} AS ident, CAST(timestamp AS TIMESTAMPTZ) AS ts, seq, source FROM engagements WHERE {_VALID}),
fin AS (SELECT max(ts) AS fin FROM e),
p AS (
  SELECT arg_min(source, (ts, seq)) AS source, min(ts) AS first, any_value(added) AS added
  FROM e LEFT JOIN (SELECT linkedin_identifier, {_ENTRY} AS added FROM res) r ON r.linkedin_identifier = ident
  WHERE ident IS NOT NULL GROUP BY ident),
d AS (
  SELECT source, coalesce(added <= fin, false) AS entered,
    CAST(floor((epoch_us(least(coalesce(added, fin), fin)) - epoch_us(first)) / 86400000000) AS INTEGER) AS day
  FROM p, fin WHERE added IS NULL OR added > first),
r AS (
  SELECT source, day, (SELECT count(*) FROM d x WHERE x.source = d.source AND x.day >= d.day) AS at_risk, count(*) AS entered
  FROM d WHERE entered GROUP BY 1, 2)
SELECT source, day, at_risk, entered,
  product(1 - entered / at_risk) OVER (PARTITION BY source ORDER BY day) AS waiting
FROM r
"""

CRM_TYPO_MATCHES_SQL = f"""
WITH u AS ({CRM_LEADS_WITHOUT_ENGAGEMENT_SQL}), p AS ({ENGAGEMENT_SUMMARY_SQL}),
a AS (SELECT id, name, trim(regexp_replace(lower(name), '{_SPACE}', ' ', 'g')) AS n FROM u),
b AS (SELECT linkedin_identifier, fullName, trim(regexp_replace(lower(fullName), '{_SPACE}', ' ', 'g')) AS n FROM p)
SELECT id AS crm_id, linkedin_identifier, name, fullName, a.n AS clean_name, b.n AS clean_full_name
FROM a JOIN b ON a.n <> '' AND b.n <> '' AND abs(length(a.n) - length(b.n)) <= {MAX_DISTANCE}
"""


def connected_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per engaged person: their connection degree, since when they have had it, and the one before.

    Only the latest sighting of each degree matters to tell where the last series began, so no
    person's sightings are sorted.
    """
    e = eng.with_identifier(Tables(spark, base_dir).engagements).withColumn("at", iso_utc_timestamp("timestamp"))
    ensure_checkpoint_dir(spark)
    seen = e.where(F.col("degree").isNotNull() & F.col("at").isNotNull()).select(KEY, "degree", F.struct("at", "seq").alias("when")).checkpoint()
    latest = seen.groupBy(KEY, "degree").agg(F.max("when").alias("when"))
    degrees = latest.groupBy(KEY).agg(F.reverse(F.array_sort(F.collect_list(F.struct("when", "degree")))).alias("d"))
    people = degrees.select(KEY, F.col("d")[0].degree.alias("degree"), F.try_element_at("d", F.lit(2)).alias("before"))
    return seen.join(people, [KEY, "degree"]).where(F.col("before").isNull() | (F.col("when") > F.col("before.when"))).groupBy(
        KEY, "degree").agg(F.min("when.at").alias("since"), F.first("before.degree").alias("previous_degree"))


def unbeaten(rows: pd.DataFrame, measures: Sequence[str]) -> pd.DataFrame:
    """Rows that no other row equals or exceeds in all ``measures`` and exceeds in one."""
    values = rows[list(measures)].to_numpy()
    order = np.lexsort(values.T[::-1])[::-1]  # whoever beats a row comes before it
    best = np.zeros((0, len(measures)), values.dtype)
    kept = []
    for i in order.tolist():
        v = values[i]
        at_least = best[(best >= v).all(axis=1)]
        if (at_least == v).all():
            if not len(at_least):
                best = np.vstack([best, v])
            kept.append(i)
    return rows.iloc[kept]


def account_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company, the people to approach first: no colleague beats them on likes, comments and recency.

    People are first pruned in buckets of each company, so only few of a large one meet in a task.
    """
    t = Tables(spark, base_dir)
    slugs = t.leads.select(percent_decode("linkedinProfileSlug").alias(KEY), "seq", "companyName")
    company = first_per_key(slugs, KEY, ["seq"]).where(F.col("companyName").isNotNull()).select(KEY, "companyName")
    rows = eng.with_identifier(t.engagements).select(
        KEY, "seq", iso_utc_timestamp("timestamp").alias("at"), pipe_like_count("postsUrl").alias("likes"),
        F.size(split_items("comments")).cast("long").alias("comments")).distinct()
    totals = rows.groupBy(KEY).agg(F.sum("likes").alias("likes"), F.sum("comments").alias("comments"), F.max("at").alias("last_engaged"))
    people = work_list(spark, base_dir).select(KEY).join(company, KEY).join(totals, KEY).withColumn(
        "recency", F.coalesce(F.unix_micros("last_engaged"), F.lit(NEVER)))
    columns = [KEY, "companyName", "likes", "comments", "recency"]

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        return unbeaten(rows, ["likes", "comments", "recency"])[columns]

    kind = f"{KEY} string, companyName string, likes long, comments long, recency long"
    some = people.select(columns).groupBy("companyName", F.pmod(F.xxhash64(KEY), F.lit(BUCKETS))).applyInPandas(best, kind)
    return some.groupBy("companyName").applyInPandas(best, kind).select(
        KEY, "companyName", "likes", "comments",
        F.when(F.col("recency") != NEVER, F.timestamp_micros("recency")).alias("last_engaged"))


def _entries(t: Tables) -> DataFrame:
    """When each person in the CRM was added to it (null if that is unreadable)."""
    return crm_ops.resolve(eng.person_names(t.engagements), t.crm_leads).select(
        KEY, inbox_timestamp(F.concat("add_time", F.lit(" UTC"))).alias("added"))


def post_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per post: the people it first drew, how many of them later entered the CRM, and its share in that."""
    t = Tables(spark, base_dir)
    urls = F.concat(split_items("postsUrl"), split_items("commentUrl"))
    posts = F.array_distinct(F.filter(F.transform(urls, post_urn), lambda u: u.isNotNull()))
    first = eng.with_identifier(t.engagements).select(KEY, iso_utc_timestamp("timestamp").alias("at"), "seq", posts.alias("posts")).where(
        F.col("at").isNotNull() & (F.size("posts") > 0)).groupBy(KEY).agg(F.min(F.struct("at", "seq", "posts")).alias("f"))
    entered = F.coalesce(F.col("added") > F.col("f.at"), F.lit(False))
    drawn = first.join(_entries(t), KEY, "left").select(
        F.explode("f.posts").alias("post_urn"), entered.alias("entered"), (1 / F.size("f.posts")).alias("share"))
    return drawn.groupBy("post_urn").agg(
        F.count(F.lit(1)).alias("people"), F.count_if("entered").alias("entered"),
        F.sum(F.when(F.col("entered"), F.col("share")).otherwise(0.0)).alias("credit"))


def crm_conversion_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed of first engagement and day after it: who may still enter the CRM, who does, and the share still waiting.

    People who have not entered yet count for as long as they have been watched (Kaplan and
    Meier's estimate).
    """
    t = Tables(spark, base_dir)
    e = eng.with_identifier(t.engagements).withColumn("at", iso_utc_timestamp("timestamp")).where(F.col("at").isNotNull())
    end = t.engagements.select(F.max(iso_utc_timestamp("timestamp"))).scalar()
    people = e.groupBy(KEY).agg(F.min(F.struct("at", "seq", "source")).alias("f")).join(_entries(t), KEY, "left").withColumn("end", end)
    waited = F.unix_micros(F.least("added", "end")) - F.unix_micros("f.at")
    days = people.where(F.col("added").isNull() | (F.col("added") > F.col("f.at"))).groupBy(
        F.col("f.source").alias("source"), F.floor(waited / F.lit(86_400_000_000)).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("added") <= F.col("end")).alias("entered"))
    order = Window.partitionBy("source").orderBy("day")  # one row for each day of the calendar at most
    at_risk = F.sum("n").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    curve = days.withColumn("at_risk", at_risk).where(F.col("entered") > 0)
    return curve.select("source", "day", "at_risk", "entered", F.product(1 - F.col("entered") / F.col("at_risk")).over(order).alias("waiting"))


def _clean_name(name: str) -> F.Column:
    return F.btrim(F.regexp_replace(F.lower(name), f"[{WHITESPACE}]+", " "))


def names_to_compare(a: DataFrame, b: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (``a``, ``b``) of names that may be at most ``max_distance`` edits apart; a pair may come more than once.

    Of a name cut into ``SAME_PARTS`` parts more than there may be edits, at least so many are touched by no
    edit (after Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).  They stand in the other name too, moved by
    what the edits before them add or take away, so only names that share that many parts are paired.  One
    part alone would pair all names with the same particle.  Names of ``a`` are tried with every
    such move and those of ``b`` are cut once, so ``a`` should be the smaller side.
    """
    spark, parts = a.sparkSession, max_distance + SAME_PARTS
    kept = list(combinations(range(parts), SAME_PARTS))
    moves = [(m, more) for *m, more in product(range(-max_distance, max_distance + 1), repeat=SAME_PARTS + 1)
             if sum(abs(y - x) for x, y in pairwise((0, *m, more))) <= max_distance]
    places = spark.createDataFrame([(k, m, more) for k in kept for m, more in moves], "kept array<int>, moved array<int>, more int")
    cuts = spark.createDataFrame([(k, [0] * SAME_PARTS, 0) for k in kept], places.schema)

    def pieces(names: DataFrame, name: str, where: DataFrame) -> DataFrame:
        def piece(part: F.Column, i: F.Column) -> F.Column:
            begin, end = (F.floor(F.col("length") * p / F.lit(parts)).cast("int") for p in (part, part + 1))
            return F.substring(F.col(name), begin + F.get("moved", i) + 1, end - begin)

        # Few names give many pieces, so they are spread over all tasks first.
        spread = names.select(name).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        each = spread.crossJoin(F.broadcast(where)).withColumn("length", F.length(name) - F.col("more")).where("length >= 0")
        return each.select(name, F.xxhash64("length", "kept", F.array_join(F.transform("kept", piece), "")).alias("pieces"))

    return pieces(a, "a", places).join(pieces(b, "b", cuts), "pieces").select("a", "b")


def similar_names(a: DataFrame, b: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (``a``, ``b``, ``distance``) of distinct names at most ``max_distance`` edits apart."""
    pairs = names_to_compare(a, b, max_distance).withColumn("distance", F.levenshtein("a", "b", max_distance))
    return pairs.where(F.col("distance") >= 0).distinct()


def crm_typo_matches(spark: SparkSession, base_dir: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """CRM leads that match no engaged person, with the people whose name differs from theirs by typing only."""
    t = Tables(spark, base_dir)
    ensure_checkpoint_dir(spark)
    leads = crm_leads_without_engagement(spark, base_dir).select(F.col("id").alias("crm_id"), "name", _clean_name("name").alias("a")).where(
        "a != ''").checkpoint()
    people = eng.person_names(t.engagements).select(KEY, "fullName", _clean_name("fullName").alias("b")).where("b != ''").checkpoint()
    pairs = similar_names(leads.select("a").distinct(), people.select("b").distinct(), max_distance).checkpoint()
    return leads.join(pairs, "a").join(people, "b").select("crm_id", KEY, "name", "fullName", "distance")
