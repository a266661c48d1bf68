"""Approximate dashboard statistics: distinct likers, like quantiles, heavy commenters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.functions import profile_identifier, split_items
from leadpulse.operators import engagement as eng
from leadpulse.plans.feeds import post_items
from leadpulse.session import ensure_checkpoint_dir
from leadpulse.sources import Tables

KEY = eng.KEY

# Exact heavy commenters: what the approximate job returns when it counts exactly.
APPROX_TOP_COMMENTERS_SQL = r"""
WITH c AS (
  SELECT url_decode(regexp_extract(rtrim(profileUrl, '/'), '[^/]*$')) AS linkedin_identifier,
    sum(len(list_filter(list_transform(string_split(coalesce(comments, ''), '|'),
      lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')),
      lambda p: p <> ''))) AS c
  FROM engagements GROUP BY 1),
k AS (SELECT * FROM c WHERE linkedin_identifier IS NOT NULL),
t AS (SELECT sum(c) AS n FROM k)
SELECT linkedin_identifier, CAST(c AS DOUBLE) AS comments_approx FROM k, t WHERE c > 0 AND c >= n * 0.01
"""


def approx_distinct_engagers(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Per liked post, the estimated number of distinct people who liked it.

    One DataSketches HLL sketch per post (``2^lg_k`` buckets, about 0.8%
    standard error at ``lg_k=14``), merged map-side, so the cost does not grow
    with the likes of a viral post.  Small posts stay in the sketch's exact
    list mode, so their counts are exact.  The sketches themselves are
    mergeable, e.g. to roll days up into weeks without rescanning rows.
    """
    items = post_items(Tables(spark, base_dir).engagements)
    likers = F.when(F.col("kind") == "like", F.concat(F.lit("="), F.col(KEY)))  # sketches skip empty strings
    # Every post of the engagement report gets a row; a post nobody liked estimates 0.
    sketches = items.groupBy("post_urn").agg(F.hll_sketch_agg(likers, lg_k).alias("sketch"))
    return sketches.select("post_urn", F.hll_sketch_estimate("sketch").cast("double").alias("likers_approx"))


def approx_engagement_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000,
                                sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Per feed, approximate median, 90th and 99th percentile of likes per engaged person.

    ``percentile_approx`` keeps a bounded quantile summary per feed (rank error
    at most 1/``accuracy`` of the count) and merges summaries across tasks.
    """
    t = Tables(spark, base_dir)
    summary = eng.engagement_summary(t.engagements, t.leads, sources)
    values = summary.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("source"), F.col(eng.likes_column(s)).alias("v")) for s in sources
    ])).alias("x")).select("x.source", "x.v").where(F.col("v") > 0)
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("source").agg(q.alias("q")).select(
        "source", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_commenters(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """People writing at least ``share`` of all comments, with their comment counts.

    Counts per person come from one partially aggregated group-by (exact, so
    well inside any heavy-hitter error bound), and the total is a scalar
    subquery over those counts, so no row ever passes through the driver.
    """
    ensure_checkpoint_dir(spark)
    e = Tables(spark, base_dir).engagements
    per_row = e.select(profile_identifier("profileUrl").alias(KEY), F.size(split_items("comments")).alias("n"))
    # One row per person, materialised once so the total and the filter do not
    # each scan the feed.
    counts = per_row.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.sum("n").alias("c")).checkpoint(eager=True)
    total = counts.select(F.sum("c")).scalar()
    return counts.where((F.col("c") > 0) & (F.col("c") >= total * F.lit(share))).select(
        KEY, F.col("c").cast("double").alias("comments_approx"))
