"""Engagement jobs over the scraped feeds and the lead list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadpulse.operators import engagement as eng
from leadpulse.sources import Tables

_SUMMARY_TEMPLATE = r"""
WITH e AS (
  SELECT *,
    CASE source WHEN 'company' THEN 1 WHEN 'personal' THEN 2 ELSE 3 END AS src_rank,
    url_decode(regexp_extract(rtrim(profileUrl, '/'), '[^/]*$')) AS linkedin_identifier,
    list_filter(list_transform(string_split(coalesce(commentUrl, ''), '|'),
      lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')),
      lambda p: p <> '') AS url_items,
    list_filter(list_transform(string_split(coalesce(comments, ''), '|'),
      lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')),
      lambda p: p <> '') AS text_items,
    CASE WHEN postsUrl IS NULL THEN 0
         ELSE length(postsUrl) - length(replace(postsUrl, '|', '')) + 1 END AS likes
  FROM engagements
),
l AS (
  SELECT seq AS lseq, url_decode(linkedinProfileSlug) AS slug,
         linkedinJobTitle, companyName, linkedinCompanyId,
         CAST(epoch_ms(editionsHistory[1].timestamp) AS DATE) AS first_engagement,
         CAST(epoch_ms(editionsHistory[-1].timestamp) AS DATE) AS last_engagement
  FROM leads WHERE linkedinProfileSlug IS NOT NULL
),
j AS (
  SELECT e.*, l.lseq, l.linkedinJobTitle, l.companyName, l.linkedinCompanyId, l.first_engagement, l.last_engagement
  FROM e LEFT JOIN l ON e.linkedin_identifier = l.slug
  WHERE e.linkedin_identifier IS NOT NULL
)
SELECT linkedin_identifier,
  first(profileUrl ORDER BY src_rank, seq, lseq) FILTER (WHERE profileUrl IS NOT NULL) AS profileUrl,
  first(firstName ORDER BY src_rank, seq, lseq) FILTER (WHERE firstName IS NOT NULL) AS firstName,
  first(lastName ORDER BY src_rank, seq, lseq) FILTER (WHERE lastName IS NOT NULL) AS lastName,
  first(fullName ORDER BY src_rank, seq, lseq) FILTER (WHERE fullName IS NOT NULL) AS fullName,
  first(degree ORDER BY src_rank, seq, lseq) FILTER (WHERE degree IS NOT NULL) AS degree,
{report_fields}  first(linkedinJobTitle ORDER BY src_rank, seq, lseq) FILTER (WHERE linkedinJobTitle IS NOT NULL) AS linkedinJobTitle,
  first(companyName ORDER BY src_rank, seq, lseq) FILTER (WHERE companyName IS NOT NULL) AS companyName,
  first(linkedinCompanyId ORDER BY src_rank, seq, lseq) FILTER (WHERE linkedinCompanyId IS NOT NULL) AS companyID,
  left(max(timestamp), 10) AS timestamp,
  max(lastCommentedAt) AS lastCommentedAt,
  coalesce(flatten(list(url_items ORDER BY src_rank, seq, lseq)), []::VARCHAR[]) AS commentUrl_list,
  coalesce(flatten(list(text_items ORDER BY src_rank, seq, lseq)), []::VARCHAR[]) AS comments_list,
  CAST(sum(CASE WHEN source = 'company' THEN likes ELSE 0 END) AS BIGINT) AS likescount_company,
  CAST(sum(CASE WHEN source = 'personal' THEN likes ELSE 0 END) AS BIGINT) AS likescount_personal,
  CAST(sum(CASE WHEN source = 'company' THEN len(text_items) ELSE 0 END) AS BIGINT) AS commentcount_company,
  CAST(sum(CASE WHEN source = 'personal' THEN len(text_items) ELSE 0 END) AS BIGINT) AS commentcount_personal
FROM j
GROUP BY linkedin_identifier
"""

_REPORT_FIELDS = """  first(occupation ORDER BY src_rank, seq, lseq) FILTER (WHERE occupation IS NOT NULL) AS occupation,
  first(first_engagement ORDER BY src_rank, seq, lseq) FILTER (WHERE first_engagement IS NOT NULL) AS first_engagement,
  first(last_engagement ORDER BY src_rank, seq, lseq) FILTER (WHERE last_engagement IS NOT NULL) AS last_engagement,
"""

# The engagement summary stated for DuckDB, over views named
# after the tables.  It joins row by row and orders explicitly, the way the
# summary is defined, so it checks the two-phase Spark plan independently.
ENGAGEMENT_SUMMARY_SQL = _SUMMARY_TEMPLATE.replace("{report_fields}", "")

# The summary with the lead report's extra fields (occupation, lead dates).
EXTENDED_SUMMARY_SQL = _SUMMARY_TEMPLATE.replace("{report_fields}", _REPORT_FIELDS)


def engagement_summary(spark: SparkSession, base_dir: str,
                       sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """Per person: likes and comments per feed, enriched from the lead list.

    One row per identifier with the first non-null profile and lead fields,
    the latest scrape day and comment time, the ordered comment URLs and texts,
    and ``likescount_<source>`` / ``commentcount_<source>`` for every source.
    """
    t = Tables(spark, base_dir)
    return eng.engagement_summary(t.engagements, t.leads, sources)


def separate_feed_summary(spark: SparkSession, feeds: dict[str, str], leads: DataFrame,
                          sources: Sequence[str] = eng.DEFAULT_SOURCES) -> DataFrame:
    """The engagement summary over feeds landed as tables of their own.

    ``feeds`` maps each feed's name to its Parquet folder.  Feeds need not have the same
    columns; a column that a feed, or every feed, lacks reads as null.
    """
    tables = {name: spark.read.parquet(path) for name, path in feeds.items()}
    return eng.engagement_summary(eng.union_feeds(tables), leads, sources)
