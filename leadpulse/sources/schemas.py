"""Declared schemas of every input table and landed record.

Scans never infer schemas: a field missing from a file reads as null and a
changed type fails fast instead of silently shifting values.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ENGAGEMENT_FIELDS = (
    "profileUrl", "firstName", "lastName", "fullName", "degree", "occupation",
    "postsUrl", "commentUrl", "comments", "timestamp", "lastCommentedAt",
)

ENGAGEMENTS = _struct(
    ("seq", L), ("run_id", L), ("source", S),
    *[(f, S) for f in ENGAGEMENT_FIELDS],
    ("landed_at", TS),
)

HISTORY = T.ArrayType(_struct(("timestamp", L)))

LEADS = _struct(
    ("seq", L), ("linkedinProfileSlug", S), ("linkedinJobTitle", S), ("companyName", S),
    ("linkedinCompanyId", S), ("editionsHistory", HISTORY),
)

INBOX_MESSAGES = _struct(
    ("seq", L), ("conversation_id", S), ("from_name", S), ("sender_profile_url", S),
    ("to_names", S), ("recipient_profile_urls", S), ("date", S), ("content", S),
)

CRM_LEADS = _struct(
    ("id", L), ("name", S), ("linkedin_url", S), ("org_name", S), ("add_time", S), ("label", S),
)

SUMMARY_TEXT_FIELDS = (
    "profileUrl", "firstName", "lastName", "fullName", "degree", "linkedinJobTitle",
    "companyName", "companyID", "timestamp", "lastCommentedAt",
)

LEAD_ROWS = _struct(
    ("id", L), ("linkedin_identifier", S),
    *[(f, S) for f in SUMMARY_TEXT_FIELDS],
    ("commentUrl_list", T.ArrayType(S)), ("comments_list", T.ArrayType(S)),
    ("likescount_company", L), ("likescount_personal", L),
    ("commentcount_company", L), ("commentcount_personal", L),
    ("tags", S), ("engagement_rate", D), ("weekly_counts", T.ArrayType(D)), ("updated_on", TS),
)

RUN_LOGS = _struct(
    ("run_id", L), ("agent_id", S), ("source", S), ("status", S),
    ("started_at", TS), ("ended_at", TS), ("output", S),
)

LANDED_PAGES = _struct(
    ("page_id", L), ("kind", S), ("url", S), ("page_no", I), ("fetched_at", TS), ("body", S),
)

TAG_CHANGES = _struct(("change_id", L), ("row_id", L), ("changed_at", TS), ("old_tags", S), ("new_tags", S))

TABLES = {
    "engagements": ENGAGEMENTS,
    "leads": LEADS,
    "inbox_messages": INBOX_MESSAGES,
    "crm_leads": CRM_LEADS,
    "lead_rows": LEAD_ROWS,
    "run_logs": RUN_LOGS,
    "landed_pages": LANDED_PAGES,
    "tag_changes": TAG_CHANGES,
}

# Records inside landed JSON bodies.  Every field is read as text so that a
# number, string or JSON null all land in the same column.
SCRAPE_RECORD = _struct(*[(f, S) for f in ENGAGEMENT_FIELDS])

LEAD_RECORD = _struct(
    ("linkedinProfileSlug", S), ("linkedinJobTitle", S), ("companyName", S),
    ("linkedinCompanyId", S), ("editionsHistory", HISTORY), ("linkedinProfileUrl", S),
)

INBOX_RECORD_FIELDS = (
    ("CONVERSATION ID", "conversation_id"),
    ("FROM", "from_name"),
    ("SENDER PROFILE URL", "sender_profile_url"),
    ("TO", "to_names"),
    ("RECIPIENT PROFILE URLS", "recipient_profile_urls"),
    ("DATE", "date"),
    ("CONTENT", "content"),
)

INBOX_PAGE = _struct(
    ("paging", _struct(("start", L), ("count", L), ("total", L))),
    ("elements", T.ArrayType(_struct(
        ("snapshotDomain", S),
        ("snapshotData", T.ArrayType(_struct(*[(k, S) for k, _ in INBOX_RECORD_FIELDS]))),
    ))),
)

TARGET_RECORD = _struct(
    ("id", L), ("linkedin_identifier", S), ("fullName", S), ("tags", S),
    ("engagement_rate", D), ("likescount_company", L),
)

TARGET_PAGE = _struct(
    ("count", L), ("next", S), ("previous", S), ("results", T.ArrayType(TARGET_RECORD)),
)
