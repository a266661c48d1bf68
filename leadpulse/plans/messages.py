"""Inbox jobs: message statistics per profile and per conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.operators import messages as msg
from leadpulse.sources import Tables

# Profile URL of the inbox owner of the export, compared exactly with senders.
INBOX_OWNER = "https://www.social.example/in/tesse-marolijn-91c0ae"

SIDES_SQL = """
s AS (
  SELECT sender_profile_url AS Profile,
    last(from_name ORDER BY seq) FILTER (WHERE from_name IS NOT NULL) AS Name,
    count(conversation_id) AS messages_sent, max(date) AS last_sent
  FROM inbox_messages WHERE sender_profile_url IS NOT NULL GROUP BY 1),
r AS (
  SELECT recipient_profile_urls AS Profile,
    last(to_names ORDER BY seq) FILTER (WHERE to_names IS NOT NULL) AS Name,
    count(conversation_id) AS messages_received, max(date) AS last_received
  FROM inbox_messages WHERE recipient_profile_urls IS NOT NULL GROUP BY 1)
"""

# Full outer join of the two sides on profile and null-safe name.
MESSAGE_SUMMARY_SQL = "WITH " + SIDES_SQL + """
SELECT coalesce(s.Profile, r.Profile) AS Profile, coalesce(s.Name, r.Name) AS Name,
  s.messages_sent, s.last_sent, r.messages_received, r.last_received
FROM s FULL OUTER JOIN r ON s.Profile = r.Profile AND s.Name IS NOT DISTINCT FROM r.Name
WHERE coalesce(s.Profile, r.Profile) NOT LIKE '%,%'
"""

MESSAGES_SENT_SQL = "WITH " + SIDES_SQL + """
SELECT Profile, Name, messages_sent, last_sent,
  CAST(row_number() OVER (ORDER BY messages_sent DESC, Profile) AS INTEGER) AS rank
FROM s
"""

MESSAGES_RECEIVED_SQL = "WITH " + SIDES_SQL + """
SELECT Profile, Name, messages_received, last_received,
  CAST(row_number() OVER (ORDER BY messages_received DESC, Profile) AS INTEGER) AS rank
FROM r
"""

MESSAGE_STATS_BY_IDENTIFIER_SQL = "WITH m AS (" + MESSAGE_SUMMARY_SQL + """)
SELECT url_decode(regexp_extract(rtrim(Profile, '/'), '[^/]*$')) AS linkedin_identifier,
  CAST(sum(messages_sent) AS BIGINT) AS messages_sent, max(last_sent) AS last_sent,
  CAST(sum(messages_received) AS BIGINT) AS messages_received, max(last_received) AS last_received
FROM m GROUP BY 1
"""

UNANSWERED_CONVERSATIONS_SQL = f"""
WITH c AS (
  SELECT conversation_id,
    arg_max(struct_pack(date := date, sender := sender_profile_url, name := from_name),
            struct_pack(d := date, s := seq)) AS m,
    count(*) AS n_messages
  FROM inbox_messages GROUP BY 1)
SELECT conversation_id, m.date AS last_date, m.sender AS last_sender_url, m.name AS last_from_name, n_messages
FROM c WHERE m.sender IS NOT NULL AND m.sender <> '{INBOX_OWNER}'
"""

CONVERSATION_STATS_SQL = f"""
WITH p AS (
  SELECT conversation_id, count(DISTINCT u) AS n_participants FROM (
    SELECT conversation_id, sender_profile_url AS u FROM inbox_messages
    UNION ALL
    SELECT conversation_id, unnest(string_split(recipient_profile_urls, ',')) AS u FROM inbox_messages
  ) WHERE u IS NOT NULL GROUP BY 1)
SELECT m.conversation_id, count(*) AS n_messages, coalesce(any_value(p.n_participants), 0) AS n_participants,
  min(date) AS first_date, max(date) AS last_date,
  coalesce(bool_or(recipient_profile_urls LIKE '%,%'), false) AS is_group,
  count(*) FILTER (WHERE sender_profile_url = '{INBOX_OWNER}') AS by_owner
FROM inbox_messages m LEFT JOIN p USING (conversation_id)
GROUP BY m.conversation_id
"""

REPLY_LATENCY_SQL = f"""
WITH o AS (
  SELECT conversation_id, seq, sender_profile_url,
    CAST(strptime(date, '%Y-%m-%d %H:%M:%S UTC') AS TIMESTAMP) AS sent_at
  FROM inbox_messages),
l AS (
  SELECT *, lag(sender_profile_url) OVER w AS prev_sender, lag(sent_at) OVER w AS prev_at
  FROM o WINDOW w AS (PARTITION BY conversation_id ORDER BY sent_at ASC NULLS FIRST, seq))
SELECT conversation_id, count(*) AS n_replies,
  avg(epoch(sent_at) - epoch(prev_at)) AS avg_seconds,
  CAST(max(epoch(sent_at) - epoch(prev_at)) AS BIGINT) AS max_seconds
FROM l
WHERE sender_profile_url = '{INBOX_OWNER}' AND prev_sender IS NOT NULL AND prev_sender <> '{INBOX_OWNER}'
GROUP BY 1
"""


def message_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profile and display name: messages sent and received and when last."""
    return msg.message_summary(Tables(spark, base_dir).inbox_messages)


def messages_sent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sender profile: message count and latest date, ranked by volume."""
    return msg.messages_sent(Tables(spark, base_dir).inbox_messages)


def messages_received(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recipient profile: message count and latest date, ranked by volume."""
    return msg.messages_received(Tables(spark, base_dir).inbox_messages)


def message_stats_by_identifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message summary reduced to one row per profile identifier, ready to join to people."""
    return msg.stats_by_identifier(message_summary(spark, base_dir))


def unanswered_conversations(spark: SparkSession, base_dir: str, owner: str = INBOX_OWNER) -> DataFrame:
    """Conversations whose latest message came from someone other than the inbox owner."""
    return msg.unanswered_conversations(Tables(spark, base_dir).inbox_messages, owner)


def conversation_stats(spark: SparkSession, base_dir: str, owner: str = INBOX_OWNER) -> DataFrame:
    """Per conversation: size, participants, span and how much the owner wrote."""
    return msg.conversation_stats(Tables(spark, base_dir).inbox_messages, owner)


def reply_latency(spark: SparkSession, base_dir: str, owner: str = INBOX_OWNER) -> DataFrame:
    """How fast the inbox owner answers, per conversation."""
    return msg.reply_latency(Tables(spark, base_dir).inbox_messages, owner).select(
        "conversation_id", "n_replies", "avg_seconds", F.col("max_seconds").cast("long"))
