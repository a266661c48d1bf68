"""Resolving profiles and CRM leads into persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.functions import percent_decode, profile_identifier, split_urls
from leadpulse.operators import engagement as eng
from leadpulse.operators.graph import connected_components
from leadpulse.plans.engagement import ENGAGEMENT_SUMMARY_SQL
from leadpulse.session import ensure_checkpoint_dir
from leadpulse.sources import Tables

KEY = eng.KEY
# Node kinds, in the order a component's label is chosen: a profile
# identifier if the component has one, else a CRM lead.  Name hubs only
# carry exact-name links and are never reported.
PROFILE, CRM, NAME = 0, 1, 2

_IDENT = "url_decode(regexp_extract(rtrim({0}, '/'), '[^/]*$'))"

# Persons as connected components, found by propagating node labels over the
# links until nothing changes, then keeping each node's least label.  Labels
# are (kind, text, number) so profiles sort before CRM leads.
IDENTITY_RESOLUTION_SQL = "WITH RECURSIVE people AS (" + ENGAGEMENT_SUMMARY_SQL + f"""),
profiles AS (
  SELECT DISTINCT i FROM (
    SELECT {_IDENT.format('profileUrl')} AS i FROM engagements
    UNION ALL SELECT url_decode(linkedinProfileSlug) FROM leads
    UNION ALL SELECT {_IDENT.format('linkedin_url')} FROM crm_leads
    UNION ALL SELECT {_IDENT.format('sender_profile_url')} FROM inbox_messages
    UNION ALL SELECT {_IDENT.format('u')} FROM (
      SELECT unnest(string_split(recipient_profile_urls, ',')) AS u FROM inbox_messages))
  WHERE i IS NOT NULL),
nodes AS (
  SELECT struct_pack(r := 0, k := i, n := CAST(0 AS BIGINT)) AS node FROM profiles
  UNION ALL SELECT struct_pack(r := 1, k := '', n := id) FROM crm_leads),
links AS (
  SELECT struct_pack(r := 1, k := '', n := id) AS a,
         struct_pack(r := 0, k := {_IDENT.format('linkedin_url')}, n := CAST(0 AS BIGINT)) AS b
  FROM crm_leads WHERE linkedin_url IS NOT NULL
  UNION ALL
  SELECT struct_pack(r := 1, k := '', n := c.id), struct_pack(r := 0, k := p.linkedin_identifier, n := CAST(0 AS BIGINT))
  FROM crm_leads c JOIN people p ON c.name = p.fullName),
edges AS (SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links),
reach(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node),
best AS (SELECT node, min(label) AS label FROM reach GROUP BY node)
SELECT CASE WHEN node.r = 0 THEN 'profile' ELSE 'crm' END AS node_kind,
  CASE WHEN node.r = 0 THEN node.k ELSE CAST(node.n AS VARCHAR) END AS node_key,
  CASE WHEN label.r = 0 THEN label.k ELSE 'crm:' || CAST(label.n AS VARCHAR) END AS person_key
FROM best
"""


def _node(kind: int, text: Column, number: Column) -> Column:
    return F.struct(F.lit(kind).alias("r"), text.cast("string").alias("k"), number.cast("long").alias("n"))


def _profile(ident: Column) -> Column:
    return _node(PROFILE, ident, F.lit(0))


def _crm(crm_id: Column) -> Column:
    return _node(CRM, F.lit(""), crm_id)


def identity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per profile identifier and per CRM lead with the person it belongs to.

    Profiles come from scraped URLs, lead-list slugs, CRM URLs and inbox
    senders and recipients.  A CRM lead links to its URL's identifier and to
    every engaged person whose full name equals its name exactly; persons are
    the connected components.  Name links go through one hub node per name
    present on both sides, which connects exactly the same nodes as linking
    every CRM lead to every namesake without emitting those pairs.
    """
    t = Tables(spark, base_dir)
    crm = t.crm_leads.select("id", "name", profile_identifier("linkedin_url").alias("ident"))
    inbox_urls = t.inbox_messages.select(F.explode(F.concat(
        F.array(F.col("sender_profile_url")),
        F.coalesce(split_urls("recipient_profile_urls"), F.array().cast("array<string>")),
    )).alias("u"))
    # Engaged people with their summary names, materialised once: their keys are
    # the engagement identifiers (nodes) and their names feed the name links,
    # so the feed is scanned a single time.
    ensure_checkpoint_dir(spark)
    people = eng.person_names(t.engagements).checkpoint(eager=True)
    idents = (
        people.select(F.col(KEY).alias("i"))
        .unionByName(t.leads.select(percent_decode("linkedinProfileSlug").alias("i")))
        .unionByName(crm.select(F.col("ident").alias("i")))
        .unionByName(inbox_urls.select(profile_identifier("u").alias("i")))
        .where(F.col("i").isNotNull())
        .distinct()
    )
    nodes = idents.select(_profile(F.col("i")).alias("node")).unionByName(
        t.crm_leads.select(_crm(F.col("id")).alias("node")))

    url_edges = crm.where(F.col("ident").isNotNull()).select(
        _crm(F.col("id")).alias("src"), _profile(F.col("ident")).alias("dst"))
    people = people.where(F.col("fullName").isNotNull())
    named_crm = crm.where(F.col("name").isNotNull())
    shared = named_crm.select("name").distinct().join(
        people.select(F.col("fullName").alias("name")).distinct(), "name")
    crm_to_hub = named_crm.join(shared, "name").select(
        _crm(F.col("id")).alias("src"), _node(NAME, F.col("name"), F.lit(0)).alias("dst"))
    person_to_hub = people.join(shared, people["fullName"] == shared["name"]).select(
        _profile(F.col(KEY)).alias("src"), _node(NAME, F.col("name"), F.lit(0)).alias("dst"))
    edges = url_edges.unionByName(crm_to_hub).unionByName(person_to_hub)

    comps = connected_components(nodes, edges)
    return comps.select(
        F.when(F.col("node.r") == PROFILE, F.lit("profile")).otherwise(F.lit("crm")).alias("node_kind"),
        F.when(F.col("node.r") == PROFILE, F.col("node.k")).otherwise(F.col("node.n").cast("string")).alias("node_key"),
        F.when(F.col("component.r") == PROFILE, F.col("component.k"))
        .otherwise(F.concat(F.lit("crm:"), F.col("component.n").cast("string"))).alias("person_key"),
    )
