"""Matching engaged people to CRM leads by profile identifier and by exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.functions import profile_identifier

KEY = "linkedin_identifier"


def salted_key(value, fallback) -> F.Column:
    """Join key that is ``value``, or a unique non-matching text built from ``fallback`` when null.

    Used with an extra ``value IS NOT NULL`` join condition, it spreads rows
    with a null key over all tasks of an outer join without changing results.
    """
    return F.coalesce(value, F.concat(F.lit("\u0000"), fallback.cast("string")))


def with_crm_identifier(crm: DataFrame) -> DataFrame:
    """CRM leads with the identifier of their profile URL (same rule as scraped URLs)."""
    return crm.withColumn("crm_identifier", profile_identifier("linkedin_url"))


def match_by_identifier(people: DataFrame, crm: DataFrame, key: str = KEY) -> DataFrame:
    """Every (person, CRM lead) pair whose URL identifiers agree; CRM name must be non-null."""
    c = with_crm_identifier(crm).where(F.col("name").isNotNull() & F.col("crm_identifier").isNotNull())
    return people.select(key).join(
        c.select(F.col("crm_identifier").alias(key), F.col("id").alias("crm_id"), "name"), key
    )


def match_by_name(people: DataFrame, crm: DataFrame, key: str = KEY) -> DataFrame:
    """Every (person, CRM lead) pair with ``name == fullName`` exactly; both non-null.

    Common names fan out to several leads by design of this report.
    """
    p = people.where(F.col("fullName").isNotNull()).select(key, F.col("fullName").alias("name"))
    c = crm.where(F.col("name").isNotNull()).select(F.col("id").alias("crm_id"), "name")
    return p.join(c, "name").select(key, "crm_id", "name")


def resolve_all(people: DataFrame, crm: DataFrame, key: str = KEY) -> DataFrame:
    """Every person row with its resolved CRM lead (``crm_id`` ... null when none).

    Only the lowest id per identifier and per name can ever win, so the CRM
    side is reduced to one row per identifier and one per name first; each
    person then meets at most one candidate of each kind through two left
    joins, and the smaller id wins (an id reached both ways counts as an
    identifier match).  ``people`` is read once, so its plan is not repeated,
    and a common name never multiplies rows.
    """
    lead = F.struct(F.col("id").alias("crm_id"), "name", "org_name", "add_time")
    named = crm.where(F.col("name").isNotNull())
    by_ident = (
        with_crm_identifier(named).where(F.col("crm_identifier").isNotNull())
        .groupBy(F.col("crm_identifier").alias("__ci")).agg(F.min(lead).alias("__by_ident"))
    )
    by_name = named.groupBy(F.col("name").alias("__cn")).agg(F.min(lead).alias("__by_name"))
    with_ident = people.join(by_ident, people[key] == by_ident["__ci"], "left")
    # A missing name is replaced in the join key by the person's own key, so
    # such rows spread over tasks instead of gathering under one null key;
    # the extra condition keeps them from ever matching.
    name_key = salted_key(F.col("fullName"), F.col(key))
    joined = with_ident.join(
        by_name, (name_key == by_name["__cn"]) & F.col("fullName").isNotNull(), "left")
    ident_c = F.when(F.col("__by_ident").isNotNull(),
                     F.struct(F.col("__by_ident.crm_id").alias("crm_id"), F.lit(0).alias("via"),
                              F.col("__by_ident").alias("lead")))
    name_c = F.when(F.col("__by_name").isNotNull(),
                    F.struct(F.col("__by_name.crm_id").alias("crm_id"), F.lit(1).alias("via"),
                             F.col("__by_name").alias("lead")))
    best = F.least(ident_c, name_c)
    return joined.withColumn("__best", best).select(
        *[F.col(f"`{c}`") for c in people.columns],
        F.col("__best.crm_id").alias("crm_id"),
        F.when(F.col("__best.via") == 0, F.lit("identifier"))
        .when(F.col("__best.via") == 1, F.lit("name")).alias("matched_by"),
        F.col("__best.lead.name").alias("name"),
        F.col("__best.lead.org_name").alias("org_name"),
        F.col("__best.lead.add_time").alias("add_time"),
    )


def with_crm_flags(people: DataFrame, crm: DataFrame, key: str = KEY) -> DataFrame:
    """``people`` with ``in_crm`` (they have a CRM lead) and ``account_in_crm`` (their company has one)."""
    flagged = resolve_all(people, crm, key).select(*people.columns, F.col("crm_id").isNotNull().alias("in_crm"))
    orgs = crm.where(F.col("org_name").isNotNull()).select(F.col("org_name").alias("__org")).distinct()
    # People without a company are salted by their key so they spread over
    # tasks; the extra condition keeps them from matching.
    company_key = salted_key(F.col("companyName"), F.col(key))
    joined = flagged.join(orgs, (company_key == orgs["__org"]) & F.col("companyName").isNotNull(), "left")
    return joined.withColumn("account_in_crm", F.col("__org").isNotNull()).drop("__org")


def resolve(people: DataFrame, crm: DataFrame, key: str = KEY) -> DataFrame:
    """At most one CRM lead per person: the lowest id among identifier and name matches.

    People without any candidate are absent.
    """
    return resolve_all(people.select(key, "fullName"), crm, key).where(F.col("crm_id").isNotNull()).select(
        key, "crm_id", "matched_by", "name", "org_name", "add_time")


def matched_crm_ids(people: DataFrame, crm: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct ids of CRM leads matched to any person by identifier or by name.

    People and CRM leads are both turned into (kind, value) rows, identifier
    and name, so a single semi-join finds every match and ``people`` is read
    once.
    """
    values = people.select(F.explode(F.array(
        F.struct(F.lit("identifier").alias("kind"), F.col(key).alias("value")),
        F.struct(F.lit("name").alias("kind"), F.col("fullName").alias("value")),
    )).alias("v")).select("v.*").where(F.col("value").isNotNull()).distinct()
    named = with_crm_identifier(crm).where(F.col("name").isNotNull())
    crm_values = named.select("id", F.explode(F.array(
        F.struct(F.lit("identifier").alias("kind"), F.col("crm_identifier").alias("value")),
        F.struct(F.lit("name").alias("kind"), F.col("name").alias("value")),
    )).alias("v")).select("id", "v.*").where(F.col("value").isNotNull())
    return crm_values.join(values, ["kind", "value"], "left_semi").select("id").distinct()
