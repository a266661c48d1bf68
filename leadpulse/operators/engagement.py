"""Per-person engagement rollup: likes, comments and profile data per identifier.

The rollup is defined over the rows of ``engagements LEFT JOIN leads`` on the
identifier, in the order (source rank, seq, lead seq), so a slug listed twice
in the lead list doubles that person's counts and repeats each row's list
items.  Joining first would push every row of a hot person through one join
task, so the job is planned the other way round:

1. aggregate the engagement rows per identifier into mergeable partial state
   (partial aggregation runs map-side, so a person holding a tenth of all rows
   costs one small row per map task in the shuffle);
2. aggregate the lead list per decoded slug (match count ``k`` and the first
   non-null lead fields by lead seq);
3. join one row per person to one row per slug and apply ``k``: counters are
   multiplied and each engagement row's items are repeated ``k`` times in
   place, which is exactly what the row-level join would have produced.

Both aggregates are hash-partitioned on the key, so the join adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadpulse.functions import (
    epoch_ms_utc_date,
    first_non_null,
    first_non_null_state,
    percent_decode,
    pipe_like_count,
    profile_identifier,
    source_rank,
    split_items,
)
from leadpulse.functions.times import DAY_T_PREFIX_PATTERN
from leadpulse.sources import schemas

KEY = "linkedin_identifier"
DEFAULT_SOURCES = ("company", "personal")
PERSON_FIELDS = ("profileUrl", "firstName", "lastName", "fullName", "degree")
# Output name -> lead-list column.
LEAD_FIELDS = (
    ("linkedinJobTitle", "linkedinJobTitle"),
    ("companyName", "companyName"),
    ("companyID", "linkedinCompanyId"),
)
LEAD_DATE_FIELDS = ("first_engagement", "last_engagement")


def likes_column(source: str) -> str:
    return f"likescount_{source}"


def comments_column(source: str) -> str:
    return f"commentcount_{source}"


def summary_columns(sources: Sequence[str] = DEFAULT_SOURCES, key: str = KEY) -> list[str]:
    """Output columns of :func:`engagement_summary`, in order."""
    return [
        key, *PERSON_FIELDS, *[o for o, _ in LEAD_FIELDS], "timestamp", "lastCommentedAt",
        "commentUrl_list", "comments_list",
        *[likes_column(s) for s in sources], *[comments_column(s) for s in sources],
    ]


def union_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Feeds landed separately, tagged with their source name and unioned by column name.

    Columns missing from a feed, or from every feed, read as null; the dict order is
    the source order used for first-non-null values and list order.
    """
    tagged = [df.withColumn("source", F.lit(name)) for name, df in feeds.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schemas.ENGAGEMENTS if f.name not in out.columns})


def with_identifier(engagements: DataFrame, key: str = KEY) -> DataFrame:
    """Engagement rows keyed by identifier; rows without one are dropped."""
    return engagements.withColumn(key, profile_identifier("profileUrl")).where(F.col(key).isNotNull())


def engaged_identifiers(engagements: DataFrame, key: str = KEY) -> DataFrame:
    """The distinct identifiers of the summary, without building the summary."""
    return with_identifier(engagements, key).select(key).distinct()


def person_names(engagements: DataFrame, sources: Sequence[str] = DEFAULT_SOURCES, key: str = KEY) -> DataFrame:
    """Each identifier with the summary's ``fullName``, without the lists or the lead join.

    The summary's full name is the first non-null one in (source rank, seq)
    order; the lead join repeats rows but never reorders them, so it is not
    needed here.
    """
    order = F.struct(source_rank("source", sources).alias("r"), F.col("seq").alias("s"))
    return with_identifier(engagements, key).groupBy(key).agg(first_non_null("fullName", order).alias("fullName"))


def run_events(engagements: DataFrame, key: str = KEY) -> DataFrame:
    """One row per person and scraper run, with its time, whether it is their first and the one before it.

    A person has at most one event per run, so their events fit one window however many rows they have.
    """
    events = (
        with_identifier(engagements, key).where(F.col("timestamp").rlike(DAY_T_PREFIX_PATTERN))
        .groupBy(key, "run_id").agg(F.min("timestamp").alias("event_time"))
    )
    w = Window.partitionBy(key).orderBy("event_time", "run_id")
    return events.withColumns({
        "is_first": F.row_number().over(w) == 1,
        "previous_run_id": F.lag("run_id").over(w),
        "previous_time": F.lag("event_time").over(w),
    })


def engagement_state(rows: DataFrame, sources: Sequence[str] = DEFAULT_SOURCES, key: str = KEY,
                     extra_fields: Sequence[str] = ()) -> DataFrame:
    """One row per identifier of partial aggregates that can be merged again.

    ``rows`` must carry ``key`` (see :func:`with_identifier`).  First-non-null
    fields are ``struct(o, v)`` minima, lists are chunks ``struct(o, v)`` of
    each row's non-empty items, counters are per-source sums.
    """
    # Per-row values are projected once, so the list splitting is not repeated
    # inside every aggregate expression that uses it.
    rows = rows.select(
        key, "source", *PERSON_FIELDS, *extra_fields, "timestamp", "lastCommentedAt",
        F.struct(source_rank("source", sources).alias("r"), F.col("seq").alias("s")).alias("__o"),
        split_items("commentUrl").alias("__urls"),
        split_items("comments").alias("__texts"),
        pipe_like_count("postsUrl").alias("__likes"),
    ).withColumn("__n", F.size("__texts").cast("long"))
    order = F.col("__o")

    aggs: list[Column] = [first_non_null_state(f, order).alias(f) for f in (*PERSON_FIELDS, *extra_fields)]
    aggs += [
        F.max("timestamp").alias("timestamp_max"),
        F.max("lastCommentedAt").alias("lastCommentedAt_max"),
        F.collect_list(F.when(F.size("__urls") > 0, F.struct(order.alias("o"), F.col("__urls").alias("v")))).alias("url_chunks"),
        F.collect_list(F.when(F.col("__n") > 0, F.struct(order.alias("o"), F.col("__texts").alias("v")))).alias("text_chunks"),
    ]
    for s in sources:
        is_s = F.col("source") == F.lit(s)
        aggs.append(F.sum(F.when(is_s, F.col("__likes")).otherwise(F.lit(0))).cast("long").alias(f"likes__{s}"))
        aggs.append(F.sum(F.when(is_s, F.col("__n")).otherwise(F.lit(0))).cast("long").alias(f"comments__{s}"))
    return rows.groupBy(key).agg(*aggs)


def lead_state(leads: DataFrame, with_dates: bool = False) -> DataFrame:
    """One row per decoded slug: match count and first non-null lead fields by seq."""
    keyed = leads.withColumn("slug", percent_decode("linkedinProfileSlug")).where(F.col("slug").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_leads")]
    aggs += [first_non_null(src, "seq").alias(out) for out, src in LEAD_FIELDS]
    if with_dates:
        hist = F.col("editionsHistory")
        keyed = keyed.withColumns({
            "first_engagement": epoch_ms_utc_date(F.try_element_at(hist, F.lit(1))["timestamp"]),
            "last_engagement": epoch_ms_utc_date(F.try_element_at(hist, F.lit(-1))["timestamp"]),
        })
        aggs += [first_non_null(d, "seq").alias(d) for d in LEAD_DATE_FIELDS]
    return keyed.groupBy("slug").agg(*aggs)


def _repeat_chunks(chunks: Column, k: Column) -> Column:
    """Sort chunks by row order, repeat each row's items ``k`` times, flatten."""
    ordered = F.array_sort(chunks)
    return F.flatten(F.transform(ordered, lambda c: F.flatten(F.array_repeat(c["v"], k.cast("int")))))


def finalize_summary(state: DataFrame, leads_by_slug: DataFrame, sources: Sequence[str] = DEFAULT_SOURCES,
                     key: str = KEY, extra_fields: Sequence[str] = (), with_dates: bool = False) -> DataFrame:
    """Join the per-person state to the per-slug lead state and produce summary rows."""
    joined = state.join(leads_by_slug, state[key] == leads_by_slug["slug"], "left")
    k = F.coalesce(F.col("n_leads"), F.lit(1)).cast("long")
    cols: list[Column] = [F.col(key)]
    cols += [F.col(f)["v"].alias(f) for f in PERSON_FIELDS]
    cols += [F.col(f)["v"].alias(f) for f in extra_fields]
    cols += [F.col(o) for o, _ in LEAD_FIELDS]
    if with_dates:
        cols += [F.col(d) for d in LEAD_DATE_FIELDS]
    cols += [
        F.substring("timestamp_max", 1, 10).alias("timestamp"),
        F.col("lastCommentedAt_max").alias("lastCommentedAt"),
        _repeat_chunks(F.col("url_chunks"), k).alias("commentUrl_list"),
        _repeat_chunks(F.col("text_chunks"), k).alias("comments_list"),
    ]
    cols += [(F.col(f"likes__{s}") * k).alias(likes_column(s)) for s in sources]
    cols += [(F.col(f"comments__{s}") * k).alias(comments_column(s)) for s in sources]
    return joined.select(*cols)


def engagement_summary(engagements: DataFrame, leads: DataFrame, sources: Sequence[str] = DEFAULT_SOURCES,
                       key: str = KEY) -> DataFrame:
    """One row per identifier with first-non-null profile and lead fields, latest
    timestamps, ordered comment lists and per-source like/comment counters."""
    sources = tuple(sources)
    state = engagement_state(with_identifier(engagements, key), sources, key)
    return finalize_summary(state, lead_state(leads), sources, key).select(*summary_columns(sources, key))


def extended_summary(engagements: DataFrame, leads: DataFrame, sources: Sequence[str] = DEFAULT_SOURCES,
                     key: str = KEY) -> DataFrame:
    """The summary plus ``occupation`` and the lead's first and last engagement dates."""
    sources = tuple(sources)
    state = engagement_state(with_identifier(engagements, key), sources, key, extra_fields=("occupation",))
    return finalize_summary(state, lead_state(leads, with_dates=True), sources, key,
                            extra_fields=("occupation",), with_dates=True)


def total_engagement(sources: Sequence[str] = DEFAULT_SOURCES) -> Column:
    """Sum of every like and comment counter of a summary row."""
    total = F.lit(0).cast("long")
    for s in sources:
        total = total + F.col(likes_column(s)) + F.col(comments_column(s))
    return total
