"""Per-person maps from post URN to the comment written on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.functions import post_urn

KEY = "linkedin_identifier"


def comments_by_post(people: DataFrame, key: str = KEY, urls: str = "commentUrl_list",
                     texts: str = "comments_list") -> DataFrame:
    """(key, comments_by_post): each person's map from post URN to comment text.

    URL items without a URN are dropped before pairing by position, so later
    texts shift onto earlier posts, and both lists are cut to the shorter
    length; a URN paired twice keeps its last text.  Only the pairs are exploded,
    so the cost is linear in list length, and a group-by on (person, URN) spreads
    a heavy commenter's pairs over many tasks.  People with no pair get an empty
    map.  ``people`` is read once.
    """
    urns = F.filter(F.transform(urls, post_urn), lambda u: u.isNotNull())
    n = F.least(F.size(urns), F.size(texts))
    zipped = F.when(n > 0, F.slice(F.zip_with(
        urns, texts, lambda u, t: F.struct(u.alias("urn"), t.alias("text"))), 1, n))
    # posexplode_outer keeps people without a pair as one row of nulls.
    pairs = people.select(key, F.posexplode_outer(zipped).alias("i", "pair")).select(
        key, "pair.urn", "i", "pair.text")
    last = pairs.groupBy(key, "urn").agg(F.max_by("text", "i").alias("text"))
    entries = F.collect_list(F.when(F.col("urn").isNotNull(), F.struct("urn", "text")))
    return last.groupBy(key).agg(F.map_from_entries(entries).alias("comments_by_post"))
