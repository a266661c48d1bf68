"""Pipe-delimited lists, like counts, post URNs and text trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadpulse.functions.columns import as_col

# White space removed from the edges of list items: the characters for which
# Python's str.isspace() is true, so trimming matches str.strip().
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A post URN inside a feed, comment or share URL.
POST_URN_PATTERN = r"urn:li:(?:ugcPost|activity):\d+"


def strip_ws(text) -> Column:
    """Trim the white space of :data:`WHITESPACE` from both ends."""
    return F.btrim(as_col(text), F.lit(WHITESPACE))


def split_items(text, sep: str = r"\|") -> Column:
    """Split on ``|``, trim each item and drop blank ones; null gives ``[]``."""
    parts = F.split(F.coalesce(as_col(text), F.lit("")), sep, -1)
    return F.filter(F.transform(parts, strip_ws), lambda p: p != "")


def raw_items(text, sep: str = r"\|") -> Column:
    """Split on ``|`` keeping blanks and edges; null stays null."""
    return F.split(as_col(text), sep, -1)


def pipe_like_count(posts_url) -> Column:
    """Likes of one scraped row: pipes in the raw text plus one; null gives 0.

    Blank items count, so ``""`` is one like and ``a||b|`` four.
    """
    c = as_col(posts_url)
    pipes = F.length(c) - F.length(F.replace(c, F.lit("|"), F.lit("")))
    return F.coalesce(pipes + 1, F.lit(0)).cast("long")


def post_urn(url) -> Column:
    """First post URN in a URL, or null."""
    return F.nullif(F.regexp_extract(as_col(url), POST_URN_PATTERN, 0), F.lit(""))


def text_after_colon(text) -> Column:
    """Text after the first ``:``, trimmed; null when there is no ``:`` or nothing after it."""
    c = as_col(text)
    pos = F.instr(c, ":")
    tail = F.when(pos > 0, strip_ws(F.substr(c, pos + 1)))
    return F.nullif(tail, F.lit(""))
