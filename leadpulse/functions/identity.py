"""Person identifiers derived from profile URLs and slugs.

A person's identifier is the last path segment of their profile URL, after
all trailing slashes are removed, percent-decoded as UTF-8.  Case, query
strings, ``+`` and a ``%`` not followed by two hex digits are kept, and bytes
that are not valid UTF-8 decode to U+FFFD.  A null URL gives a null key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadpulse.functions.columns import as_col


def last_path_segment(url) -> Column:
    """Text after the last ``/`` once trailing slashes are gone (all of it if none)."""
    stripped = F.regexp_replace(as_col(url), r"/+\z", "")
    return F.substring_index(stripped, "/", -1)


def percent_decode(text) -> Column:
    """Percent-decode as UTF-8 while keeping ``+`` and stray ``%`` literally.

    ``url_decode`` treats ``+`` as a space and rejects a lone ``%``, so both are
    escaped first.  Text without ``%`` is returned untouched, which skips the
    decoder for the common case.
    """
    c = as_col(text)
    escaped = F.replace(
        F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B")
    )
    return F.when(F.instr(c, "%") > 0, F.url_decode(escaped)).otherwise(c)


def profile_identifier(url) -> Column:
    """Identifier of a profile URL: decoded last path segment."""
    return percent_decode(last_path_segment(url))


def split_urls(text, sep: str = ",") -> Column:
    """Split a comma-joined URL list into its items (null stays null)."""
    return F.split(as_col(text), sep, -1)
