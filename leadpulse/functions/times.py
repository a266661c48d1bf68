"""Timestamps held as text and epoch milliseconds.

Scraped timestamps arrive as ISO-8601 text with ``Z`` but sometimes as
``DD/MM/YYYY HH:MM`` or null; inbox dates are ``YYYY-MM-DD HH:MM:SS UTC``.
Everything here is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadpulse.functions.columns import as_col

ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
DAY_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}"
DAY_T_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}T"
INBOX_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}) UTC$"


def is_iso_utc(text) -> Column:
    """True when the text is ``YYYY-MM-DDTHH:MM:SS[.fff]Z``."""
    return F.coalesce(as_col(text).rlike(ISO_UTC_PATTERN), F.lit(False))


def iso_utc_timestamp(text) -> Column:
    """The instant of a valid ISO UTC text, else null.

    The ``Z`` suffix carries the zone, so the session time zone does not
    matter.
    """
    c = as_col(text)
    return F.when(is_iso_utc(c), F.try_to_timestamp(c))


def inbox_timestamp(text) -> Column:
    """Instant of an inbox date ``YYYY-MM-DD HH:MM:SS UTC``; null if malformed.

    The text is rewritten to ISO form with a ``Z`` zone before parsing, so the
    session time zone plays no part.
    """
    c = as_col(text)
    iso = F.regexp_replace(c, INBOX_DATE_PATTERN, "$1T$2Z")
    return F.when(F.coalesce(c.rlike(INBOX_DATE_PATTERN), F.lit(False)), F.try_to_timestamp(iso))


def starts_with_day(text) -> Column:
    return F.coalesce(as_col(text).rlike(DAY_PREFIX_PATTERN), F.lit(False))


def epoch_ms_utc_date(ms) -> Column:
    """UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(as_col(ms) / F.lit(86_400_000)).cast("int"))



def utc_date(ts) -> Column:
    """UTC calendar day of an instant."""
    return epoch_ms_utc_date(F.unix_millis(as_col(ts)))


def utc_text(ts) -> Column:
    """An instant as UTC text ``YYYY-MM-DDTHH:MM:SS``."""
    clock = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(as_col(ts)))
    return F.replace(clock.cast("string"), F.lit(" "), F.lit("T"))
