"""Column expressions built only from Spark built-ins (no Python UDFs)."""

from leadpulse.functions.columns import (
    first_non_null,
    first_non_null_state,
    last_non_null,
    source_rank,
)
from leadpulse.functions.identity import (
    last_path_segment,
    percent_decode,
    profile_identifier,
    split_urls,
)
from leadpulse.functions.jsonsafe import bad_path_column, finite_guard, json_safe, safe_value
from leadpulse.functions.text import (
    pipe_like_count,
    post_urn,
    raw_items,
    split_items,
    strip_ws,
    text_after_colon,
)
from leadpulse.functions.times import (
    epoch_ms_utc_date,
    inbox_timestamp,
    is_iso_utc,
    iso_utc_timestamp,
    starts_with_day,
    utc_date,
    utc_text,
)

__all__ = [
    "bad_path_column",
    "epoch_ms_utc_date",
    "finite_guard",
    "first_non_null",
    "first_non_null_state",
    "inbox_timestamp",
    "is_iso_utc",
    "iso_utc_timestamp",
    "json_safe",
    "last_non_null",
    "last_path_segment",
    "percent_decode",
    "pipe_like_count",
    "post_urn",
    "profile_identifier",
    "raw_items",
    "safe_value",
    "source_rank",
    "split_items",
    "split_urls",
    "starts_with_day",
    "strip_ws",
    "text_after_colon",
    "utc_date",
    "utc_text",
]
