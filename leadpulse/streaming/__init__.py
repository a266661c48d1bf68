"""Structured Streaming versions of the incremental jobs (``jobs``) and the
versioned Parquet outputs they publish to (``store``)."""
