"""Aggregates over flattened events, defined once to keep metrics consistent across jobs."""

from pyspark.sql import Column

from readtrail.functions.expressions import named_columns
from readtrail.vocabulary import (
    IS_COMPLETION,
    IS_DOWNLOAD,
    IS_MODULE_START,
    IS_PAGE_VIEW,
    IS_SESSION_START,
)

MEASURES = {
    "events": "count(*)",
    "users": "count(DISTINCT user_pseudo_id)",
    "sessions": "count(DISTINCT session_id)",
    "starts": f"count_if({IS_SESSION_START})",
    "page_views": f"count_if({IS_PAGE_VIEW})",
    "pdf_downloads": f"count_if({IS_DOWNLOAD})",
    "cme_starts": f"count_if({IS_MODULE_START})",
    "cme_completions": f"count_if({IS_COMPLETION})",
    # Null, not zero, when no time was recorded: such sessions must be excluded from averages.
    "engagement_ms": "sum(engagement_time_msec)",
    "first_us": "min(event_timestamp)",
    "last_us": "max(event_timestamp)",
    # Compare shards as integers, because min and max on strings force a sort-based aggregation.
    "first_shard": "lpad(min(int(shard_date)), 8, '0')",
    "last_shard": "lpad(max(int(shard_date)), 8, '0')",
}


def measure_columns(*names: str) -> list[Column]:
    """Return the named measures as aliased columns for ``agg``."""
    return named_columns(**{name: MEASURES[name] for name in names})
