"""Column expressions shared by the operators and jobs.

Each function takes and returns ``pyspark.sql.Column`` objects built from
built-in functions only, so they stay inside whole-stage code generation.
"""

from channelscope.functions.counters import cast_by_keyword, to_count
from channelscope.functions.durations import duration_seconds
from channelscope.functions.names import (
    base_name,
    channel_handle,
    page_entity,
    page_handle,
    page_number,
    page_number_text,
    processed_object_key,
    raw_object_name,
    route_stamp,
)
from channelscope.functions.stamps import (
    date_prefix,
    format_stamp,
    lookback_cutoff,
    run_stamp,
    stamp_instant,
    stamp_time,
    stamp_time_strict,
    utc_wall_time,
)

__all__ = [
    "base_name",
    "cast_by_keyword",
    "channel_handle",
    "date_prefix",
    "duration_seconds",
    "format_stamp",
    "lookback_cutoff",
    "page_entity",
    "page_handle",
    "page_number",
    "page_number_text",
    "raw_object_name",
    "route_stamp",
    "run_stamp",
    "stamp_instant",
    "stamp_time",
    "stamp_time_strict",
    "to_count",
    "utc_wall_time",
]
