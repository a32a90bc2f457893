"""Run stamps: the 14-digit ``yyyyMMddHHmmss`` time that ends every page file name.

A fetch run names each file ``<handle>_video_page_<n>_<stamp>.json`` or
``<handle>_channel_<stamp>.json``. The stamp is the only record of when the
snapshot was taken, so every fact row carries it as ``datetime``, a timestamp
without zone holding the UTC wall time of the run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The run stamp: the 14 digits that end a file's base name before ".json".
STAMP_PATTERN = r"([0-9]{14})\.json$"
STAMP_FORMAT = "yyyyMMddHHmmss"
RFC_3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
DATE_PREFIX_FORMAT = "yyyy/MM/dd/"


def _base(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def run_stamp(path: Column | str) -> Column:
    """The stamp text of a file path, or NULL when its base name has none.

    Only the 14 digits directly before a trailing ``.json`` of the base name
    count; digits in parent folders (``backfill_<digits>/``) are ignored.
    """
    name = _base(F.col(path) if isinstance(path, str) else path)
    return F.when(name.rlike(STAMP_PATTERN), F.regexp_extract(name, STAMP_PATTERN, 1))


def _part(stamp: Column, start: int, length: int) -> Column:
    return F.substring(stamp, start, length).cast("int")


def stamp_time(stamp: Column) -> Column:
    """Parse stamp text as a ``TIMESTAMP_NTZ``; NULL when it is not a real time.

    Built from its fields with ``try_make_timestamp_ntz`` so the result does not
    depend on the session time zone. A second value of 60, which that function
    would roll into the next minute, is rejected explicitly.
    """
    seconds = _part(stamp, 13, 2)
    made = F.try_make_timestamp_ntz(
        _part(stamp, 1, 4),
        _part(stamp, 5, 2),
        _part(stamp, 7, 2),
        _part(stamp, 9, 2),
        _part(stamp, 11, 2),
        seconds,
    )
    return F.when(stamp.rlike(r"^[0-9]{14}$") & (seconds < 60), made)


def stamp_time_strict(stamp: Column) -> Column:
    """Like :func:`stamp_time`, but an impossible stamp fails the job.

    A file without a stamp gives NULL; a file whose stamp names no real time
    (month 13, say) raises, because such a file cannot be placed in time.
    """
    parsed = stamp_time(stamp)
    return F.when(stamp.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit("invalid run stamp: "), stamp)).cast("timestamp_ntz"))


def stamp_instant(stamp: Column) -> Column:
    """Stamp text read as a UTC instant (``TIMESTAMP``); NULL when invalid."""
    return F.when(
        stamp_time(stamp).isNotNull(),
        F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit(STAMP_FORMAT + "X")),
    )


def utc_wall_time(ts: Column) -> Column:
    """An instant as its UTC wall time without zone, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def published_wall_time(text: Column) -> Column:
    """RFC 3339 text as UTC wall time without zone; NULL for anything else, bare dates and times included."""
    text = F.upper(text)
    return F.when(text.rlike(RFC_3339), utc_wall_time(text.try_cast("timestamp")))


def format_stamp(ts: Column) -> Column:
    """A run time written as file-name stamp text, ``yyyyMMddHHmmss``."""
    return F.date_format(ts, STAMP_FORMAT)


def date_prefix(ts: Column) -> Column:
    """A run time written as a dated folder prefix, ``yyyy/MM/dd/``."""
    return F.date_format(ts, DATE_PREFIX_FORMAT)


def lookback_cutoff(ts: Column, days: int) -> Column:
    """The RFC 3339 text of ``ts`` minus ``days`` days, as a fetch run sends it.

    Written ``yyyy-MM-ddTHH:mm:ss``, with ``.ffffff`` only when the microseconds
    are not zero, and a closing ``Z``.
    """
    cutoff = ts - F.make_dt_interval(F.lit(days))
    micros = F.date_format(cutoff, "SSSSSS")
    return F.concat(
        F.date_format(cutoff, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != F.lit("000000"), F.concat(F.lit("."), micros)).otherwise(F.lit("")),
        F.lit("Z"),
    )
