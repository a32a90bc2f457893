"""As-of joins: each row with the state that was in force at its time.

A plain join on ``state time <= row time`` would pair every row with all earlier
states of its key. A channel's state depends on the channel and the time only, so the
distinct times that rows ask for are merged with the states instead, one row per key
and time. The last state seen so far is carried forward over them and joined back to the
rows on key and time. No step grows with the number of rows per key, only with its
number of distinct times, however large a channel is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.session import stage


def with_latest_state(rows: DataFrame, states: DataFrame, key: str, time: str, state_time: str, fields: Sequence[str]) -> DataFrame:
    """``rows`` with ``state_time`` and ``fields`` of their key's latest state at or before ``time``.

    A field that is NULL in that state stays NULL; it is not taken from an older one. All are NULL
    if there is no such state, or if the row's key or time is NULL. States without key or time are
    ignored. If several states share key and time, the greatest one counts. The rows are written
    to the shared folder, since they are read twice.
    """
    rows = stage(rows, "asof_rows")
    state = F.struct(state_time, *fields).alias("_state")
    known = states.where(F.col(key).isNotNull() & F.col(state_time).isNotNull())
    known = known.select(key, F.col(state_time).alias(time), state)
    asked = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, time).distinct()
    times = known.unionByName(asked, allowMissingColumns=True).groupBy(key, time).agg(F.max("_state").alias("_state"))
    so_far = F.last("_state", ignorenulls=True).over(Window.partitionBy(key).orderBy(time))
    found = times.select(key, time, so_far.alias("_state"))
    return rows.join(found, [key, time], "left").select(
        *[rows[c] for c in rows.columns], *[F.col(f"_state.{c}").alias(c) for c in (state_time, *fields)]
    )
