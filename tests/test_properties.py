"""Generated inputs checked against plain-Python statements of the rules."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelscope.functions import run_stamp, stamp_time, to_count

COUNTER_TEXT = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{1,12}(\.[0-9]{1,2})?[ ]{0,2}\Z"),
    st.text(alphabet="0123456789 .,+-eE", max_size=8),
    st.none(),
)


def expected_count(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def expected_time(stamp):
    try:
        return datetime.datetime.strptime(stamp, "%Y%m%d%H%M%S")
    except ValueError:
        return None


SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(COUNTER_TEXT, min_size=1, max_size=40))
def test_counters_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(to_count(F.col("v"))).collect()]
    assert got == [expected_count(v) for v in values]


@SETTINGS
@given(st.lists(st.from_regex(r"\A[0-9]{14}\Z"), min_size=1, max_size=40))
def test_stamps_follow_the_calendar(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "s STRING")
    got = [r[0] for r in df.select(stamp_time(F.col("s"))).collect()]
    assert got == [expected_time(s) for s in stamps]


@SETTINGS
@given(st.lists(st.tuples(st.text(alphabet="ab_/0123456789", max_size=12), st.from_regex(r"\A[0-9]{14}\Z"),
                          st.sampled_from([".json", ".json.tmp", "", ".JSON"])), min_size=1, max_size=20))
def test_stamp_is_taken_from_the_end_of_the_base_name(spark, parts):
    paths = [f"{prefix}{stamp}{suffix}" for prefix, stamp, suffix in parts]
    df = spark.createDataFrame([(p,) for p in paths], "p STRING")
    got = [r[0] for r in df.select(run_stamp(F.col("p"))).collect()]
    expected = []
    for p in paths:
        m = re.search(r"([0-9]{14})\.json$", p.rsplit("/", 1)[-1])
        expected.append(m.group(1) if m else None)
    assert got == expected
