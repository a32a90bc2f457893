"""States in force at a time, retries, redeliveries, tag sets and other reports, on made-up rows with ties and NULLs."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from helpers import bag, write_tables

from channelscope.operators.asof import with_latest_state
from channelscope.plans import monitoring, trends

NOON = datetime(2026, 9, 1, 12)


def page(handle: str, minutes: int, items: list | None = None, kind: str = "video_page_1", landed: datetime = NOON, folder: str = "RawData") -> dict:
    """A made-up page file of a run so many minutes after noon."""
    return {"path": f"{folder}/{handle}_{kind}_{NOON + timedelta(minutes=minutes):%Y%m%d%H%M%S}.json", "landed_at": landed, "items": items}


def video(name: str, views: str | None = None, channel: str | None = "c", tags: list | None = None) -> dict:
    return {"id": name, "snippet": {"channelId": channel, "tags": tags}, "statistics": {"viewCount": views}}


def channel(name: str, title: str | None, subscribers: str | None = None) -> dict:
    return {"id": name, "statistics": {"subscriberCount": subscribers}, "brandingSettings": {"channel": {"title": title}}}


def test_the_latest_state_counts_even_if_its_value_is_null(spark, scratch):
    at = lambda h: NOON + timedelta(hours=h)
    states = spark.createDataFrame(
        [("c", at(0), 5), ("c", at(2), None), ("c", at(4), 9), ("c", at(4), 8), ("c", None, 1), (None, at(0), 2)], "k STRING, since TIMESTAMP_NTZ, n INT"
    )
    rows = [("c", at(-1)), ("c", at(0)), ("c", at(1)), ("c", at(3)), ("c", at(4)), ("c", at(9)), ("c", at(9)), ("d", at(9)), (None, at(9)), ("c", None)]
    got = with_latest_state(spark.createDataFrame(rows, "k STRING, t TIMESTAMP_NTZ"), states, "k", "t", "since", ["n"]).collect()
    none = (None, None)
    expected = [none, (at(0), 5), (at(0), 5), (at(2), None), (at(4), 9), (at(4), 9), (at(4), 9), none, none, none]
    assert Counter(map(tuple, got)) == Counter((*r, *e) for r, e in zip(rows, expected))


def test_a_gap_of_one_hour_starts_a_new_fetch(spark, small_tables, scratch):
    chain = [page("h", m) for m in (0, 59, 118, 178)] + [page("h", 118, kind="video_page_2"), page("H", 59)]
    bad = [dict(page("h", 1), path="RawData/h_video_page_1_20261301000000.json"), dict(page("h", 1), path="notes.txt")]
    folder = write_tables(
        spark, small_tables, scratch, video_pages=[*chain, chain[0], *bad], channel_pages=[page("h", 59, kind="channel"), page("x_video", 0, kind="channel")]
    )
    at = lambda m: NOON + timedelta(minutes=m)
    assert bag(monitoring.fetch_sessions(spark, folder).collect()) == bag(
        [("h", at(0), at(118), 3, 4, 1), ("h", at(178), at(178), 1, 1, 0), ("H", at(59), at(59), 1, 1, 0), ("x_video", at(0), at(0), 1, 0, 1)]
    )


def test_redelivered_rows_are_compared_as_bags(spark, small_tables, scratch):
    later = NOON + timedelta(days=1)
    first, last = [video("a", "1"), video("a", "1"), video("b", "2"), video("n")], [video("a", "1"), video("b", "3"), video("b", "3"), video("n")]
    archived = [
        page("h", 0, first), page("h", 0, first), page("h", 0, last, landed=later),  # the first delivery was archived twice
        page("same", 0, [video("a")]), page("same", 0, [video("a")], landed=later), page("once", 0, first), page("once", 0, first),
        page("empty", 0, None), page("empty", 0, [video("a")], landed=later), page("new", 0, [video("a", "1")]),
    ]
    body = json.dumps({"items": [{"id": "a", "statistics": {"viewCount": "1"}}, {"id": "z"}]})
    landed = [dict(page("new", 0, landed=later, folder="backfill_20260901000000"), body=body), dict(page("once", 0, landed=later), body="cut {")]
    for r in landed:
        del r["items"]
    folder = write_tables(spark, small_tables, scratch, video_pages=archived, landing_files=landed)
    rows = {r["file_name"].split("_")[0]: tuple(r)[1:] for r in monitoring.redelivery_difference(spark, folder).collect()}
    assert rows == {"h": (2, 4, 4, 2, 2, 2), "same": (2, 1, 1, 1, 0, 0), "empty": (2, 0, 1, 0, 1, 0), "new": (2, 1, 2, 1, 1, 0)}


@pytest.mark.parametrize("least", [2, 3])
def test_tag_sets_equal_brute_force(spark, small_tables, scratch, least):
    words = ["red", "Blue ", "green", "tea", "zoo"]
    tags = [[w for k, w in enumerate(words) if i * 7 % (k + 2) == 0] * 2 + ["RED", "", None] * (i % 2) for i in range(20)]
    pages = [page("h", 0, [video(f"v{i}", tags=t) for i, t in enumerate(tags)] + [video("none"), video("old", tags=["x", "y"])]), page("h", 9, [video("old")])]
    folder = write_tables(spark, small_tables, scratch, video_pages=pages)
    sets = [{t.strip(" ").lower() for t in ts if t and t.strip(" ")} for ts in tags]
    count = Counter(c for s in sets for n in range(2, len(s) + 1) for c in combinations(sorted(s), n))
    found = trends.frequent_tag_sets(spark, folder, least, 0.1).collect()
    assert Counter((tuple(r["tags"]), r["n_tags"], r["n_videos"]) for r in found) == Counter((c, len(c), n) for c, n in count.items() if n >= least)
    assert found and trends.frequent_tag_sets(spark, folder, 1000).count() == 0


#: Made up: fields outside the fixed schemas at several depths and of all types.
RESPONSES = {
    "h_video_page_1": {"kind": "k", "pageInfo": {"totalResults": 5}, "next": None, "items": [
        {"id": "é \"", "kind": "x", "snippet": {"z": [1, {"q": 1.5}], "title": "t", "a": {"B": True, "a": None}}, "topicDetails": {"t": ["u", "v"]}},
        {"id": "2", "snippet": None, "contentDetails": {"contentRating": {"any": "thing"}}, "statistics": {"viewCount": 7}}, "no object",
    ]},
    "h_channel": {"items": [{"id": "c", "topicDetails": {"x": 1}, "brandingSettings": {"image": {"w": "1"}}}], "next": [[{"deep": "1"}]]},
}


def response_files() -> list[dict]:
    texts = {n: json.dumps(r, indent=2 if "video" in n else None, ensure_ascii="video" in n) for n, r in RESPONSES.items()}
    rows = [{"path": f"{n}_20260901120000.json", "landed_at": NOON, "body": t} for n, t in texts.items()]
    return [*rows, dict(rows[0], path="again/" + rows[0]["path"]), {"path": "h_channel_20260901120000.json.part", "landed_at": NOON, "body": "{"}]
