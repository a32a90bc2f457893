"""Physical plans: no Python in the hot path, pruned scans, map-side top-k."""

from __future__ import annotations

from channelscope.operators import flatten
from channelscope.plans import metrics, reports, selection


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, small_tables):
    for job in (reports.top_viewed_videos, reports.rank_videos_by_views, reports.channel_video_trend,
                selection.lookup_video_details, metrics.extended_video_dim, metrics.approx_distinct_videos):
        text = plan_text(job(spark, small_tables))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_top_viewed_limits_before_the_shuffle(spark, small_tables):
    text = plan_text(reports.top_viewed_videos(spark, small_tables))
    assert text.count("WindowGroupLimit") >= 2


def test_trend_has_no_window(spark, small_tables):
    assert "Window" not in plan_text(reports.channel_video_trend(spark, small_tables)).replace("WindowGroupLimit", "")


def test_fact_build_reads_only_needed_fields(spark, small_tables):
    pages = spark.read.parquet(f"{small_tables}/video_pages.parquet")
    text = plan_text(flatten.build_video_fact(pages))
    schema = text[text.index("ReadSchema:"):].split("\n")[0]
    assert "statistics" in schema and "description" not in schema and "thumbnails" not in schema


def test_full_rank_orders_distinct_values_by_range(spark, small_tables):
    text = plan_text(reports.rank_videos_by_views(spark, small_tables))
    windows = [line for line in text.split("\n") if line.strip().lstrip("+- :").startswith("Window [")]
    assert windows and all("_value_range" in line or "sum(_size" in line for line in windows)
    assert "Window [rank(" not in text
