"""Timeline sequencing: hot-visit splitting is exact, and the worked example holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clicktrail.operators import timeline
from clicktrail.session import fresh_folder
from clicktrail.sources.logs import read_logs


def _collect(df, visit_col="visit_id"):
    return sorted(
        (tuple(r) for r in df.collect()), key=lambda r: (r[0] or "", r[1])
    )


def test_split_visits_match_single_window(spark, sf001):
    logs = read_logs(spark, sf001)
    plain = timeline.visit_timeline(logs.searches, logs.clicks, logs.custom_events)
    split = timeline.visit_timeline(logs.searches, logs.clicks, logs.custom_events, ranges=50)
    assert _collect(split) == _collect(plain)


def test_split_visits_match_on_odd_rows(spark, odd):
    logs = read_logs(spark, odd)
    plain = timeline.visit_timeline(logs.searches, logs.clicks, logs.custom_events)
    split = timeline.visit_timeline(logs.searches, logs.clicks, logs.custom_events, ranges=40)
    assert _collect(split) == _collect(plain)


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "visit string, datetime timestamp_ntz, event_type string, event_id string, event_details string"
    )


def test_gaps_and_order_with_untimed_rows(spark):
    t = dt.datetime(2019, 10, 1, 10, 0, 0)
    rows = [
        ("v1", t, "search", "s1", "q"),
        ("v1", t, "click", "c1", "Clicked: A"),
        ("v1", t + dt.timedelta(seconds=1), "custom_event", "x1", "pageview: "),
        ("v1", None, "search", "s5", "lost"),
        ("v1", None, "click", "c9", None),
        ("v2", None, "search", "s7", None),
    ]
    for ranges in (1, 20):
        out = timeline.sequence_events(_events(spark, rows), ranges=ranges)
        got = sorted((r.visit, r.sequence_number, r.event_id, r.time_diff_ms) for r in out.collect())
        assert got == [
            ("v1", 1, "c1", 0),
            ("v1", 2, "s1", 0),
            ("v1", 3, "x1", 1000),
            ("v1", 4, "c9", None),
            ("v1", 5, "s5", 0),
            ("v2", 1, "s7", 0),
        ]


def test_a_burst_within_one_visit_spreads_over_ranges(spark, monkeypatch):
    start = F.lit("2019-10-01 10:00:00").cast("timestamp_ntz")
    # One visit: 20,000 events, all but ten of them at one moment and half of them equal.
    events = spark.range(20_000, numPartitions=4).select(
        F.lit("bot").alias("visit"),
        F.when(F.col("id") < 10, start + F.make_dt_interval(secs=F.col("id") - 10)).otherwise(start).alias("datetime"),
        F.lit("search").alias("event_type"),
        F.when(F.col("id") % 2 == 0, F.lit("same")).otherwise(F.format_string("s%05d", "id")).alias("event_id"),
        F.lit("q").alias("event_details"),
    )
    folder = fresh_folder(spark, "burst")
    monkeypatch.setattr(timeline, "fresh_folder", lambda *_: folder)
    out = timeline.sequence_events(events, ranges=16)
    sizes = [r["count"] for r in spark.read.parquet(folder).groupBy("range").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 3 * 20_000 / 16
    rows = out.orderBy("sequence_number").collect()
    assert [r.sequence_number for r in rows] == list(range(1, 20_001))
    assert [r.time_diff_ms for r in rows] == [0] + [1000] * 10 + [0] * 19_989
    assert [r.event_id for r in rows[10:]] == sorted(r.event_id for r in rows[10:])


def test_gaps_sum_to_visit_length(spark, sf001):
    logs = read_logs(spark, sf001)
    from clicktrail.plans.models import stage

    staged = stage(logs)
    tl = timeline.int_all_events_union(staged.searches, staged.clicks, staged.custom_events, ranges=30)
    per_visit = tl.groupBy("visit_id").agg(
        F.sum("time_diff_ms").alias("gaps"),
        F.timestamp_diff("MILLISECOND", F.min("datetime"), F.max("datetime")).alias("span"),
        F.count(F.lit(1)).alias("n"),
        F.max("sequence_number").alias("last"),
        F.min("sequence_number").alias("first"),
    )
    bad = per_visit.where((F.col("gaps") != F.col("span")) | (F.col("n") != F.col("last")) | (F.col("first") != 1))
    assert bad.count() == 0
