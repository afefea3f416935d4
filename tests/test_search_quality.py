"""Search quality reports on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.ranges import stored_ranges, top_by_dense_rank
from clicktrail.operators.search_quality import (
    attribute_anonymous_events, normalized_query, query_reformulations, search_latency_by_day, split_test_results,
)

DAY = dt.datetime(2025, 3, 3)


def at(seconds: int) -> dt.datetime:
    return DAY + dt.timedelta(seconds=seconds)


def searches_of(spark, rows):
    return spark.createDataFrame(rows, "id string, datetime timestamp_ntz, visitId string, queryExpression string")


def test_queries_fold_case_and_unicode_spaces(spark):
    texts = [" Wi-Fi  SETUP\r\n", "wi-fi setup", " 　", "Ünïcode x", None]
    table = spark.createDataFrame([(t,) for t in texts], "q string")
    found = [r[0] for r in table.select(normalized_query(F.col("q"))).collect()]
    assert found == ["wi-fi setup", "wi-fi setup", "", "ünïcode x", None]


@pytest.mark.parametrize("ranges", [1, 9])
def test_no_pair_is_lost_at_a_range_border(spark, ranges):
    chance = random.Random(3)
    # One visit holds most searches.
    rows = [(f"s{i}", at(chance.randrange(300)), "big" if i % 5 else f"v{i % 3}", chance.choice(["a", "b ", "C", " "]))
            for i in range(400)]
    clicks = {f"s{i}" for i in range(0, 400, 7)}
    expected: dict[tuple, list[int]] = {}
    visits: dict[str, list] = {}
    for search_id, time, visit, text in rows:
        if query := text.strip().lower():
            visits.setdefault(visit, []).append((time, search_id, query))
    for visit in visits.values():
        visit.sort()
        for (_, first, query), (_, second, following) in zip(visit, visit[1:]):
            if first not in clicks and query != following:
                counts = expected.setdefault((query, following), [0, 0])
                counts[0] += 1
                counts[1] += second in clicks
    searches = searches_of(spark, rows + rows[:20])
    clicked = spark.createDataFrame([(c,) for c in [*clicks, None]], "searchId string")
    found = query_reformulations(searches, clicked, ranges).collect()
    assert {(r.query, r.next_query): [r.times, r.next_clicked] for r in found} == expected


def test_ranges_split_a_large_key(spark):
    rows = spark.range(1000).select(F.lit("one").alias("key"), "id")
    counts = stored_ranges(rows, [F.col("key"), F.col("id")], 8).groupBy("range").count().collect()
    assert len(counts) == 8 and max(r["count"] for r in counts) < 300


@pytest.mark.parametrize("ranges", [1, 9])
def test_last_known_user_is_carried_over_ranges(spark, ranges):
    chance = random.Random(5)
    logs, events = {"search": [], "click": [], "custom_event": []}, []
    for i in range(600):
        kind = chance.choice(list(logs))
        visitor = chance.choice(["v"] * 6 + ["w", "", None])
        user = chance.choice(["b", "a", "ç"]) if chance.random() < 0.05 else chance.choice(["", None])
        event = (f"e{i}", at(chance.randrange(200)), visitor, user)
        logs[kind].append(event)
        events.append((kind, *event))

    def known(visitor, time):
        seen = [(t, u) for _, _, t, v, u in events if visitor and v == visitor and u and t <= time]
        return min((u for t, u in seen if t == max(seen)[0]), key=str.encode) if seen else None

    tables = [spark.createDataFrame(rows, f"{name} string, datetime timestamp_ntz, visitorId string, userId string")
              for name, rows in zip(["id", "clickId", "customEventId"], logs.values(), strict=True)]
    found = attribute_anonymous_events(*tables, ranges).collect()
    assert Counter(map(tuple, found)) == Counter(
        (kind, event, time, visitor, known(visitor, time)) for kind, event, time, visitor, user in events if not user)


def test_percentiles_are_values_that_occur(spark):
    times = [5, 1, 9, 9, None, -1] + [100] * 0
    rows = [(at(i), "p", ms) for i, ms in enumerate(times)] + [(at(0), None, None), (at(0), "one", 7)]
    table = spark.createDataFrame(rows, "datetime timestamp_ntz, queryPipeline string, responseTimeMs long")
    found = {tuple(r)[1:] for r in search_latency_by_day(table).collect()}
    assert found == {("p", 6, 4, 5, 9, 9), (None, 1, 0, None, None, None), ("one", 1, 1, 7, 7, 7)}


def test_split_tests_by_hand(spark):
    rows = [("1", "t", "A"), ("1", "t", "A"), ("2", "t", "A"), ("2", "t", "B"), ("3", "t", None), ("4", "t", "A")]
    searches = spark.createDataFrame(rows, "id string, splitTestRunName string, splitTestRunVersion string")
    clicks = spark.createDataFrame(
        [("1", 4), ("1", 2), ("1", 2), ("1", 0), ("2", None), (None, 1)], "searchId string, clickRank long")
    found = {r.version: r for r in split_test_results(searches, clicks).collect()}
    a, b = found["A"], found["B"]
    assert (a.searches, a.clicked_searches, a.click_rate, a.mean_reciprocal_rank) == (3, 2, 2 / 3, 0.5 / 3)
    assert a.click_rate_error == pytest.approx((2 / 9 / 3) ** 0.5)
    assert (b.searches, b.clicked_searches, b.click_rate_error, b.mean_reciprocal_rank) == (1, 1, 0.0, 0.0)


def test_ranking_orders_only_distinct_scores(spark):
    scored = spark.range(3000).select("id", (F.col("id") % 4).alias("score"))
    top = top_by_dense_rank(scored, "score", 2)
    assert {(r.score, r.rnk, r["count"]) for r in top.groupBy("score", "rnk").count().collect()} == {
        (3, 1, 750), (2, 2, 750)}
