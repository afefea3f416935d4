"""A small hand-worked example: five searches, four clicks, two custom events.

The expected values were worked out by hand from the model definitions.  All rows are
made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.operators import insights, timeline
from clicktrail.plans.models import build_models
from clicktrail.schemas import column_names, schema
from clicktrail.sources.logs import RawLogs


def t(day, h, m, s, ms=0):
    return dt.datetime(2019, 10, day, h, m, s, ms * 1000)


def frame(spark, table, rows):
    names = column_names(table)
    full = [tuple(row.get(c) for c in names) for row in rows]
    return spark.createDataFrame(full, schema(table))


@pytest.fixture(scope="module")
def logs(spark):
    searches = frame(spark, "search_log", [
        dict(id="s1", datetime=t(1, 10, 0, 0), userId="u1", username="ann", country="CA", visitorId="b1",
             visitId="v1", queryExpression="spark sql", numberOfResults=10, withClicks="t"),
        dict(id="s2", datetime=t(1, 23, 59, 59, 900), userId="u1", username="ann", country="US", visitorId="b2",
             visitId="v1", numberOfResults=5, withClicks="t"),
        dict(id="s3", datetime=t(2, 9, 0, 0), userId="u2", username="bob", visitorId="b3", visitId="v2",
             queryExpression="etl", withClicks="t"),
        dict(id="s4", datetime=t(2, 9, 30, 0), country="FR", visitorId="b4", queryExpression="help",
             numberOfResults=0, withClicks="f"),
        dict(id="s5", userId="u2", username="bob", country="DE", visitorId="b3", visitId="v2",
             queryExpression="lost", numberOfResults=1, withClicks="f"),
    ])
    clicks = frame(spark, "click_log", [
        dict(clickId="c1", searchId="s1", datetime=t(1, 10, 0, 0), visitId="v1", visitorId="b1",
             documentUrl="/a", documentTitle="A", sourceName="Confluence Cloud", clickRank=1),
        dict(clickId="c2", searchId="s1", datetime=t(1, 10, 0, 2, 500), visitId="v1", visitorId="b1",
             documentUrl="/b", sourceName="Drive", clickRank=2),
        dict(clickId="c3", searchId="s2", datetime=t(2, 0, 0, 0, 100), visitId="v1", visitorId="b2",
             documentUrl="/a", documentTitle="A", sourceName="Confluence Cloud", clickRank=4),
        dict(clickId="c4", datetime=t(2, 9, 0, 1), visitId="v2", visitorId="b3", sourceName="confluence"),
    ])
    events = frame(spark, "custom_event_log", [
        dict(customEventId="x1", lastSearchId="s1", datetime=t(1, 10, 0, 1), visitId="v1", eventType="pageview"),
        dict(customEventId="x2", lastSearchId="s3", datetime=t(2, 9, 0, 5), visitId="v2", eventValue="z"),
    ])
    times = {"s1": t(1, 10, 0, 0), "s3": t(2, 9, 0, 0), "s5": None, "s2": t(1, 23, 59, 59, 900)}
    keywords = frame(spark, "search_keywords", [
        dict(searchId=s, keyword=k, datetime=times[s])
        for s, k in [("s1", "spark"), ("s1", "sql"), ("s3", "etl"), ("s5", "spark")]
    ])
    groups = frame(spark, "search_groups", [
        dict(searchId=s, groupName=g, datetime=times[s]) for s, g in [("s1", "all"), ("s1", "staff"), ("s2", "all")]
    ])
    return RawLogs(searches, clicks, events, keywords, groups)


def test_timeline(logs):
    models = build_models(logs)
    got = [(r.visit_id, r.event_id, r.time_diff_ms) for r in
           models["int_all_events_union"].orderBy("visit_id", "sequence_number").collect()]
    assert got == [("v1", "c1", 0), ("v1", "s1", 0), ("v1", "x1", 1000), ("v1", "c2", 1500),
                   ("v1", "s2", 50397400), ("v1", "c3", 200),
                   ("v2", "s3", 0), ("v2", "c4", 1000), ("v2", "x2", 4000)]
    details = {r.event_id: r.event_details for r in models["int_all_events_union"].collect()}
    assert (details["c1"], details["c2"], details["x1"]) == ("Clicked: A", "Clicked: /b", "pageview: ")
    assert details["s2"] is None and details["c4"] is None and details["x2"] is None


def test_raw_timeline_keeps_untimed_search(logs):
    rows = timeline.visit_timeline(logs.searches, logs.clicks, logs.custom_events).where("visitId = 'v2'").collect()
    assert [(r.event_id, r.time_diff_ms) for r in rows] == [("s3", 0), ("c4", 1000), ("x2", 4000), ("s5", None)]


def test_marts(logs):
    models = build_models(logs)
    assert models["int_search_sessions"].count() == 7
    assert models["mart_search_activity"].count() == 11
    assert models["mart_search_activity"].where("search_id = 's1'").count() == 8
    profiles = sorted(tuple(r) for r in models["int_user_profiles"].collect())
    assert profiles == [("u1", "ann", "CA", 2, 2, 15), ("u2", "bob", None, 1, 1, None)]
    traffic = [tuple(r) for r in models["mart_daily_traffic"].collect()]
    assert traffic == [(dt.date(2019, 10, 1), 1, 2, 3, 2), (dt.date(2019, 10, 2), 1, 2, 0, 0)]
    engagement = {r.user_id: (r.total_searches, r.total_clicks, r.last_activity) for r in
                  models["mart_user_engagement"].collect()}
    assert engagement == {"u1": (2, 3, t(1, 23, 59, 59, 900)), "u2": (1, 0, t(2, 9, 0, 0)),
                          None: (1, 0, t(2, 9, 30, 0))}
    keywords = {r.keyword: r.total_occurrences for r in models["mart_keywords_summary"].collect()}
    assert keywords == {"spark": 2, "sql": 1, "etl": 1}


def test_reports(logs):
    assert [r.visitId for r in insights.visits_with_clicks(logs.clicks).collect()] == ["v1", "v2"]
    as_of = "2019-10-03 00:00:00"
    flag = [tuple(r) for r in insights.click_rate_by_flag(logs.searches, as_of).collect()]
    assert flag == [(dt.date(2019, 10, 1), 2, 2, 100.0, 75.0), (dt.date(2019, 10, 2), 2, 1, 50.0, 75.0)]
    joined = [tuple(r) for r in insights.click_rate_by_join(logs.searches, logs.clicks, as_of).collect()]
    assert joined == [(dt.date(2019, 10, 1), 2, 2, 100.0, 50.0), (dt.date(2019, 10, 2), 2, 0, 0.0, 50.0)]
    assert [tuple(r) for r in insights.top_users_by_source(logs.searches, logs.clicks).collect()] == [("u1", 2, 1)]
    assert [tuple(r) for r in insights.top_documents(logs.clicks).collect()] == [
        ("/a", "A", "Confluence Cloud", 2, 2.5, 1), ("/b", None, "Drive", 1, 2.0, 2)
    ]


def test_checks(logs):
    from clicktrail.operators.checks import run_checks

    report = {(r.model, r.column, r.rule): r.failures for r in run_checks(build_models(logs)).collect()}
    failing = {k: v for k, v in report.items() if v}
    assert len(report) == 17
    assert failing == {("stg_clicks", "searchId", "not_null"): 1,
                       ("mart_search_activity", "user_id", "not_null"): 1,
                       ("mart_user_engagement", "user_id", "not_null"): 1}


def test_one_clicked_search_in_32_rounds_half_to_even(spark):
    rows = [dict(id=f"q{i}", datetime=t(1, 12, 0, 0), withClicks="t" if i == 0 else "f") for i in range(32)]
    out = insights.click_rate_by_flag(frame(spark, "search_log", rows), "2019-10-02 00:00:00").first()
    assert out.percentage_with_clicks == 3.12
