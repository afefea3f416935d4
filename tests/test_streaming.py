"""Streaming upkeep: restarts and new streams on old tables neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from clicktrail.incremental.keywords import initialize_keywords_summary, read_keywords_summary
from clicktrail.incremental.search_clicks import read_daily_traffic, read_user_engagement
from clicktrail.incremental.timeline import read_timeline
from clicktrail.operators import marts
from clicktrail.schemas import schema
from clicktrail.session import fresh_folder
from clicktrail.streaming import jobs as streams

T0 = dt.datetime(2025, 3, 3, 12, 0, 0)


def rows(spark, table, *values):
    """Made-up rows of a raw log; columns that are not given are NULL."""
    fields = schema(table)
    return spark.createDataFrame([tuple(value.get(f.name) for f in fields) for value in values], fields)


def keyword_rows(spark, day_offsets):
    # Made-up keyword rows: repeats, a NULL keyword, an empty one, and late arrivals.
    words = ["vpn", "VPN", " vpn", "", None, "vpn"]
    return rows(spark, "search_keywords", *(
        {"searchId": f"s{i}", "keyword": words[i % len(words)], "datetime": T0 + dt.timedelta(days=d)}
        for i, d in enumerate(day_offsets)))


def counted(table):
    return Counter(tuple(row) for row in table.collect())


def arrive(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("new_stream", [False, True])
def test_keywords_of_a_restart_and_of_a_new_stream_count_once(spark, new_stream):
    first = keyword_rows(spark, [5, 4, 3, 2, 1, 0])
    late = keyword_rows(spark, [0, -2, 9, 9, 1, 0])
    table, arrivals, checkpoint = (fresh_folder(spark, name) for name in ("summary", "arrivals", "ckpt"))
    for part in (first, late):
        arrive(part, arrivals)
        streams.keep_keywords_summary(
            spark, streams.log_stream(spark, arrivals, "search_keywords", 1), table, checkpoint, once=True
        ).awaitTermination()
        if new_stream:  # what arrives from now on is read by a stream that knows no earlier batch
            arrivals, checkpoint = fresh_folder(spark, "arrivals"), fresh_folder(spark, "ckpt")
    expected = marts.mart_keywords_summary(first.unionByName(late))
    assert counted(read_keywords_summary(spark, table)) == counted(expected)


def test_a_stream_adds_to_an_initial_load(spark):
    table, arrivals = fresh_folder(spark, "summary"), fresh_folder(spark, "arrivals")
    initialize_keywords_summary(spark, table, keyword_rows(spark, [0]))
    arrive(keyword_rows(spark, [1]), arrivals)
    streams.keep_keywords_summary(
        spark, streams.log_stream(spark, arrivals, "search_keywords"), table, fresh_folder(spark, "ckpt"), once=True
    ).awaitTermination()
    assert [row.total_occurrences for row in read_keywords_summary(spark, table).collect()] == [2]


def test_visits_with_clicks_emitted_once(spark):
    arrivals = fresh_folder(spark, "click-arrivals")
    output, checkpoint = fresh_folder(spark, "visits"), fresh_folder(spark, "ckpt")
    for visits in (["v1", "v2", "", None], ["v2", "v3", " "]):
        arrive(rows(spark, "click_log", *({"clickId": "c", "visitId": visit} for visit in visits)), arrivals)
        streams.keep_visits_with_clicks(
            streams.log_stream(spark, arrivals, "click_log", 1), output, checkpoint, once=True
        ).awaitTermination()
    assert sorted(r.visitId for r in spark.read.parquet(output).collect()) == [" ", "v1", "v2", "v3"]


def search(name, user, hour):
    return {"id": name, "userId": user, "visitId": "v1", "datetime": T0 + dt.timedelta(hours=hour)}


def click(name, of, visitor, hour):
    return {"clickId": name, "searchId": of, "visitorId": visitor, "visitId": "v1",
            "datetime": T0 + dt.timedelta(hours=hour)}


@pytest.mark.parametrize("new_stream", [False, True])
def test_search_and_click_tables_go_on_after_a_stop(spark, new_stream):
    """The second part has a click on a search of the first, and a search before all others."""
    parts = [
        {"search_log": [search("s1", "u1", 1), search("s2", None, 30)], "click_log": [click("c1", "s1", "p1", 2)],
         "custom_event_log": []},
        {"search_log": [search("s3", "u1", 0)], "click_log": [click("c2", "s2", "p1", 31), click("c3", "s1", "p2", 3)],
         "custom_event_log": []},
    ]
    names = list(parts[0])
    tables = [fresh_folder(spark, name) for name in ("traffic", "engagement", "timeline")]
    folders = {name: fresh_folder(spark, name) for name in names}
    checkpoints = [fresh_folder(spark, "ckpt") for _ in tables]
    for part in parts:
        for name in names:
            arrive(rows(spark, name, *part[name]), folders[name])
        searches, clicks, events = (streams.log_stream(spark, folders[name], name) for name in names)
        streams.keep_daily_traffic(spark, searches, clicks, tables[0], checkpoints[0], once=True).awaitTermination()
        streams.keep_user_engagement(spark, searches, clicks, tables[1], checkpoints[1], once=True).awaitTermination()
        streams.keep_visit_timeline(
            spark, searches, clicks, events, tables[2], checkpoints[2], once=True).awaitTermination()
        if new_stream:
            folders = {name: fresh_folder(spark, name) for name in names}
            checkpoints = [fresh_folder(spark, "ckpt") for _ in tables]
    day = T0.date()
    assert counted(read_daily_traffic(spark, tables[0])) == Counter(
        [(day, 1, 2, 2, 2), (day + dt.timedelta(days=1), 0, 1, 1, 1)])
    hours = [T0 + dt.timedelta(hours=h) for h in (0, 1, 30)]
    assert counted(read_user_engagement(spark, tables[1])) == Counter(
        [("u1", 2, 2, hours[0], hours[1]), (None, 1, 1, hours[2], hours[2])])
    timeline = read_timeline(spark, tables[2]).orderBy("datetime").collect()
    assert [row.event_id for row in timeline] == ["s3", "s1", "c1", "c3", "s2", "c2"]


def test_csv_objects_of_a_new_stream_meet_the_tables_of_the_old(spark):
    # Made-up objects: an empty one leaves its name free, a taken name is a collision.
    batches = [
        [("a/t.csv", "x\n1\n"), ("a/e.csv", ""), ("a/blank.csv", "\n\r\n")],
        [("b/t.csv", "x\n2\n3\n"), ("b/e.csv", "y\n4\n"), ("b/note.txt", "no table"), ("b/none.csv", None)],
    ]
    warehouse, report = fresh_folder(spark, "tables"), fresh_folder(spark, "report")
    for objects in batches:
        arrivals = fresh_folder(spark, "objects")
        arrive(rows(spark, "landing_objects", *({"object_key": k, "body": b} for k, b in objects)), arrivals)
        streams.keep_loading_csv_objects(
            spark, streams.log_stream(spark, arrivals, "landing_objects"), warehouse, report,
            fresh_folder(spark, "ckpt"), once=True,
        ).awaitTermination()
    assert counted(streams.read_load_report(spark, report)) == Counter([
        ("t", "a/t.csv", 1, 1, "loaded"), ("e", "a/e.csv", None, None, "empty"),
        ("blank", "a/blank.csv", None, None, "empty"), ("t", "b/t.csv", None, None, "collision"),
        ("e", "b/e.csv", 1, 1, "loaded"), ("none", "b/none.csv", None, None, "empty"),
    ])
    assert [row.x for row in spark.read.parquet(f"{warehouse}/t").collect()] == [1]
