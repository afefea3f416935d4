"""Cleaning the event logs and erasing users, with small changes to the bundled logs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from clicktrail.operators.staging import ID_COLUMNS
from clicktrail.plans import upkeep
from clicktrail.session import fresh_folder
from clicktrail.sources.logs import RawLogs, read_logs, read_table


def rows_of(table):
    return Counter(map(tuple, table.collect()))


def test_cleaned_logs_have_whole_rows_and_stay_the_same(spark, odd):
    logs, target = read_logs(spark, odd), fresh_folder(spark, "clean")
    first = upkeep.deduplicate_logs(spark, logs, target)
    assert first.where("copies > 1").count() and first.where("versions > 1").count()
    for name, column in ID_COLUMNS.items():
        before, after = rows_of(read_table(spark, odd, name)), read_table(spark, target, name)
        assert set(rows_of(after)) <= set(before)
        assert after.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").isEmpty()
        without_id = F.col(column).isNull()
        assert rows_of(after.where(without_id)) == rows_of(read_table(spark, odd, name).where(without_id))
        # The other two tables of a full read come from the raw logs.
    cleaned = type(logs)(*(read_table(spark, target, name) for name in ID_COLUMNS), logs.keywords, logs.groups)
    again = fresh_folder(spark, "clean")
    second = upkeep.deduplicate_logs(spark, cleaned, again)
    assert second.where("copies > 1").isEmpty() and second.count() == first.count()
    for name in ID_COLUMNS:
        assert rows_of(read_table(spark, again, name)) == rows_of(read_table(spark, target, name))


def test_nulls_in_different_columns_are_different_versions(spark):
    log = spark.createDataFrame([("1", None, "x"), ("1", "x", None), ("1", "x", None)], "id string, a string, b string")
    event = upkeep.one_row_per_event(log.withColumn("datetime", F.lit(None).cast("timestamp_ntz")), "id").first()
    assert (event.copies, event.versions) == (3, 2)
    assert (event.row.a, event.row.b) in {(None, "x"), ("x", None)}


def erased_by_hand(logs, users):
    tables = dict(zip(upkeep.LOG_NAMES, (log.collect() for log in logs.frames()), strict=True))
    searches = {r.id for r in tables["search_log"] if r.userId in users and r.id is not None}

    def stays(row):
        row = row.asDict()
        reference = row.get("searchId") or row.get("lastSearchId") if "id" not in row else None
        return row.get("userId") not in users and (reference is None or reference not in searches)

    return {name: Counter(tuple(r) for r in rows if stays(r)) for name, rows in tables.items()}


def test_erasure_can_be_repeated_after_a_stop(spark, odd, monkeypatch):
    logs, target = read_logs(spark, odd), fresh_folder(spark, "erased")
    users = {r.userId for r in logs.searches.select("userId").where("userId is not null").distinct().limit(20).collect()}
    asked = spark.createDataFrame([(u,) for u in [*users, None, "nobody"]], "user_id string")

    class Stopped(Exception):
        pass

    def stop_at_keywords(root, name, path=upkeep.table_path):
        if name == "search_keywords":
            raise Stopped
        return path(root, name)

    with monkeypatch.context() as patch:
        patch.setattr(upkeep, "table_path", stop_at_keywords)
        try:
            upkeep.erase_users(spark, logs, asked, target)
        except Stopped:
            pass
    report = {r.table_name: (r.erased, r.kept) for r in upkeep.erase_users(spark, logs, asked, target).collect()}
    for (name, expected), log in zip(erased_by_hand(logs, users).items(), logs.frames(), strict=True):
        assert rows_of(read_table(spark, target, name)) == expected
        assert report[name] == (log.count() - expected.total(), expected.total())
    assert report["search_keywords"][0] and report["custom_event_log"][0]


def test_whole_events_are_shuffled_once(spark):
    log = spark.createDataFrame([("c1", None, "x")], "clickId string, datetime timestamp_ntz, userId string")
    plan = upkeep.one_row_per_event(log, "clickId")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_logs_are_not_shuffled_by_user(spark, monkeypatch):
    def log(columns, *rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))

    logs = RawLogs(
        log("id userId", ("s1", "ann"), ("s2", "bob")), log("clickId searchId userId", ("c1", "s1", "bob"), ("c2", "s2", "bob")),
        log("customEventId lastSearchId userId", ("e1", None, "ann"), ("e2", None, None)),
        log("searchId keyword", ("s1", "x"), (None, "x")), log("searchId groupName", ("s2", "x")))
    # As many users as a list that Spark cannot size before it runs.
    asked = spark.range(20_000).select(F.concat(F.lit("user"), "id").alias("user_id")).unionByName(
        spark.createDataFrame([("ann",), ("ann",)], "user_id string"))
    joined, join = [], upkeep.left_join_skipping_null_keys

    def noted(left, right, left_key, right_key):
        found = join(left, right, left_key, right_key)
        if left_key == "userId":
            joined.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(upkeep, "left_join_skipping_null_keys", noted)
    report = upkeep.erase_users(spark, logs, asked, fresh_folder(spark, "erased")).collect()
    assert [tuple(r) for r in report] == [
        ("search_log", 1, 1), ("click_log", 1, 1), ("custom_event_log", 1, 1), ("search_keywords", 1, 1), ("search_groups", 0, 1)]
    assert len(joined) == 3
    assert all("BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan for plan in joined)
