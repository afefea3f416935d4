"""Physical plan shapes the jobs rely on for scale."""

from __future__ import annotations

import re

from clicktrail import jobs
from clicktrail.operators import checks


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_timeline_uses_no_python_and_one_event_shuffle(spark, sf001):
    plan = plan_of(jobs.int_all_events_union(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Stored events move once, to number them by range and visit; the other exchanges on
    # those keys carry partial aggregates (one row per range, visit and task).
    lines = plan.splitlines()
    raw_event_shuffles = [
        line for line, below in zip(lines, lines[1:])
        if re.search(r"Exchange hashpartitioning\(range#\d+, visit#\d+", line)
        and "HashAggregate" not in below
    ]
    assert len(raw_event_shuffles) == 1


def test_period_totals_window_runs_on_grouped_rows(spark, sf001):
    plan = plan_of(jobs.click_rate_by_flag(spark, sf001, as_of="2025-04-28 00:00:00"))
    single = plan.split("Exchange SinglePartition")
    # Everything below the single-partition exchange is already aggregated by date.
    assert len(single) >= 2 and "HashAggregate" in single[1]


def test_data_checks_read_each_model_once(spark):
    tables = {
        name: spark.createDataFrame([("a", "x"), ("a", None), (None, "y")], "k string, v string")
        for name in ("one", "two")
    }
    rules = (
        checks.Rule("one", "k", "not_null"), checks.Rule("one", "k", "unique"), checks.Rule("one", "v", "not_null"),
        checks.Rule("two", "k", "not_null"), checks.Rule("two", "v", "accepted_values", ("x",)),
    )
    report = checks.run_checks(tables, rules)
    assert plan_of(report).count("Scan ExistingRDD") == 2
    assert sorted(tuple(r)[:4] for r in report.collect()) == [
        ("one", "k", "not_null", 1), ("one", "k", "unique", 1), ("one", "v", "not_null", 1),
        ("two", "k", "not_null", 1), ("two", "v", "accepted_values", 1),
    ]


def test_staging_filters_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.stg_clicks(spark, sf001))
    assert re.search(r"PushedFilters: \[IsNotNull\(clickId\), IsNotNull\(datetime\)\]", plan)


def test_narrow_reports_read_few_columns(spark, sf001):
    plan = plan_of(jobs.top_documents(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "clickRank", "documentTitle", "documentUrl", "sourceName"
    ]
