"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from clicktrail import jobs
from clicktrail.reference_sql import reference_sql
from tests.compare import assert_same_rows

AS_OF = "2025-04-28 00:00:00"

JOBS = {
    "stg_searches": jobs.stg_searches,
    "stg_clicks": jobs.stg_clicks,
    "stg_custom_events": jobs.stg_custom_events,
    "stg_keywords": jobs.stg_keywords,
    "stg_groups": jobs.stg_groups,
    "staging_rejects": jobs.staging_rejects,
    "int_all_events_union": jobs.int_all_events_union,
    "mart_all_events": jobs.mart_all_events,
    "visit_timeline": jobs.visit_timeline,
    "visit_summary": jobs.visit_summary,
    "int_search_sessions": jobs.int_search_sessions,
    "int_user_profiles": jobs.int_user_profiles,
    "mart_search_activity": jobs.mart_search_activity,
    "mart_daily_traffic": jobs.mart_daily_traffic,
    "mart_user_engagement": jobs.mart_user_engagement,
    "mart_keywords_summary": jobs.mart_keywords_summary,
    "visits_with_clicks": jobs.visits_with_clicks,
    "click_rate_by_flag": lambda spark, root: jobs.click_rate_by_flag(spark, root, as_of=AS_OF),
    "click_rate_by_join": lambda spark, root: jobs.click_rate_by_join(spark, root, as_of=AS_OF),
    "top_users_by_source": jobs.top_users_by_source,
    "top_documents": jobs.top_documents,
    "zero_result_queries": jobs.zero_result_queries,
    "search_quality_by_query": jobs.search_quality_by_query,
    "split_test_results": jobs.split_test_results,
    "search_latency_by_day": jobs.search_latency_by_day,
    "query_reformulations": jobs.query_reformulations,
    "bot_traffic_share": jobs.bot_traffic_share,
    "attribute_anonymous_events": jobs.attribute_anonymous_events,
    "deduplicate_logs": jobs.deduplicate_logs,
    "orphan_clicks": jobs.orphan_clicks,
    "json_key_coverage": jobs.json_key_coverage,
    "check_not_null": jobs.check_not_null,
    "check_unique": jobs.check_unique,
    "check_accepted_values": jobs.check_accepted_values,
    "run_data_checks": jobs.run_data_checks,
}

# Results delivered in a defined order are compared in order.
ORDERED = {"mart_all_events", "visit_timeline", "visits_with_clicks", "click_rate_by_flag",
           "click_rate_by_join", "mart_daily_traffic"}


def test_every_sql_has_a_job():
    assert set(reference_sql()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    result = JOBS[name](spark, root)
    assert_same_rows(result, root, reference_sql()[name], ordered=name in ORDERED)
