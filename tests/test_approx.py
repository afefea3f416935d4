"""Approximate marts stay within 5% of the exact counts and are exact for small counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.operators.approx import approx_distinct


def test_sketch_counts_are_exact_when_small(spark):
    for n in (0, 1, 7, 99, 100, 150):
        got = spark.range(n).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("u")).agg(
            approx_distinct("u").alias("n")
        ).first().n
        assert got == n


def _within(estimate, exact):
    return estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.05 * exact


def test_approx_daily_traffic(spark, sf001):
    exact = {r.date: r for r in jobs.mart_daily_traffic(spark, sf001).collect()}
    approx = {r.date: r for r in jobs.approx_daily_traffic(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for day, row in exact.items():
        for column in ("daily_active_users", "total_searches", "total_clicks", "unique_visitors"):
            assert _within(approx[day][column], row[column])


def test_approx_user_profiles(spark, sf001):
    exact = {r.user_id: r for r in jobs.int_user_profiles(spark, sf001).collect()}
    approx = {r.user_id: r for r in jobs.approx_user_profiles(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for user, row in exact.items():
        assert _within(approx[user].unique_visitors, row.unique_visitors)
        assert approx[user].total_searches == row.total_searches
        assert approx[user].total_results_shown == row.total_results_shown
