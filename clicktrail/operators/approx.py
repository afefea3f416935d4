"""Approximate versions of the distinct-count marts, for dashboards over large logs.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``).  A sketch is a fixed-size,
mergeable summary, so each group aggregates map-side into one small sketch per task and
no value-level de-duplication shuffle is needed (the exact versions shuffle every
distinct (group, value) pair).  With ``lg_config_k = 14`` the relative error is about
0.8%, and small groups are counted exactly: the sketch stores the hashed values
themselves until it holds a few thousand of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_CONFIG_K = 14


def approx_distinct(column: str, lg_config_k: int = DEFAULT_LG_CONFIG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``column`` as a bigint.

    The sketch is fed a 64-bit hash of each non-NULL value: the sketch library skips empty
    strings, but ``''`` is a real value here (an empty user id is a user).
    """
    value = F.col(column)
    sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), lg_config_k)
    return F.hll_sketch_estimate(sketch).cast("bigint")


def approx_daily_traffic(search_clicks: DataFrame, lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """Daily traffic with estimated distinct counts; the dates are exact."""
    return (
        search_clicks.groupBy(F.to_date("datetime").alias("date"))
        .agg(
            approx_distinct("user_id", lg_config_k).alias("daily_active_users"),
            approx_distinct("search_id", lg_config_k).alias("total_searches"),
            approx_distinct("click_id", lg_config_k).alias("total_clicks"),
            approx_distinct("visitor_id", lg_config_k).alias("unique_visitors"),
        )
        .orderBy("date")
    )


def approx_user_profiles(stg_searches: DataFrame, lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """User profiles with an estimated count of distinct visitors; other columns exact."""
    return (
        stg_searches.where(F.col("userId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            F.min("username").alias("username"),
            F.min("country").alias("country"),
            approx_distinct("visitorId", lg_config_k).alias("unique_visitors"),
            F.count(F.lit(1)).alias("total_searches"),
            F.sum("numberOfResults").alias("total_results_shown"),
        )
    )
