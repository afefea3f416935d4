"""Exact distinct-count marts kept current from per-batch search and click state.

User engagement and daily traffic count distinct searches and clicks, and a click counts
for its search's user and date even when the search arrives in a later batch.  So each
batch first appends its staged facts to a state store, partitioned by batch id:

* ``searches``: distinct (search_id, user_id, datetime) of staged searches,
* ``clicks``: distinct (search_id, click_id, visitor_id) of staged clicks with a search id.

Writing partition ``batch_id=<n>`` again replaces it, so the state is exact across
reruns.  The merge then finds the keys (users or dates) the batch touches, directly or
through a click on an earlier search, recomputes exactly those keys from the whole state
and rewrites only their bucket partitions of the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.incremental.storage import (
    bucket_of,
    is_applied,
    mark_applied,
    has_buckets,
    overwrite_partitions,
    read_buckets,
    replace_buckets,
    start_batch,
    touched_buckets,
)
from clicktrail.operators.staging import staged_condition

ENGAGEMENT_COLUMNS = ["user_id", "total_searches", "total_clicks", "first_activity", "last_activity"]
TRAFFIC_COLUMNS = ["date", "daily_active_users", "total_searches", "total_clicks", "unique_visitors"]
# Given to every read, since a table or state without rows has no file to take them from.
ENGAGEMENT_SCHEMA = (
    "user_id string, total_searches bigint, total_clicks bigint, first_activity timestamp_ntz, "
    "last_activity timestamp_ntz")
TRAFFIC_SCHEMA = (
    "date date, daily_active_users bigint, total_searches bigint, total_clicks bigint, unique_visitors bigint")
STATE_SCHEMAS = {
    "searches": "search_id string, user_id string, datetime timestamp_ntz, batch_id bigint",
    "clicks": "search_id string, click_id string, visitor_id string, batch_id bigint",
}
DEFAULT_BUCKETS = 16


def _state_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/_state/{name}"


def append_state(spark: SparkSession, path: str, searches: DataFrame, clicks: DataFrame, batch_id: int) -> None:
    """Store a batch's staged search and click facts as state partition ``batch_id``.

    ``searches`` needs ``id, datetime, userId``; ``clicks`` needs ``clickId, searchId,
    datetime, visitorId``; raw log frames qualify, and so do narrower projections.
    """
    batch = F.lit(batch_id).cast("bigint").alias("batch_id")
    search_facts = (
        searches.where(staged_condition("search_log"))
        .select(F.col("id").alias("search_id"), F.col("userId").alias("user_id"), "datetime")
        .distinct()
    )
    click_facts = (
        clicks.where(staged_condition("click_log") & F.col("searchId").isNotNull())
        .select(
            F.col("searchId").alias("search_id"),
            F.col("clickId").alias("click_id"),
            F.col("visitorId").alias("visitor_id"),
        )
        .distinct()
    )
    overwrite_partitions(search_facts.select("*", batch), _state_path(path, "searches"), "batch_id")
    overwrite_partitions(click_facts.select("*", batch), _state_path(path, "clicks"), "batch_id")


def _state(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMAS[name]).parquet(_state_path(path, name)).drop("batch_id")


def _batch_state(spark: SparkSession, path: str, name: str, batch_id: int) -> DataFrame:
    state = spark.read.schema(STATE_SCHEMAS[name]).parquet(_state_path(path, name))
    return state.where(F.col("batch_id") == batch_id).drop("batch_id")


def _searches_touched(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Search facts whose search gained a row or a click in the batch."""
    searches = _state(spark, path, "searches")
    new_searches = _batch_state(spark, path, "searches", batch_id)
    clicked_ids = _batch_state(spark, path, "clicks", batch_id).select("search_id").distinct()
    via_clicks = searches.join(clicked_ids, "search_id", "left_semi")
    return new_searches.unionByName(via_clicks)


# --- user engagement -----------------------------------------------------------------


def read_user_engagement(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENGAGEMENT_SCHEMA).parquet(path).select(*ENGAGEMENT_COLUMNS)


def _engagement_of(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Engagement per user from search facts and the click facts of their searches."""
    per_user = searches.groupBy("user_id").agg(
        F.countDistinct("search_id").alias("total_searches"),
        F.min("datetime").alias("first_activity"),
        F.max("datetime").alias("last_activity"),
    )
    user_clicks = (
        searches.select("user_id", "search_id")
        .distinct()
        .join(clicks.select("search_id", "click_id"), "search_id")
        .groupBy("user_id")
        .agg(F.countDistinct("click_id").alias("total_clicks"))
        .withColumnRenamed("user_id", "click_user_id")
    )
    return per_user.join(
        user_clicks, F.col("user_id").eqNullSafe(F.col("click_user_id")), "left"
    ).select(
        "user_id",
        "total_searches",
        F.coalesce(F.col("total_clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
        "first_activity",
        "last_activity",
    )


def merge_user_engagement(
    spark: SparkSession,
    path: str,
    searches: DataFrame,
    clicks: DataFrame,
    batch_id: int,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge a batch of raw searches and clicks into the engagement table at ``path``.

    The first batch merged into an empty folder builds the table.
    """
    if is_applied(spark, path, batch_id):
        return read_user_engagement(spark, path)
    start_batch(spark, path, batch_id, buckets)
    append_state(spark, path, searches, clicks, batch_id)
    users = _searches_touched(spark, path, batch_id).select("user_id").distinct()
    all_searches = _state(spark, path, "searches")
    user_searches = all_searches.join(users, all_searches["user_id"].eqNullSafe(users["user_id"]), "left_semi")
    recomputed = _engagement_of(user_searches, _state(spark, path, "clicks")).withColumn(
        "bucket", bucket_of("user_id", buckets=buckets)
    )
    touched = touched_buckets(recomputed)
    if touched:
        rows = recomputed
        if has_buckets(spark, path):
            stored = read_buckets(spark, path, touched)
            untouched = stored.join(users, stored["user_id"].eqNullSafe(users["user_id"]), "left_anti")
            rows = untouched.select(*ENGAGEMENT_COLUMNS, "bucket").unionByName(recomputed)
        replace_buckets(spark, rows, path, "engagement-merge")
    mark_applied(spark, path, batch_id)
    return read_user_engagement(spark, path)


# --- daily traffic -------------------------------------------------------------------


def read_daily_traffic(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRAFFIC_SCHEMA).parquet(path).select(*TRAFFIC_COLUMNS)


def _traffic_of(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Daily traffic from search facts and the click facts of those searches."""
    dated = searches.select(F.to_date("datetime").alias("date"), "user_id", "search_id")
    per_day = dated.groupBy("date").agg(
        F.countDistinct("user_id").alias("daily_active_users"),
        F.countDistinct("search_id").alias("total_searches"),
    )
    day_clicks = (
        dated.select("date", "search_id")
        .distinct()
        .join(clicks, "search_id")
        .groupBy(F.col("date").alias("click_date"))
        .agg(
            F.countDistinct("click_id").alias("total_clicks"),
            F.countDistinct("visitor_id").alias("unique_visitors"),
        )
    )
    return per_day.join(day_clicks, F.col("date") == F.col("click_date"), "left").select(
        "date",
        "daily_active_users",
        "total_searches",
        F.coalesce(F.col("total_clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
        F.coalesce(F.col("unique_visitors"), F.lit(0)).cast("bigint").alias("unique_visitors"),
    )


def merge_daily_traffic(
    spark: SparkSession,
    path: str,
    searches: DataFrame,
    clicks: DataFrame,
    batch_id: int,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge a batch of raw searches and clicks into the daily traffic table at ``path``."""
    if is_applied(spark, path, batch_id):
        return read_daily_traffic(spark, path)
    start_batch(spark, path, batch_id, buckets)
    append_state(spark, path, searches, clicks, batch_id)
    dates = (
        _searches_touched(spark, path, batch_id)
        .select(F.to_date("datetime").alias("touched_date"))
        .distinct()
    )
    all_searches = _state(spark, path, "searches")
    day_searches = all_searches.join(dates, F.to_date("datetime") == F.col("touched_date"), "left_semi")
    recomputed = _traffic_of(day_searches, _state(spark, path, "clicks")).withColumn(
        "bucket", bucket_of("date", buckets=buckets)
    )
    touched = touched_buckets(recomputed)
    if touched:
        rows = recomputed
        if has_buckets(spark, path):
            stored = read_buckets(spark, path, touched)
            untouched = stored.join(dates, F.col("date") == F.col("touched_date"), "left_anti")
            rows = untouched.select(*TRAFFIC_COLUMNS, "bucket").unionByName(recomputed)
        replace_buckets(spark, rows, path, "traffic-merge")
    mark_applied(spark, path, batch_id)
    return read_daily_traffic(spark, path)
