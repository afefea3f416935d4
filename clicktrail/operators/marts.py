"""Search sessions, user profiles and the reporting marts built on them.

Join keys are exact text.  NULL keys never match, so rows with a NULL key are routed
around the join instead of being hashed into one reducer: with roughly a sixth of all
searches anonymous, a NULL ``user_id`` would otherwise be the hottest key of the profile
join.  Hot non-NULL keys (a bot user, a heavily clicked search) are left to adaptive
execution, which splits oversized sort-merge join partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_COLUMNS = [
    "search_id",
    "datetime",
    "user_id",
    "visitor_id",
    "city",
    "country",
    "language",
    "browser",
    "operating_system_with_version",
    "device_category",
    "origin_level1",
    "origin_level2",
    "query_pipeline",
    "number_of_results",
    "response_time_ms",
    "keyword",
    "group_name",
]

ACTIVITY_COLUMNS = [
    "search_id",
    "datetime",
    "user_id",
    "username",
    "city",
    "country",
    "language",
    "browser",
    "device_category",
    "query_pipeline",
    "number_of_results",
    "response_time_ms",
    "keyword",
    "group_name",
    "click_id",
    "document_title",
    "click_rank",
    "click_cause",
    "visitor_id",
]


def left_join_skipping_null_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` with NULL keys spread over all tasks.

    Rows whose key is NULL match nothing, but a shuffle on the key alone would send them all
    to one task.  A second join column, 0 for every real key, deals them out.
    """
    right_cols = [c for c in right.columns if c != right_key]
    spread = F.when(F.col(left_key).isNull(), F.pmod(F.xxhash64(left.columns[0]), F.lit(1024)))
    dealt = left.withColumn("_spread", F.coalesce(spread, F.lit(0).cast("bigint")))
    keyed = right.where(F.col(right_key).isNotNull()).withColumn(
        "_zero", F.pmod(F.xxhash64(right_key), F.lit(1)))
    return dealt.join(
        keyed, (F.col(left_key) == F.col(right_key)) & (F.col("_spread") == F.col("_zero")), "left"
    ).select(*left.columns, *right_cols)


def int_search_sessions(
    stg_searches: DataFrame, stg_keywords: DataFrame, stg_groups: DataFrame
) -> DataFrame:
    """Each staged search with each of its keywords and each of its groups.

    A search with k keyword rows and g group rows gives max(k,1) x max(g,1) rows.
    Staged searches always have an id, so no NULL key enters the left side.
    """
    searches = stg_searches.select(
        F.col("id").alias("search_id"),
        "datetime",
        F.col("userId").alias("user_id"),
        F.col("visitorId").alias("visitor_id"),
        "city",
        "country",
        "language",
        "browser",
        F.col("operatingSystemWithVersion").alias("operating_system_with_version"),
        F.col("deviceCategory").alias("device_category"),
        F.col("originLevel1").alias("origin_level1"),
        F.col("originLevel2").alias("origin_level2"),
        F.col("queryPipeline").alias("query_pipeline"),
        F.col("numberOfResults").alias("number_of_results"),
        F.col("responseTimeMs").alias("response_time_ms"),
    )
    keywords = stg_keywords.select(F.col("searchId").alias("kw_search_id"), "keyword")
    groups = stg_groups.select(
        F.col("searchId").alias("grp_search_id"), F.col("groupName").alias("group_name")
    )
    with_keywords = left_join_skipping_null_keys(searches, keywords, "search_id", "kw_search_id")
    with_groups = left_join_skipping_null_keys(
        with_keywords, groups, "search_id", "grp_search_id"
    )
    return with_groups.select(*SESSION_COLUMNS)


def int_user_profiles(stg_searches: DataFrame) -> DataFrame:
    """Per non-NULL user: a username, a country, distinct visitors, search rows, results.

    Username and country are each the smallest non-NULL value of the user's rows (any
    non-NULL value is acceptable; the minimum makes reruns reproducible).
    """
    return (
        stg_searches.where(F.col("userId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            F.min("username").alias("username"),
            F.min("country").alias("country"),
            F.countDistinct("visitorId").alias("unique_visitors"),
            F.count(F.lit(1)).alias("total_searches"),
            F.sum("numberOfResults").alias("total_results_shown"),
        )
    )


def mart_search_activity(
    search_sessions: DataFrame, stg_clicks: DataFrame, user_profiles: DataFrame
) -> DataFrame:
    """The search fact table: session rows x clicks of the search, plus the username.

    A search with k keywords, g groups and c clicks gives max(k,1)*max(g,1)*max(c,1) rows.
    Clicks that point at no staged search never appear.
    """
    clicks = stg_clicks.select(
        F.col("searchId").alias("click_search_id"),
        F.col("clickId").alias("click_id"),
        F.col("documentTitle").alias("document_title"),
        F.col("clickRank").alias("click_rank"),
        F.col("clickCause").alias("click_cause"),
        F.col("visitorId").alias("click_visitor_id"),
    )
    sessions = search_sessions.drop("visitor_id")
    with_clicks = left_join_skipping_null_keys(sessions, clicks, "search_id", "click_search_id")
    profiles = user_profiles.select(F.col("user_id").alias("profile_user_id"), "username")
    with_profile = left_join_skipping_null_keys(
        with_clicks, profiles, "user_id", "profile_user_id"
    )
    return with_profile.withColumnRenamed("click_visitor_id", "visitor_id").select(
        *ACTIVITY_COLUMNS
    )


def search_clicks(stg_searches: DataFrame, stg_clicks: DataFrame) -> DataFrame:
    """Staged searches left-joined to their staged clicks, in fact-table column names.

    Keywords and groups only repeat fact rows, so every distinct count, minimum and
    maximum over the fact table can be taken over this much narrower join instead.
    """
    searches = stg_searches.select(
        F.col("id").alias("search_id"), "datetime", F.col("userId").alias("user_id")
    )
    clicks = stg_clicks.select(
        F.col("searchId").alias("click_search_id"),
        F.col("clickId").alias("click_id"),
        F.col("visitorId").alias("visitor_id"),
    )
    return left_join_skipping_null_keys(searches, clicks, "search_id", "click_search_id").drop(
        "click_search_id"
    )


def mart_daily_traffic(search_activity: DataFrame) -> DataFrame:
    """Per search date: distinct users, searches, clicks and clicking visitors.

    ``search_activity`` is the fact table or ``search_clicks``; both give the same counts.
    The distinct counts aggregate partially on the map side, which also absorbs the
    fact table's keyword x group repetition before any shuffle.
    """
    return (
        search_activity.groupBy(F.to_date("datetime").alias("date"))
        .agg(
            F.countDistinct("user_id").alias("daily_active_users"),
            F.countDistinct("search_id").alias("total_searches"),
            F.countDistinct("click_id").alias("total_clicks"),
            F.countDistinct("visitor_id").alias("unique_visitors"),
        )
        .orderBy("date")
    )


def mart_user_engagement(search_activity: DataFrame) -> DataFrame:
    """Per user (a NULL user and ``''`` included): distinct searches and clicks and the
    first and last search time.  Click times are not activity here, by definition.

    ``search_activity`` is the fact table or ``search_clicks``.
    """
    return search_activity.groupBy("user_id").agg(
        F.countDistinct("search_id").alias("total_searches"),
        F.countDistinct("click_id").alias("total_clicks"),
        F.min("datetime").alias("first_activity"),
        F.max("datetime").alias("last_activity"),
    )


def mart_keywords_summary(stg_keywords: DataFrame) -> DataFrame:
    """Per exact keyword value (NULL is one group): rows, first and last time seen."""
    return stg_keywords.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("total_occurrences"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )
