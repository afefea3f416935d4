"""Staging models: typed, filtered projections of the raw logs.

Staging keeps raw rows that carry their id and time, passes the raw columns through in
export order and adds a few values read from the JSON payloads.  Nothing is removed as a
duplicate: repeated deliveries stay visible to the checks and the marts.  The models are
lazy DataFrames (views); the filters reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.json import json_text_fields
from clicktrail.schemas import column_names

# Id column of each event log; a row without it (or without a time) is not staged.
ID_COLUMNS = {"search_log": "id", "click_log": "clickId", "custom_event_log": "customEventId"}


def staged_condition(source: str):
    """Predicate of the rows staging keeps from a raw event log."""
    return F.col(ID_COLUMNS[source]).isNotNull() & F.col("datetime").isNotNull()


def stg_searches(searches: DataFrame) -> DataFrame:
    """Searches with an id and a time; adds ``c_ipaddress`` and ``c_product_json``."""
    ip = json_text_fields("searchCustomData", ["c_ipaddress"])["c_ipaddress"]
    product = json_text_fields("customDatas", ["c_product"])["c_product"]
    return searches.where(staged_condition("search_log")).select(
        *column_names("search_log"),
        ip.alias("c_ipaddress"),
        product.alias("c_product_json"),
    )


def stg_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks with an id and a time; the two payloads are replaced by four of their keys."""
    keys = ["c_author", "c_product", "c_jsuiversion", "c_customvalue"]
    fields = json_text_fields("customDatas", keys)
    kept = [c for c in column_names("click_log") if c not in ("customDatas", "clickCustomData")]
    return clicks.where(staged_condition("click_log")).select(
        *kept, *(fields[k].alias(k) for k in keys)
    )


def stg_custom_events(custom_events: DataFrame) -> DataFrame:
    """Custom events with an id and a time; adds ``c_impressions`` and ``c_query``."""
    impressions = json_text_fields("customDatas", ["c_impressions"])["c_impressions"]
    query = json_text_fields("customEventCustomData", ["c_query"])["c_query"]
    return custom_events.where(staged_condition("custom_event_log")).select(
        *column_names("custom_event_log"),
        impressions.alias("c_impressions"),
        query.alias("c_query"),
    )


def stg_keywords(keywords: DataFrame) -> DataFrame:
    """All keyword rows, projected; NULLs and repeats stay."""
    return keywords.select("searchId", "keyword", "datetime")


def stg_groups(groups: DataFrame) -> DataFrame:
    """All user-group rows, projected; NULLs and repeats stay."""
    return groups.select("searchId", "groupName", "datetime")


def staging_rejects(searches: DataFrame, clicks: DataFrame, custom_events: DataFrame) -> DataFrame:
    """Rows kept and dropped by staging, per raw event log (always three rows).

    Each log is reduced to one row by a global aggregate (partial counts per task, one
    tiny final merge), so the cost is one pass over two columns of each log.
    """
    parts = []
    for source, df in (
        ("search_log", searches),
        ("click_log", clicks),
        ("custom_event_log", custom_events),
    ):
        kept = staged_condition(source)
        parts.append(
            df.agg(
                F.count_if(kept).cast("bigint").alias("kept"),
                F.count_if(~kept).cast("bigint").alias("dropped"),
            ).select(F.lit(source).alias("source"), "kept", "dropped")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
