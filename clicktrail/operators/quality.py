"""Data-quality views over the logs: quarantined clicks and JSON payload profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.json import json_object_entries

# Payload columns of the three event logs, in the order they are reported.
PAYLOAD_COLUMNS = (
    ("search_log", "searchCustomData"),
    ("search_log", "customDatas"),
    ("click_log", "customDatas"),
    ("click_log", "clickCustomData"),
    ("custom_event_log", "customDatas"),
    ("custom_event_log", "customEventCustomData"),
)


def orphan_clicks(stg_clicks: DataFrame, stg_searches: DataFrame) -> DataFrame:
    """Staged clicks that cannot reach the search fact table, with the reason.

    ``no_search_id`` when the click names no search, ``unknown_search`` when no staged
    search has that id.  The lookup is an anti-join against the distinct staged ids.
    """
    clicks = stg_clicks.select("clickId", "searchId", "datetime", "visitId")
    no_id = clicks.where(F.col("searchId").isNull()).withColumn("reason", F.lit("no_search_id"))
    known = stg_searches.select(F.col("id").alias("known_id")).distinct()
    unknown = (
        clicks.where(F.col("searchId").isNotNull())
        .join(known, F.col("searchId") == F.col("known_id"), "left_anti")
        .withColumn("reason", F.lit("unknown_search"))
    )
    return no_id.unionByName(unknown)


def json_key_coverage(searches: DataFrame, clicks: DataFrame, custom_events: DataFrame) -> DataFrame:
    """Which top-level keys occur in each payload column, and how often with a value.

    Only payloads that parse as a JSON object count.  Each payload is parsed once into a
    key -> value map.  Its distinct keys are exploded together with one NULL marker per
    object, and everything is counted in one grouped aggregate with map-side partial
    aggregation, so the shuffle carries one row per (column, key) per task.  The marker
    rows give each column's object count, which a window over the small aggregated result
    puts on every key row.
    """
    logs = {"search_log": searches, "click_log": clicks, "custom_event_log": custom_events}
    frames = [
        logs[table].select(
            F.lit(table).alias("source_table"),
            F.lit(column).alias("payload_column"),
            json_object_entries(column).alias("entries"),
        )
        for table, column in PAYLOAD_COLUMNS
    ]
    payloads = frames[0]
    for frame in frames[1:]:
        payloads = payloads.unionByName(frame)
    marker = F.array(F.lit(None).cast("string"))
    keys = (
        payloads.where(F.col("entries").isNotNull())
        .select(
            "source_table",
            "payload_column",
            "entries",
            F.explode(F.concat(marker, F.array_distinct(F.map_keys("entries")))).alias("json_key"),
        )
        .select(
            "source_table",
            "payload_column",
            "json_key",
            F.when(F.col("json_key").isNotNull(), F.element_at("entries", F.col("json_key")))
            .isNotNull()
            .alias("has_value"),
        )
    )
    counted = keys.groupBy("source_table", "payload_column", "json_key").agg(
        F.count(F.lit(1)).alias("rows_with_key"),
        F.count_if("has_value").cast("bigint").alias("rows_with_value"),
    )
    per_column = Window.partitionBy("source_table", "payload_column")
    return (
        counted.withColumn(
            "object_rows",
            F.max(F.when(F.col("json_key").isNull(), F.col("rows_with_key"))).over(per_column),
        )
        .where(F.col("json_key").isNotNull())
        .select(
            "source_table",
            "payload_column",
            "json_key",
            "rows_with_key",
            "rows_with_value",
            "object_rows",
        )
    )
