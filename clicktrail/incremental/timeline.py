"""Keep the visit timeline current as new raw events arrive.

A batch is staged, and every visit receiving a batch event is rebuilt: its stored events
plus the new ones are sequenced again, renumbering the visit and recomputing its gaps.
Visits without new events keep their stored rows.  Stored rows carry the id of the batch
that brought them, so a rerun of a batch first drops that batch's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.incremental.storage import (
    bucket_of,
    has_buckets,
    is_applied,
    mark_applied,
    read_buckets,
    replace_buckets,
    start_batch,
    touched_buckets,
)
from clicktrail.operators import staging
from clicktrail.operators.timeline import TIMELINE_COLUMNS, event_stream, sequence_events

DEFAULT_BUCKETS = 64
# Given to every read, since a table without rows has no file to take it from.
TIMELINE_SCHEMA = (
    "visit_id string, sequence_number bigint, datetime timestamp_ntz, event_type string, event_id string, "
    "event_details string, time_diff_ms bigint")


def read_timeline(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TIMELINE_SCHEMA).parquet(path).select(*TIMELINE_COLUMNS)


def _staged_events(searches: DataFrame, clicks: DataFrame, custom_events: DataFrame, batch_id: int) -> DataFrame:
    events = event_stream(
        staging.stg_searches(searches),
        staging.stg_clicks(clicks),
        staging.stg_custom_events(custom_events),
    )
    return events.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def _stored(sequenced: DataFrame, buckets: int) -> DataFrame:
    return sequenced.withColumnRenamed("visit", "visit_id").select(
        *TIMELINE_COLUMNS, "batch_id", bucket_of("visit_id", buckets=buckets).alias("bucket")
    )


def initialize_timeline(
    spark: SparkSession,
    path: str,
    searches: DataFrame,
    clicks: DataFrame,
    custom_events: DataFrame,
    batch_id: int = 0,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write the timeline of an initial load of raw logs as batch ``batch_id``."""
    events = _staged_events(searches, clicks, custom_events, batch_id)
    _stored(sequence_events(events, carry=("batch_id",)), buckets).write.mode(
        "overwrite"
    ).partitionBy("bucket").parquet(path)
    start_batch(spark, path, batch_id, buckets)
    mark_applied(spark, path, batch_id)
    return read_timeline(spark, path)


def merge_timeline(
    spark: SparkSession,
    path: str,
    searches: DataFrame,
    clicks: DataFrame,
    custom_events: DataFrame,
    batch_id: int,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge a batch of raw logs into the timeline at ``path``; returns the table."""
    events = event_stream(
        staging.stg_searches(searches),
        staging.stg_clicks(clicks),
        staging.stg_custom_events(custom_events),
    )
    return merge_timeline_events(spark, path, events, batch_id, buckets)


def merge_timeline_events(
    spark: SparkSession, path: str, events: DataFrame, batch_id: int, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Merge already staged events (``visit, datetime, event_type, event_id,
    event_details``) into the timeline at ``path``; an empty folder starts a new table."""
    if is_applied(spark, path, batch_id):
        return read_timeline(spark, path)
    start_batch(spark, path, batch_id, buckets)
    new_events = events.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn(
        "bucket", bucket_of("visit", buckets=buckets)
    )
    touched = touched_buckets(new_events)
    if touched and not has_buckets(spark, path):
        resequenced = sequence_events(new_events.drop("bucket"), carry=("batch_id",))
        replace_buckets(spark, _stored(resequenced, buckets), path, "timeline-merge")
    elif touched:
        stored = read_buckets(spark, path, touched).where(F.col("batch_id") != batch_id)
        visits = new_events.select(F.col("visit").alias("touched_visit")).distinct()
        is_touched = F.col("visit_id") == F.col("touched_visit")
        kept = stored.join(visits, is_touched, "left_anti")
        reopened = stored.join(visits, is_touched, "left_semi").select(
            F.col("visit_id").alias("visit"),
            "datetime",
            "event_type",
            "event_id",
            "event_details",
            "batch_id",
        )
        resequenced = sequence_events(
            reopened.unionByName(new_events.drop("bucket")), carry=("batch_id",)
        )
        replace_buckets(
            spark,
            kept.select(*TIMELINE_COLUMNS, "batch_id", "bucket").unionByName(_stored(resequenced, buckets)),
            path,
            "timeline-merge",
        )
    mark_applied(spark, path, batch_id)
    return read_timeline(spark, path)
