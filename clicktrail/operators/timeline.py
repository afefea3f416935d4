"""Visit timelines: events of a visit in order, numbered, with the gap to the previous one.

Searches, clicks and custom events that carry a visit id are stacked into one event
stream (``event_type``, ``event_id``, ``event_details``).  Within a visit, events are
ordered by ``datetime, event_type, event_id, event_details`` ascending with NULLs last
(strings compare by UTF-8 bytes), so at equal times a click precedes a custom event,
which precedes a search.

A single visit can be enormous (a monitoring bot runs one visit through the whole history,
much of it within seconds), and a plain window over the visit would sort all of it in one
task.  ``sequence_events`` therefore cuts the ordered events into ranges of about equal row
counts, wherever visits or moments begin and end.  Each range numbers its own rows; a small
table with the row count and last time of every visit in every range shifts these numbers
and supplies the previous time across borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.timestamps import millis_between
from clicktrail.session import fresh_folder

TIMELINE_COLUMNS = [
    "visit_id",
    "sequence_number",
    "datetime",
    "event_type",
    "event_id",
    "event_details",
    "time_diff_ms",
]


def event_stream(searches: DataFrame, clicks: DataFrame, custom_events: DataFrame) -> DataFrame:
    """Stack the three logs as ``visit, datetime, event_type, event_id, event_details``.

    The callers decide which rows enter (staged or raw); rows without a visit id never do.
    ``concat`` yields NULL details when a part is NULL, as intended.
    """
    search_events = searches.select(
        F.col("visitId").alias("visit"),
        "datetime",
        F.lit("search").alias("event_type"),
        F.col("id").alias("event_id"),
        F.col("queryExpression").alias("event_details"),
    )
    click_events = clicks.select(
        F.col("visitId").alias("visit"),
        "datetime",
        F.lit("click").alias("event_type"),
        F.col("clickId").alias("event_id"),
        F.concat(F.lit("Clicked: "), F.coalesce("documentTitle", "documentUrl")).alias(
            "event_details"
        ),
    )
    custom = custom_events.select(
        F.col("visitId").alias("visit"),
        "datetime",
        F.lit("custom_event").alias("event_type"),
        F.col("customEventId").alias("event_id"),
        F.concat("eventType", F.lit(": "), F.coalesce("eventValue", F.lit(""))).alias(
            "event_details"
        ),
    )
    return (
        search_events.unionByName(click_events)
        .unionByName(custom)
        .where(F.col("visit").isNotNull())
    )


def _event_order() -> list[Column]:
    return [
        F.col("datetime").asc_nulls_last(),
        F.col("event_type").asc_nulls_last(),
        F.col("event_id").asc_nulls_last(),
        F.col("event_details").asc_nulls_last(),
    ]


def _gap(seq: Column, current: Column, previous: Column) -> Column:
    """0 for the first event or after an event without time; NULL for an untimed event
    after a timed one; otherwise the difference in milliseconds."""
    return (
        F.when(seq == 1, F.lit(0))
        .when(previous.isNull(), F.lit(0))
        .otherwise(millis_between(previous, current))
        .cast("bigint")
    )


def sequence_events(events: DataFrame, ranges: int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Number the events of each visit and compute the gap to the previous event.

    ``events`` has ``visit, datetime, event_type, event_id, event_details`` (plus any
    ``carry`` columns, passed through).  Returns the same rows with ``sequence_number``
    (1..N per visit) and ``time_diff_ms``.

    The events are stored by range first: a retried task then finds the borders that its
    neighbours saw.  ``ranges`` is their number, by default that of shuffle partitions.
    """
    spark = events.sparkSession
    # Equal events may be cut apart too, by the order in which they were read.
    order = [F.col("visit"), *_event_order(), F.col("read_order")]
    numbered = events.withColumn("read_order", F.monotonically_increasing_id())
    cut = numbered.repartitionByRange(ranges, *order) if ranges else numbered.repartitionByRange(*order)
    folder = fresh_folder(spark, "event-ranges")
    cut.drop("read_order").withColumn("range", F.spark_partition_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)

    in_range = Window.partitionBy("range", "visit").orderBy(*_event_order())
    local = stored.withColumn("local_number", F.row_number().over(in_range)).withColumn(
        "local_previous", F.lag("datetime").over(in_range))

    # Events without a time come last, so a range that has one ends without a time.
    all_timed = F.count("datetime") == F.count(F.lit(1))
    earlier = Window.partitionBy("visit").orderBy("range")
    offsets = stored.groupBy("range", "visit").agg(
        F.count(F.lit(1)).alias("rows"), F.when(all_timed, F.max("datetime")).alias("last_time")
    ).select(
        "range",
        "visit",
        (F.sum("rows").over(earlier) - F.col("rows")).alias("offset"),
        F.lag("last_time").over(earlier).alias("range_previous"),
    )

    number = F.col("local_number") + F.col("offset")
    previous = F.when(F.col("local_number") == 1, F.col("range_previous")).otherwise(F.col("local_previous"))
    return local.join(offsets, ["range", "visit"]).select(
        "visit",
        number.alias("sequence_number"),
        "datetime",
        "event_type",
        "event_id",
        "event_details",
        _gap(number, F.col("datetime"), previous).alias("time_diff_ms"),
        *carry,
    )


def int_all_events_union(
    stg_searches: DataFrame,
    stg_clicks: DataFrame,
    stg_custom_events: DataFrame,
    ranges: int | None = None,
) -> DataFrame:
    """Timeline of the staged events that have a visit id (``''`` is a visit)."""
    events = event_stream(stg_searches, stg_clicks, stg_custom_events)
    sequenced = sequence_events(events, ranges)
    return sequenced.withColumnRenamed("visit", "visit_id").select(*TIMELINE_COLUMNS)


def mart_all_events(timeline: DataFrame) -> DataFrame:
    """The timeline ordered by visit and sequence number, for reporting."""
    return timeline.select(*TIMELINE_COLUMNS).orderBy("visit_id", "sequence_number")


def visit_timeline(
    searches: DataFrame,
    clicks: DataFrame,
    custom_events: DataFrame,
    ranges: int | None = None,
) -> DataFrame:
    """Timeline over the raw logs: rows without id or time stay (and sort last)."""
    events = event_stream(searches, clicks, custom_events)
    sequenced = sequence_events(events, ranges)
    return sequenced.select(
        F.col("visit").alias("visitId"), *TIMELINE_COLUMNS[1:]
    ).orderBy("visitId", "sequence_number")


def visit_summary(timeline: DataFrame) -> DataFrame:
    """Per visit: event counts by kind, first and last time and duration in ms.

    A plain aggregate with map-side partial aggregation, so a huge visit costs one
    partial row per task rather than one overloaded task.
    """
    kind = F.col("event_type")
    return timeline.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(kind == "search").cast("bigint").alias("searches"),
        F.count_if(kind == "click").cast("bigint").alias("clicks"),
        F.count_if(kind == "custom_event").cast("bigint").alias("custom_events"),
        F.min("datetime").alias("first_event"),
        F.max("datetime").alias("last_event"),
    ).select(
        "visit_id",
        "events",
        "searches",
        "clicks",
        "custom_events",
        "first_event",
        "last_event",
        millis_between(F.col("first_event"), F.col("last_event")).cast("bigint").alias(
            "duration_ms"
        ),
    )
