"""Streaming upkeep of visits with clicks, keyword summary, daily traffic, user
engagement, the visit timeline, and per-object CSV loads."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktrail.incremental.keywords import merge_keywords_summary
from clicktrail.incremental.search_clicks import merge_daily_traffic, merge_user_engagement
from clicktrail.incremental.timeline import merge_timeline_events
from clicktrail.operators.staging import staged_condition
from clicktrail.operators.timeline import event_stream
from clicktrail.plans.load import load_raw_files
from clicktrail.schemas import schema
from clicktrail.sources.landing import csv_objects, table_name_of


def log_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of one raw log arriving in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer: DataStreamWriter, checkpoint: str, once: bool) -> StreamingQuery:
    """Start with a checkpoint; ``once`` processes what has arrived and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def keep_visits_with_clicks(
    clicks: DataFrame, output: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Append each visit with a click to ``output`` once, on its first such click.

    The streaming de-duplication keeps the visits seen so far in the state store; the
    file sink with the checkpoint makes restarts emit no visit twice.
    """
    visit = F.col("visitId")
    visits = clicks.where(visit.isNotNull() & (visit != "")).select(visit).dropDuplicates(["visitId"])
    sink = visits.writeStream.outputMode("append").format("parquet").option("path", output)
    return _run(sink, checkpoint, once)


def _for_each_batch(stream: DataFrame, checkpoint: str, once: bool, apply) -> StreamingQuery:
    """Call ``apply(batch, batch_id)`` for each micro-batch.

    Every stream counts its batches from 0, so the number given on starts with a hash of the
    stream's identity.  That identity lives in the checkpoint: a restart from it repeats a batch
    under its old number, while a stream with a new checkpoint never reuses the number of a
    batch that an earlier stream, or an initial load, brought into the same table.
    """
    def numbered(batch: DataFrame, epoch_id: int) -> None:
        identity = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        stream_number = int(hashlib.sha256(identity.encode()).hexdigest()[:9], 16) + 1
        apply(batch, (stream_number << 26) + epoch_id)

    return _run(stream.writeStream.foreachBatch(numbered), checkpoint, once)


def keep_keywords_summary(
    spark: SparkSession, keywords: DataFrame, table: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Upsert every micro-batch of keyword rows into the keyword summary at ``table``."""
    return _for_each_batch(
        keywords, checkpoint, once, lambda batch, bid: merge_keywords_summary(spark, table, batch, bid)
    )


def search_click_stream(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Searches and clicks as one stream of the facts the distinct-count marts need."""
    text, ts = "string", "timestamp_ntz"
    search_rows = searches.select(
        F.lit("search").alias("kind"), "id", "datetime", "userId",
        F.lit(None).cast(text).alias("clickId"), F.lit(None).cast(text).alias("searchId"),
        F.lit(None).cast(text).alias("visitorId"),
    )
    click_rows = clicks.select(
        F.lit("click").alias("kind"), F.lit(None).cast(text).alias("id"),
        F.col("datetime").cast(ts), F.lit(None).cast(text).alias("userId"),
        "clickId", "searchId", "visitorId",
    )
    return search_rows.unionByName(click_rows)


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    return batch.where(F.col("kind") == "search"), batch.where(F.col("kind") == "click")


def keep_daily_traffic(
    spark: SparkSession, searches: DataFrame, clicks: DataFrame, table: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Keep exact daily distinct users, searches, clicks and clicking visitors at ``table``."""
    return _for_each_batch(
        search_click_stream(searches, clicks),
        checkpoint,
        once,
        lambda batch, bid: merge_daily_traffic(spark, table, *_split(batch), bid),
    )


def keep_user_engagement(
    spark: SparkSession, searches: DataFrame, clicks: DataFrame, table: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Keep exact per-user engagement at ``table``."""
    return _for_each_batch(
        search_click_stream(searches, clicks),
        checkpoint,
        once,
        lambda batch, bid: merge_user_engagement(spark, table, *_split(batch), bid),
    )


def keep_visit_timeline(
    spark: SparkSession,
    searches: DataFrame,
    clicks: DataFrame,
    custom_events: DataFrame,
    table: str,
    checkpoint: str,
    once: bool = False,
) -> StreamingQuery:
    """Keep the staged visit timeline at ``table``; late events renumber their visit."""
    events = event_stream(
        searches.where(staged_condition("search_log")),
        clicks.where(staged_condition("click_log")),
        custom_events.where(staged_condition("custom_event_log")),
    )
    return _for_each_batch(
        events, checkpoint, once, lambda batch, bid: merge_timeline_events(spark, table, batch, bid)
    )


LOAD_REPORT_COLUMNS = ["table_name", "object_key", "rows", "columns", "status"]


def _load_batch(spark: SparkSession, objects: DataFrame, warehouse: str, report: str,
                prefix: str, batch_id: int) -> None:
    """Load one micro-batch of landing objects; report each CSV object's outcome.

    Objects whose table name an earlier object took (an earlier batch, or earlier in this
    batch's arrival order) are reported as collisions and not loaded.  An object without a
    header is reported as ``empty``; it takes no table name.  Table loads overwrite and the
    report partition of the batch is replaced, so re-running a batch gives the same tables and
    report.
    """
    arriving = csv_objects(objects, prefix).withColumn("arrival", F.monotonically_increasing_id())
    named = arriving.withColumn("table_name", table_name_of(F.col("object_key"))).withColumn(
        "is_empty", ~F.coalesce(F.col("body"), F.lit("")).rlike(r"[^\r\n]|\r(?!\n)"))
    by_arrival = Window.partitionBy("table_name").orderBy("is_empty", "arrival")
    first_in_batch = F.row_number().over(by_arrival) == 1
    named = named.withColumn("first_in_batch", first_in_batch)
    try:
        earlier = spark.read.parquet(report).where(
            (F.col("batch_id") != batch_id) & (F.col("status") == "loaded")
        ).select(F.col("table_name").alias("taken"))
    except AnalysisException:
        earlier = spark.createDataFrame([], "taken string")
    candidates = named.join(earlier, F.col("table_name") == F.col("taken"), "left_anti")
    loadable = candidates.where("first_in_batch AND NOT is_empty AND table_name <> ''").select("object_key", "last_modified", "size_bytes", "body")
    loaded = load_raw_files(spark, loadable, warehouse, prefix).withColumn("status", F.lit("loaded"))
    colliding = named.join(loadable.select("object_key"), "object_key", "left_anti").select(
        "table_name", "object_key",
        F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("bigint").alias("columns"),
        F.when(F.col("table_name") == "", "unnamed").when(F.col("is_empty"), "empty")
        .otherwise("collision").alias("status"),
    )
    outcome = loaded.select(*LOAD_REPORT_COLUMNS).unionByName(colliding).withColumn(
        "batch_id", F.lit(batch_id).cast("bigint")
    )
    outcome.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id"
    ).parquet(report)


def keep_loading_csv_objects(
    spark: SparkSession,
    landing: DataFrame,
    warehouse: str,
    report: str,
    checkpoint: str,
    prefix: str = "",
    once: bool = False,
) -> StreamingQuery:
    """Load CSV objects into ``<warehouse>/<table>`` as they arrive; outcomes go to ``report``."""
    return _for_each_batch(
        landing,
        checkpoint,
        once,
        lambda batch, bid: _load_batch(spark, batch, warehouse, report, prefix, bid),
    )


def read_load_report(spark: SparkSession, report: str) -> DataFrame:
    return spark.read.parquet(report).select(*LOAD_REPORT_COLUMNS)
