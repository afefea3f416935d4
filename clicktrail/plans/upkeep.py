"""Rewriting the raw logs: one row for each event, and the erasure of users.

Both read the logs and write new tables beside them.  The logs themselves stay as they are, so a
run that stopped halfway is simply repeated and leaves the same tables as one full run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators.marts import left_join_skipping_null_keys
from clicktrail.operators.staging import ID_COLUMNS
from clicktrail.session import fresh_folder
from clicktrail.sources.logs import RawLogs, table_path

LOG_NAMES = ("search_log", "click_log", "custom_event_log", "search_keywords", "search_groups")


def one_row_per_event(log: DataFrame, id_column: str) -> DataFrame:
    """Per id: the whole ``row`` with the latest time, its ``copies`` and distinct ``versions``.

    Rows without an id are rows of their own.  Each task first reduces its own rows, so an event
    that was sent very often is a few rows in the shuffle.
    """
    # NULLs leave no trace in a hash, so which columns are NULL is hashed too.
    content = F.xxhash64(*log.columns, *(F.col(c).isNull() for c in log.columns))
    rows = log.select(F.col(id_column).alias("event_id"), F.struct(*log.columns).alias("row"), content.alias("version"))
    # One grouping, so whole rows are shuffled once; only the hashes of an event's versions are
    # gathered.  The struct around the time lets rows without one take part, as the earliest.
    return rows.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.max_by("row", F.struct("row.datetime", "version")).alias("row"),
        F.count(F.lit(1)).alias("copies"), F.size(F.collect_set("version")).cast("long").alias("versions"))


def deduplicate_logs(spark: SparkSession, logs: RawLogs, target: str) -> DataFrame:
    """Write the three event logs to ``target`` with one row per id; rows without an id stay.

    Returns one row per event: ``source, event_id, datetime, copies, versions``.  Cleaning the
    written logs again changes nothing.
    """
    reports = []
    for name, log in zip(LOG_NAMES, logs.frames()[:3], strict=False):
        id_column = ID_COLUMNS[name]
        stored = fresh_folder(spark, f"events-{name}")
        one_row_per_event(log, id_column).write.parquet(stored)
        events = spark.read.parquet(stored)
        cleaned = events.select("row.*").unionByName(log.where(F.col(id_column).isNull()))
        cleaned.write.mode("overwrite").parquet(table_path(target, name))
        reports.append(events.select(
            F.lit(name).alias("source"), "event_id", F.col("row.datetime").alias("datetime"), "copies", "versions"))
    return reduce(DataFrame.unionByName, reports)


def erase_users(spark: SparkSession, logs: RawLogs, users: DataFrame, target: str) -> DataFrame:
    """Write the five logs to ``target`` without the ``users (user_id)`` and their searches.

    Erased are the events of these users and everything that refers to one of their searches:
    clicks, keywords and groups, and custom events that followed it, whoever caused them.  Ids
    are compared as exact text.  Returns ``table_name, erased, kept`` for each log.
    """
    # Stored, so that Spark knows the size of the list: it sends a list of a few MB to all tasks
    # and does not shuffle the logs by user.
    requests = fresh_folder(spark, "erased-users")
    users.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("erased_user")).distinct().write.parquet(
        requests)
    listed = spark.read.parquet(requests).withColumn("by_user", F.lit(True))
    # The ids are stored once; four of the logs are compared with them.
    folder = fresh_folder(spark, "erased-searches")
    logs.searches.join(listed, F.col("userId") == F.col("erased_user"), "left_semi").where(
        F.col("id").isNotNull()).select(F.col("id").alias("erased_search")).distinct().write.parquet(folder)
    searches = spark.read.parquet(folder).withColumn("by_search", F.lit(True))

    references = {"click_log": "searchId", "custom_event_log": "lastSearchId",
                  "search_keywords": "searchId", "search_groups": "searchId"}
    report = []
    for name, log in zip(LOG_NAMES, logs.frames(), strict=True):
        kept = log
        if "userId" in log.columns:
            kept = left_join_skipping_null_keys(kept, listed, "userId", "erased_user").where(
                "by_user is null").select(*log.columns)
        if name in references:
            kept = left_join_skipping_null_keys(kept, searches, references[name], "erased_search").where(
                "by_search is null").select(*log.columns)
        path = table_path(target, name)
        kept.write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).count()
        report.append((name, log.count() - rows, rows))
    return spark.createDataFrame(report, "table_name string, erased bigint, kept bigint")
