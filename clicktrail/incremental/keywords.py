"""Keep the keyword summary current without rescanning earlier keyword rows.

A batch is summarised per keyword and combined with the stored summary rows of the same
keywords: occurrences add up and the first and last sighting widen.  Each stored row
remembers the last batch merged into it, so a rerun of a batch skips the rows it already
reached (a bucket partition is replaced as a whole, so its rows are all old or all new).
Batches may come in any order, but one that stopped midway must be finished first.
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
from clicktrail.operators.marts import mart_keywords_summary
from clicktrail.operators.staging import stg_keywords

SUMMARY_COLUMNS = ["keyword", "total_occurrences", "first_seen", "last_seen"]
# Given to every read, since a table without rows has no file to take it from.
SUMMARY_SCHEMA = "keyword string, total_occurrences bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
DEFAULT_BUCKETS = 16


def read_keywords_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(*SUMMARY_COLUMNS)


def _summarised(keywords: DataFrame, batch_id: int, buckets: int) -> DataFrame:
    return mart_keywords_summary(stg_keywords(keywords)).select(
        *SUMMARY_COLUMNS,
        F.lit(batch_id).cast("bigint").alias("last_batch_id"),
        bucket_of("keyword", buckets=buckets).alias("bucket"),
    )


def initialize_keywords_summary(
    spark: SparkSession, path: str, keywords: DataFrame, batch_id: int = 0, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Write the summary of an initial load of raw keyword rows as batch ``batch_id``."""
    _summarised(keywords, batch_id, buckets).write.mode("overwrite").partitionBy("bucket").parquet(path)
    start_batch(spark, path, batch_id, buckets)
    mark_applied(spark, path, batch_id)
    return read_keywords_summary(spark, path)


def merge_keywords_summary(
    spark: SparkSession, path: str, keywords: DataFrame, batch_id: int, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Upsert a batch of raw keyword rows into the summary at ``path``; returns the table.

    An empty folder starts a new table.
    """
    if is_applied(spark, path, batch_id):
        return read_keywords_summary(spark, path)
    start_batch(spark, path, batch_id, buckets)
    batch = _summarised(keywords, batch_id, buckets)
    touched = touched_buckets(batch)
    if touched and not has_buckets(spark, path):
        replace_buckets(spark, batch, path, "keywords-merge")
    elif touched:
        old = read_buckets(spark, path, touched).alias("old")
        new = batch.alias("new")
        merged = old.join(
            new, F.col("old.keyword").eqNullSafe(F.col("new.keyword")), "full_outer"
        )
        already = F.coalesce(F.col("old.last_batch_id") == F.lit(batch_id), F.lit(False))
        has_new = F.col("new.bucket").isNotNull() & ~already

        def pick(old_value, merged_value):
            return F.when(has_new, merged_value).otherwise(old_value)

        rows = merged.select(
            F.coalesce(F.col("old.keyword"), F.col("new.keyword")).alias("keyword"),
            pick(
                F.col("old.total_occurrences"),
                F.coalesce(F.col("old.total_occurrences"), F.lit(0)) + F.col("new.total_occurrences"),
            ).alias("total_occurrences"),
            pick(F.col("old.first_seen"), F.least("old.first_seen", "new.first_seen")).alias("first_seen"),
            pick(F.col("old.last_seen"), F.greatest("old.last_seen", "new.last_seen")).alias("last_seen"),
            pick(F.col("old.last_batch_id"), F.lit(batch_id).cast("bigint")).alias("last_batch_id"),
            F.coalesce(F.col("old.bucket"), F.col("new.bucket")).alias("bucket"),
        )
        replace_buckets(spark, rows, path, "keywords-merge")
    mark_applied(spark, path, batch_id)
    return read_keywords_summary(spark, path)
