"""Bucketed Parquet tables with an applied-batch log.

A table lives in one folder, partitioned by ``bucket`` (a hash of its key).  Next to the
data, ``_batches/batch_id=<n>`` records the batches merged so far; folders starting with
``_`` are invisible to Spark's readers of the table itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.session import fresh_folder


def bucket_of(*keys: str, buckets: int) -> Column:
    """Stable hash bucket of a key (NULL keys hash like any value)."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def has_buckets(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` holds any bucket partition yet."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/bucket=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def batch_log(path: str) -> str:
    return f"{path.rstrip('/')}/_batches"


def is_applied(spark: SparkSession, path: str, batch_id: int) -> bool:
    return path_exists(spark, f"{batch_log(path)}/batch_id={batch_id}")


def mark_applied(spark: SparkSession, path: str, batch_id: int) -> None:
    spark.range(1).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), F.current_timestamp().alias("applied_at")
    ).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(batch_log(path))


def start_batch(spark: SparkSession, path: str, batch_id: int, buckets: int) -> None:
    """Note that a batch is about to change the table, in so many buckets.

    Raises ``ValueError`` if another batch stopped midway, which must be run again first, or
    if the table has another number of buckets.
    """
    note = f"{path.rstrip('/')}/_started"
    last = spark.read.parquet(note).first() if path_exists(spark, note) else None
    if last and last.buckets != buckets:
        raise ValueError(f"the table at {path} has {last.buckets} buckets, not {buckets}")
    if last and last.batch_id != batch_id and not is_applied(spark, path, last.batch_id):
        raise ValueError(f"batch {last.batch_id} stopped midway: run it again before batch {batch_id}")
    spark.range(1).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(buckets).alias("buckets")
    ).write.mode("overwrite").parquet(note)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_column
    ).parquet(path)


def replace_buckets(spark: SparkSession, new_rows: DataFrame, path: str, purpose: str) -> None:
    """Rewrite the buckets present in ``new_rows`` (which may read the table itself).

    The rows are first written to a fresh folder under the checkpoint root; this cuts the
    lineage to the table being replaced, so no plan overwrites what it reads.
    """
    staging = fresh_folder(spark, purpose)
    new_rows.write.mode("overwrite").parquet(staging)
    overwrite_partitions(spark.read.parquet(staging), path, "bucket")


def touched_buckets(batch: DataFrame) -> list[int]:
    """Buckets a batch touches (at most the bucket count; used to prune the table scan)."""
    return sorted(r.bucket for r in batch.select("bucket").distinct().collect())


def read_buckets(spark: SparkSession, path: str, buckets: list[int]) -> DataFrame:
    return spark.read.parquet(path).where(F.col("bucket").isin(buckets))
