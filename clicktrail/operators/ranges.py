"""Ordered rows in stored ranges of about equal size, and ranks without a global order.

A window over one key sorts all rows of the key in one task.  Where one key may hold a large
share of all rows, the ordered rows are cut into ranges instead, wherever keys begin and end:
windows then run within a range, and a small table with one row for each key and range carries
values across the borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.session import fresh_folder


def stored_ranges(rows: DataFrame, order: list[Column], ranges: int | None = None) -> DataFrame:
    """``rows`` with the number of their ``range``; ranges ascend in ``order``.

    The ranges are stored, so a retried task finds the borders that its neighbours saw.
    ``ranges`` is their number, by default that of shuffle partitions.
    """
    folder = fresh_folder(rows.sparkSession, "ranges")
    numbered = rows.withColumn("read_order", F.monotonically_increasing_id())
    cut = numbered.repartitionByRange(*([ranges] if ranges else []), *order, "read_order")
    cut.drop("read_order").withColumn("range", F.spark_partition_id()).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def top_by_dense_rank(scored: DataFrame, score: str, n: int, within: tuple[str, ...] = ()) -> DataFrame:
    """Rows with one of the ``n`` highest distinct scores, ties kept, and their dense rank ``rnk``.

    ``within`` names columns, never NULL, that each have a ranking of their own.  Only distinct
    scores are ordered, so a score that most rows share costs no more than a rare one.
    """
    ranking = Window.partitionBy(*within).orderBy(F.desc(score))
    levels = scored.select(*within, score).distinct().withColumn("rnk", F.dense_rank().over(ranking).cast("bigint"))
    # At most n rows for each ranking.
    return scored.join(F.broadcast(levels.where(F.col("rnk") <= n)), [*within, score])
