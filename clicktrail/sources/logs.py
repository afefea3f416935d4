"""Reading the raw logs.

Each raw table is a Parquet dataset named after the table under one root folder
(``<root>/search_log.parquet`` and so on).  Reads are lazy, so Catalyst prunes columns and
pushes filters into the Parquet scan of whatever model consumes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktrail.schemas import column_names

RAW_TABLES = (
    "search_log",
    "click_log",
    "custom_event_log",
    "search_keywords",
    "search_groups",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table, with its columns in export order."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*column_names(name)) if name in RAW_TABLES else df


@dataclass(frozen=True)
class RawLogs:
    """The five raw logs a model build reads."""

    searches: DataFrame
    clicks: DataFrame
    custom_events: DataFrame
    keywords: DataFrame
    groups: DataFrame

    def where_time(self, condition) -> "RawLogs":
        """The same logs restricted by a predicate on their ``datetime`` column."""
        return RawLogs(*(df.where(condition) for df in self.frames()))

    def frames(self) -> tuple[DataFrame, ...]:
        return (self.searches, self.clicks, self.custom_events, self.keywords, self.groups)


def read_logs(spark: SparkSession, root: str) -> RawLogs:
    return RawLogs(
        searches=read_table(spark, root, "search_log"),
        clicks=read_table(spark, root, "click_log"),
        custom_events=read_table(spark, root, "custom_event_log"),
        keywords=read_table(spark, root, "search_keywords"),
        groups=read_table(spark, root, "search_groups"),
    )
