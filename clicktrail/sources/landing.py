"""CSV exports landing in an object store, as a table of objects.

``landing_objects`` holds one row per stored object: ``object_key``, ``last_modified``,
``size_bytes`` and the whole file text in ``body``.  (For CSV files sitting in a file
system or bucket, ``read_landing_files`` builds the same table with Spark's ``binaryFile``
source.)

A CSV object is one whose key starts with the prefix and ends in lower-case ``.csv``; its
table name is the key's last ``/`` segment with every ``.csv`` removed, lower-cased.

Bodies are split into records by Python's ``csv`` module inside a UDF, one object per row: quoted cells may hold commas, line breaks and doubled quotes, which
no line-oriented splitter gets right, and one object is bounded by its file size.  All
later steps (null tokens, datetime detection, typing) are Spark expressions over the
resulting cells.
"""

from __future__ import annotations

import csv
import io
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Ship the record splitter to Python workers by value, so executors need no install of
# this package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_COLUMNS = ["object_key", "record_number", "column_position", "column_name", "value"]


def table_name_of(key: Column) -> Column:
    """Last ``/`` segment of the key, every ``.csv`` removed, lower-cased."""
    return F.lower(F.replace(F.substring_index(key, "/", -1), F.lit(".csv"), F.lit("")))


def csv_objects(landing: DataFrame, prefix: str = "") -> DataFrame:
    """Landing rows that are CSV objects under ``prefix`` (case-sensitive ``.csv`` ending)."""
    key = F.col("object_key")
    return landing.where(key.startswith(prefix) & key.endswith(".csv"))


def discover_csv_objects(landing: DataFrame, prefix: str = "") -> DataFrame:
    """``path`` and target ``table_name`` of every CSV object under ``prefix``."""
    return csv_objects(landing, prefix).select(
        F.col("object_key").alias("path"), table_name_of(F.col("object_key")).alias("table_name")
    )


def colliding_table_names(discovered: DataFrame) -> DataFrame:
    """Table names that more than one discovered object maps to."""
    return discovered.groupBy("table_name").agg(F.count(F.lit(1)).alias("objects")).where(
        F.col("objects") > 1
    )


LONE_RETURN = re.compile(r"\r(?!\n)")


def split_records(body: str | None) -> list[list[str]] | None:
    """Records of one body; cells may have any length, and a lone carriage return is data."""
    if body is None:
        return None
    csv.field_size_limit(2**31 - 1)
    if not LONE_RETURN.search(body):
        return [record for record in csv.reader(io.StringIO(body, newline="")) if record]
    stand_in = next(chr(c) for c in range(0xE000, 0xF8FF) if chr(c) not in body)
    reader = csv.reader(io.StringIO(LONE_RETURN.sub(stand_in, body), newline=""))
    return [[cell.replace(stand_in, "\r") for cell in record] for record in reader if record]


#: Records of each CSV body (header first); empty lines are skipped.  A plain UDF gets a hundred
#: bodies at a time, where an Arrow batch of whole files could fill a worker's memory.  Marked so
#: that Spark never evaluates it twice for one body.
split_csv_records = F.udf(split_records, ArrayType(ArrayType(StringType())), useArrow=False).asNondeterministic()


def parse_csv_objects(objects: DataFrame) -> DataFrame:
    """One row per object: ``object_key``, ``header`` and ``records`` (data records)."""
    parsed = objects.select("object_key", split_csv_records("body").alias("all_records"))
    return parsed.select(
        "object_key",
        F.coalesce(F.get("all_records", 0), F.array().cast("array<string>")).alias("header"),
        F.coalesce(
            F.slice("all_records", 2, F.greatest(F.size("all_records") - 1, F.lit(0))),
            F.array().cast("array<array<string>>"),
        ).alias("records"),
    )


def cells_of(parsed: DataFrame, with_header: bool = False) -> DataFrame:
    """Long form of parsed objects: one row per object, data record and header column.

    A record shorter than the header gives NULL cells; cells beyond the header are dropped.
    ``with_header`` adds a record 0 of NULL cells to each object, so that columns of objects
    without data records appear too.
    """
    records, first = F.col("records"), 1
    if with_header:
        records, first = F.concat(F.array(F.array().cast("array<string>")), records), 0
    records = parsed.select(
        "object_key", "header", F.posexplode(records).alias("record_index", "cells")
    )
    return records.select(
        "object_key",
        (F.col("record_index") + first).cast("bigint").alias("record_number"),
        F.posexplode("header").alias("column_index", "column_name"),
        "cells",
    ).select(
        "object_key",
        "record_number",
        (F.col("column_index") + 1).cast("bigint").alias("column_position"),
        "column_name",
        F.get("cells", F.col("column_index")).alias("value"),
    )


def read_csv_objects(landing: DataFrame, prefix: str = "", with_header: bool = False) -> DataFrame:
    """Cells of every CSV object under ``prefix``, as text; nothing is typed or nulled."""
    return cells_of(parse_csv_objects(csv_objects(landing, prefix)), with_header)


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """A landing-objects table for the files under ``root`` (any depth, any Hadoop URI).

    ``object_key`` is the path below ``root``.  Spark's file listing skips empty files and
    names starting with ``_`` or ``.``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    base = root.rstrip("/").split("://", 1)[-1]
    base = base[len("file:"):] if base.startswith("file:") else base
    below_root = r"^.*?\Q" + base + r"\E/(.*)$"
    return files.select(
        F.regexp_extract("path", below_root, 1).alias("object_key"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
        F.col("length").alias("size_bytes"),
        F.col("content").cast("string").alias("body"),
    )
