"""Reading CSV files of any size from a folder, each cut into records by many tasks.

Spark reads a large file in blocks of lines.  A line break inside a quoted cell does not end a
record, so a block must know whether it starts inside such a cell.  It does if the quotes
before it are odd in number: these are counted per block first and summed up in file order.
Each task then parses the records that lie within its block.  A record that reaches into the
next block leaves a piece in each; the few pieces are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.session import fresh_folder
from clicktrail.sources.landing import split_csv_records, split_records, table_name_of

RECORD_SCHEMA = "file string, block bigint, place bigint, cells array<string>"
RECORD_COLUMNS = ["file", "block", "place", "cells", "first", "source", "table_name"]
PIECE_SCHEMA = f"{RECORD_SCHEMA}, piece string, opens boolean, first array<string>"
#: Characters that are parsed and handed back at once, about.
PORTION = 4_000_000
BYTE_ORDER_MARK = "﻿"


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file, block, line`` of all ``.csv`` files under ``folder``, at any depth."""
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    return files.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"))


def blocks_inside_a_cell(lines: DataFrame) -> set[tuple[str, int]]:
    """The blocks, as ``(file, block)``, that start inside a quoted cell.

    At most one for each block, which is ``spark.sql.files.maxPartitionBytes`` long.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    inside = counted.withColumn("before", F.sum("quotes").over(before)).where(F.col("before") % 2 == 1)
    return {(row["file"], row["block"]) for row in inside.select("file", "block").collect()}


def cut_block(lines: Iterable[str], inside: bool) -> Iterator[tuple[int, list[str] | None, str | None, bool | None]]:
    """Records of a block and pieces of those that cross its borders: ``place, cells, piece,
    opens``.  A piece that belongs to an earlier block has place -1 and does not open a record."""
    lines = iter(lines)
    if inside:
        piece = []
        for line in lines:
            piece.append(line)
            if line.count('"') % 2:
                break
        yield -1, None, "\n".join(piece), False
    place = size = whole = 0
    open_cell, pending = False, []
    for line in lines:
        pending.append(line)
        size += len(line)
        open_cell ^= line.count('"') % 2 == 1
        if not open_cell:
            whole = len(pending)
            if size > PORTION:
                for cells in split_records("\n".join(pending) + "\n"):
                    yield place, cells, None, None
                    place += 1
                pending, size, whole = [], 0, 0
    for cells in split_records("\n".join(pending[:whole]) + "\n"):
        yield place, cells, None, None
        place += 1
    if pending[whole:]:
        yield place, None, "\n".join(pending[whole:]), True


def first_values(absent: Collection[str], most: int) -> Callable[[list[str]], list[str | None] | None]:
    """Called with one record after the other, returns the cells that are among the first ``most``
    values of their column, with None for all others, or None if there are none."""
    found: list[int] = []
    unfilled: list[int] = []

    def pick(cells: list[str]) -> list[str | None] | None:
        nonlocal unfilled
        if len(cells) > len(found):
            unfilled += range(len(found), len(cells))
            found.extend([0] * (len(cells) - len(found)))
        picked = {i for i in unfilled if i < len(cells) and cells[i] not in absent}
        if not picked:
            return None
        for i in picked:
            found[i] += 1
        unfilled = [i for i in unfilled if found[i] < most]
        return [cell if i in picked else None for i, cell in enumerate(cells)]

    return pick


def read_csv_records(spark: SparkSession, folder: str, absent: Collection[str], most: int) -> DataFrame:
    """``file, block, place, cells, first, source, table_name`` of every record, headers included,
    of all ``.csv`` files under ``folder``; ``block, place`` is the order within a file.

    ``first`` has the cells that may be among the first ``most`` values of their column that are
    not ``absent``, and NULL for others.  Quotes stand around whole cells and are doubled inside
    them.  Cells may hold commas and line breaks; empty lines are skipped, and so is a byte-order
    mark.  The records are stored once, apart by table.
    """
    absent = frozenset(absent)
    lines = csv_lines(spark, folder)
    inside = blocks_inside_a_cell(lines)
    schema = StructType.fromDDL(PIECE_SCHEMA)
    arrow = to_arrow_schema(schema)

    def without_mark(lines: Iterator[str], block: int) -> Iterator[str]:
        for i, line in enumerate(lines):
            yield line.removeprefix(BYTE_ORDER_MARK) if i == block == 0 else line

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches
                for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
        out, size = [], 0
        for (file, block), group in groupby(rows, key=itemgetter(0, 1)):
            pick = first_values(absent, most)
            for found in cut_block(without_mark((line for _, _, line in group), block), (file, block) in inside):
                is_data = found[1] and (block or found[0])
                out.append((file, block, *found, pick(found[1]) if is_data else None))
                size += sum(len(cell) for cell in found[1] or [found[2]])
                if size > PORTION:
                    yield _batch(out, arrow)
                    out, size = [], 0
        if out:
            yield _batch(out, arrow)

    stored = fresh_folder(spark, "csv-records")
    with_tables(lines.mapInArrow(parse, schema)).write.option("compression", "zstd").partitionBy(
        "table_name").parquet(stored)
    found = spark.read.schema(f"{PIECE_SCHEMA}, source string, table_name string").parquet(stored)
    return found.where("piece is null").select(*RECORD_COLUMNS).unionByName(_joined(found))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), schema, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in columns], schema=schema)


def _joined(found: DataFrame) -> DataFrame:
    """The records whose pieces lie in several blocks, at most two pieces for each block."""
    in_order = Window.partitionBy("file").orderBy("block", "place")
    pieces = found.where("piece is not null").withColumn(
        "record", F.sum(F.col("opens").cast("int")).over(in_order))
    part = F.struct("block", "place", "piece")
    whole = pieces.groupBy("file", "source", "table_name", "record").agg(
        F.array_sort(F.collect_list(part)).alias("parts"))
    text = F.concat(F.array_join(F.transform("parts", lambda p: p["piece"]), "\n"), F.lit("\n"))
    start = F.col("parts")[0]
    return whole.select("file", "source", "table_name", start["block"].alias("block"), start["place"].alias("place"),
                        split_csv_records(text).alias("records")).select(
        "file", "block", "place", "source", "table_name", F.explode("records").alias("cells")).withColumn(
        "first", F.col("cells"))


def table_source(file: Column) -> Column:
    """What a file belongs to: the folder of parts that it lies in, or the file itself.

    A folder of parts has a name that ends in ``.csv`` or files named ``part-...``.
    """
    folder = F.regexp_extract(file, r"^(.*?/[^/]+\.csv)/", 1)
    parent = F.regexp_extract(file, r"^(.*)/part-[^/]*$", 1)
    return F.when(folder != "", folder).when(parent != "", parent).otherwise(file)


def with_tables(records: DataFrame) -> DataFrame:
    """``records`` with the ``source`` and the ``table_name`` that each loads into."""
    return records.withColumn("source", table_source(F.col("file"))).withColumn(
        "table_name", table_name_of(F.url_decode("source")))
