"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Entries a worker's memory of already encoded words may hold before it starts afresh.
REMEMBERED_WORDS = 250_000
#: Characters of the longest word that is remembered, so that the memory has a bound in bytes.
LONGEST_REMEMBERED = 64
#: Bytes of a batch that are turned into Python values at once, about.
PORTION_BYTES = 4_000_000


def whole_text(column: str) -> Column:
    """The text of a row; a missing text counts as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def map_columns(
    rows: DataFrame, schema: StructType, compute: Callable[..., Iterable[list]],
) -> DataFrame:
    """Rows computed from each Arrow batch of ``rows``.

    ``compute`` takes the columns of a batch as lists and returns the columns of ``schema``,
    of any length.  Spark bounds a batch in bytes, so very long texts make small batches.
    Values keep their exact type: missing ids stay missing and large ones lose no digits.
    """
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in small_parts(whole)):
            columns = compute(*[column.to_pylist() for column in batch.columns])
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, arrow, strict=True)],
                schema=arrow,
            )

    return rows.mapInArrow(run, schema)


def small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``PORTION_BYTES``; Python values take far more room."""
    rows = max(1, batch.num_rows * PORTION_BYTES // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def with_types_of(rows: DataFrame, columns: list[str], more: str) -> StructType:
    """A schema: some columns of ``rows``, then the columns that ``more`` lists."""
    kept = [StructField(name, rows.schema[name].dataType) for name in columns]
    return StructType([*kept, *StructType.fromDDL(more).fields])


def map_texts(
    rows: DataFrame, keep: dict[str, str], text_column: str, fields: str,
    measure: Callable[[str], tuple],
) -> DataFrame:
    """One output row per input row: the columns of ``keep`` (new name: column), then what
    ``measure`` returns for the text."""
    source = rows.select(
        *[F.col(column).alias(name) for name, column in keep.items()],
        whole_text(text_column).alias("text"),
    )
    width = len(StructType.fromDDL(fields).fields)

    def compute(*columns: list) -> list[list]:
        measured = [measure(text) for text in columns[-1]]
        return [*columns[:-1], *([row[i] for row in measured] for i in range(width))]

    return map_columns(source, with_types_of(source, list(keep), fields), compute)


def portions(sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``most``; a larger item is alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Remembered(dict):
    """Results by word, computed on first sight; emptied when it reaches its bound.

    Long words, such as encoded data or text without spaces, are computed each time.
    """

    def __init__(self, compute: Callable[[str], object], bound: int = REMEMBERED_WORDS):
        super().__init__()
        self._compute, self._bound = compute, bound

    def __missing__(self, word: str) -> object:
        value = self._compute(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= self._bound:
                self.clear()
            self[word] = value
        return value
