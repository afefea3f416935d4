"""Token ids of a corpus in compressed files that single documents can be read from.

Documents are written in ascending order of id.  The ids of each document, as little-endian
unsigned 32-bit integers, are one zstandard frame.  Short frames compress badly by themselves,
so all share a dictionary learnt from the ids of a sample.  Frames are packed into blocks; a
block names its dictionary by hash and holds an index of offsets, so one document is read
without decompressing its neighbours.

Blocks are rows of a Parquet table.  Spark then writes them to any storage, and a task that is
lost or runs twice leaves nothing behind.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from clicktrail.llm.byte_level import byte_level_encoder
from clicktrail.llm.rows import small_parts, whole_text

#: The dictionary learns from the openings of at most this many documents, of this many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 1000, 2000
DICTIONARY_BYTES = 64 * 1024
#: Compressed bytes after which a block is closed.
BLOCK_BYTES = 1_000_000
#: Id written after each document.
END_ID = 2
ID = np.dtype("<u4")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Callable[[str], list[int]]:
    return byte_level_encoder(definition, with_special=True)[0]


def pack(text: str, definition: str) -> bytes:
    """The ids of a text, packed."""
    return np.array(_encoder(definition)(text), dtype=ID).tobytes()


def learn_dictionary(texts: DataFrame, definition: str) -> bytes:
    """A dictionary for the ids of ``texts (doc_id, text)``; empty if the sample is too small for one.

    The sample is documents with small hashes, so it does not depend on their order.
    """
    total = texts.count()
    if not total:
        return b""
    hashed = texts.withColumn("hash", F.pmod(F.xxhash64("doc_id", "text"), F.lit(total)))
    # About twice the sample passes, however many documents there are.
    sample = hashed.where(F.col("hash") < 2 * SAMPLE_DOCUMENTS).select(
        "hash", F.substring("text", 1, SAMPLE_CHARACTERS).alias("opening"))
    packed = [pack(row.opening, definition) for row in
              sample.orderBy("hash", "opening").limit(SAMPLE_DOCUMENTS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [ids for ids in packed if ids]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _settings(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = END_ID,
    id_column: str = "doc_id", text_column: str = "text", ranges: int | None = None,
) -> None:
    """Write the token ids of all documents under ``folder``, each followed by ``end_id``.

    Documents without an id come first; those that share one are ordered by a hash of their
    text, and repeated rows stay.  Missing and empty texts have only the end id.  Other columns
    are ignored.  ``ranges`` is the number of tasks that write, by default Spark's choice.
    """
    spark = documents.sparkSession
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    rows = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    dictionary = learn_dictionary(rows, definition)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, content binary").write.parquet(
        f"{folder}/dictionary")

    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text"), F.col("copy")]
    ordered = (
        rows.withColumn("copy", F.monotonically_increasing_id())
        .repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order)
        .select("doc_id", "text", F.spark_partition_id().alias("range"))
    )
    id_type = rows.schema["doc_id"].dataType
    schema = StructType([
        StructField("first_id", id_type), StructField("last_id", id_type), StructField("doc_ids", ArrayType(id_type)),
        *StructType.fromDDL(
            "range int, start long, tokens long, n_tokens array<long>, ends array<long>, frames binary, "
            "dictionary string").fields,
    ])
    arrow = to_arrow_schema(schema)
    end = np.array([end_id], dtype=ID).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(**_settings(dictionary))
        start = 0
        doc_ids, counts, frames = [], [], []

        def block(part: int) -> pa.RecordBatch:
            known = [doc_id for doc_id in doc_ids if doc_id is not None]
            return pa.RecordBatch.from_pylist([{
                "first_id": known[0] if known else None, "last_id": known[-1] if known else None,
                "doc_ids": doc_ids, "range": part, "start": start, "tokens": sum(counts), "n_tokens": counts,
                "ends": list(accumulate(map(len, frames))), "frames": b"".join(frames), "dictionary": name,
            }], schema=arrow)

        size, part = 0, None
        for batch in (part for whole in batches for part in small_parts(whole)):
            for doc_id, text, part in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                ids = pack(text, definition) + end
                doc_ids.append(doc_id)
                counts.append(len(ids) // ID.itemsize)
                frames.append(compressor.compress(ids))
                size += len(frames[-1])
                if size > BLOCK_BYTES:
                    yield block(part)
                    start += sum(counts)
                    doc_ids, counts, frames, size = [], [], [], 0
        if doc_ids:
            yield block(part)

    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/blocks")


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{folder}/dictionary").first()
    return row["dictionary"], bytes(row["content"])


def _decompressor(used: str, dictionary: tuple[str, bytes]) -> zstandard.ZstdDecompressor:
    name, content = dictionary
    if used != name:
        raise ValueError(f"the block was written with the dictionary {used}, not {name}")
    return zstandard.ZstdDecompressor(**_settings(content))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ``doc_id, start`` (ids of all documents before it), ``n_tokens`` and
    ``ids``, the packed little-endian unsigned 32-bit integers."""
    dictionary = _dictionary(spark, folder)
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each task that wrote.
    totals = blocks.groupBy("range").agg(F.sum("tokens").alias("tokens")).orderBy("range").collect()
    starts = dict(zip([row["range"] for row in totals], accumulate([0, *(row["tokens"] for row in totals)]),
                      strict=False))
    schema = StructType([
        StructField("doc_id", blocks.schema["first_id"].dataType),
        *StructType.fromDDL("start long, n_tokens long, ids binary").fields,
    ])
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            decompress = _decompressor(block["dictionary"], dictionary).decompress
            borders = [0, *block["ends"]]
            first = starts[block["range"]] + block["start"]
            columns = [
                block["doc_ids"], [first + before for before in accumulate([0, *block["n_tokens"][:-1]])],
                block["n_tokens"],
                [decompress(block["frames"][a:b]) for a, b in zip(borders, borders[1:], strict=False)],
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, arrow, strict=True)], schema=arrow)

    return blocks.select(
        "doc_ids", "range", "start", "n_tokens", "ends", "frames", "dictionary").mapInArrow(read, schema)


def read_document(spark: SparkSession, folder: str, doc_id: object) -> np.ndarray | None:
    """The ids of one document, or None; only blocks that may hold it are read, and only its
    own frame is decompressed.  Of documents that share the id, the first is taken."""
    held = (
        spark.read.parquet(f"{folder}/blocks")
        .where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
        .withColumn("place", F.array_position("doc_ids", F.lit(doc_id)).cast("int")).where("place > 0")
    )
    begin = F.when(F.col("place") > 1, F.element_at("ends", F.col("place") - 1)).otherwise(0)
    found = held.orderBy("range", "start").select(
        F.substring("frames", begin.cast("int") + 1, (F.element_at("ends", F.col("place")) - begin).cast("int"))
        .alias("frame"), "dictionary").first()
    if found is None:
        return None
    ids = _decompressor(found["dictionary"], _dictionary(spark, folder)).decompress(bytes(found["frame"]))
    return np.frombuffer(ids, dtype=ID)
