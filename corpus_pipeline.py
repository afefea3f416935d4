"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, root)`` and works on what the stage before it kept; ``root``
holds the labels and the benchmark.  ``run`` applies the stages to the documents table and
stores each result, so a lost executor costs one stage's tasks and no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.benchmark_overlap import benchmark_leaks
from clicktrail.llm.bpe_codec import encode_documents
from clicktrail.llm.line_templates import drop_boilerplate_lines
from clicktrail.llm.near_duplicates import near_duplicate_groups
from clicktrail.llm.rows import read_table, whole_text
from clicktrail.llm.toxicity import train_toxicity
from clicktrail.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below one half, by a model of the labelled documents."""
    model = train_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return model.score(docs).where(F.col("score") < 0.5).select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document, without lines whose template recurs across documents."""
    new: dict[str, Column] = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return drop_boilerplate_lines(docs).select(
        *[new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest id."""
    first = near_duplicate_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("group_id"))).select(
        F.struct("doc_id", "text_key").alias("kept")).distinct()
    rows = docs.select(F.struct("*").alias("row")).withColumn(
        "own", F.struct(F.col("row.doc_id").alias("doc_id"), F.md5(whole_text("row.text")).alias("text_key")))
    return rows.join(first, F.col("own").eqNullSafe(F.col("kept")), "left_semi").dropDuplicates(["own"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item; told apart by their text, as ids may be missing or shared."""
    text = whole_text("text")
    rows = docs.select(F.struct("*").alias("row"), F.md5(text).alias("text_key"), text.alias("text"))
    leaks = benchmark_leaks(rows, read_table(spark, root, "benchmark"), id_column="text_key")
    leaked = leaks.select(F.col("doc_id").alias("text_key")).distinct()
    return rows.join(leaked, "text_key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document and the text they decode to."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name)
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
