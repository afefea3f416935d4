"""Corpus jobs: each takes a session and the folder holding the corpus tables.

The folder holds ``documents`` (``doc_id, text, lang``), ``labels`` (``doc_id, toxic``),
``benchmark`` (``item_id, text``), ``pages`` (``page_id, url, html``) and ``conversations``
(``conv_id, turn, role, text``) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (
    benchmark_overlap,
    bpe_codec,
    chat_repair,
    language_divergence,
    line_templates,
    main_text,
    near_duplicates,
    repeated_spans,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
)
from clicktrail.llm.rows import read_table
from clicktrail.session import fresh_folder


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with legal roles, rendered turn by turn."""
    return chat_repair.format_chats(read_table(spark, root, "conversations"))


def repeated_text_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without byte strings that occur earlier."""
    return repeated_spans.drop_repeated_spans(read_table(spark, root, "documents"), with_kept=False)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def boilerplate_removed(spark: SparkSession, root: str) -> DataFrame:
    """Each document without lines whose template recurs across documents."""
    return line_templates.line_report(read_table(spark, root, "documents"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain, whole or in reordered passages."""
    return benchmark_overlap.benchmark_leaks(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return language_divergence.quality_verdicts(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(read_table(spark, root, "pages"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A calibrated toxicity score for each document."""
    return toxicity.toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"))


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe_codec.encoding_digests(read_table(spark, root, "documents"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and check what they hold."""
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), folder)
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document."""
    return token_alignment.link_report(read_table(spark, root, "documents"))
