"""Alignment of two tokenizers: which tokens of one cover the text of which tokens of the other.

Both encodings of a text cut the same bytes.  Where tokens of both end at the same byte, the
two lists of ids are cut into groups that spell the same text; within a group, tokens whose
bytes overlap are linked.  How often two ids are linked in the whole corpus tells which
tokens correspond.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.llm.byte_level import byte_level_encoder
from clicktrail.llm.rows import map_columns, whole_text, with_types_of
from clicktrail.session import fresh_folder

WORD_MARK = "▁"
#: Pairs of ids whose counts travel to every task; the others are joined.
FREQUENT_PAIRS = 500_000

#: Counts of both ids, groups and links; the groups as text; the linked pairs as numbers.
Alignment = tuple[int, int, int, int, str, np.ndarray]
NO_TOKENS: Alignment = (0, 0, 0, 0, "", np.zeros(0, dtype=np.int64))


class Aligner:
    """Aligns a byte-level ``tokenizers`` file (its JSON text) with a SentencePiece model (its bytes)."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._encode_first, first_bytes = byte_level_encoder(definition, with_special=False)
        self._second = SentencePieceProcessor(model_proto=model)
        self.second_size = self._second.get_piece_size()
        self._second_bytes = [self._piece_bytes(number) for number in range(self.second_size)]
        self._second_lengths = np.array(list(map(len, self._second_bytes)))
        self._first_lengths = np.zeros(max(first_bytes) + 1, dtype=np.int64)
        self._first_lengths[list(first_bytes)] = list(map(len, first_bytes.values()))
        # Each id as text, followed by what stands after it inside and at the end of its group.
        self._names = [f"{number}{mark}" for number in range(len(self._first_lengths)) for mark in ",|"]
        self._names += [f"{number}{mark}" for number in range(self.second_size) for mark in ",;"]

    def _piece_bytes(self, number: int) -> bytes:
        piece = self._second.id_to_piece(number)
        if self._second.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        return piece.replace(WORD_MARK, " ").encode()

    def align(self, text: str) -> Alignment:
        """The alignment of a whole text; one that is empty or altered by a tokenizer has no tokens.

        The first tokenizer spells every text byte by byte, so only the second can alter one.
        """
        ids = self._second.encode(text)
        if not text or b"".join(map(self._second_bytes.__getitem__, ids)) != b" " + text.encode():
            return NO_TOKENS
        first = np.array(self._encode_first(" " + text), dtype=np.int64)
        second = np.array(ids, dtype=np.int64)
        first_ends = np.cumsum(self._first_lengths[first])
        second_ends = np.cumsum(self._second_lengths[second])
        index_a = dict(zip(first_ends.tolist(), range(len(first)), strict=True))
        index_b = dict(zip(second_ends.tolist(), range(len(second)), strict=True))
        common = sorted(index_a.keys() & index_b.keys())

        def slices(index: dict[int, int], size: int) -> tuple[np.ndarray, np.ndarray]:
            """Whether each token is the last of its group, and the number of the group."""
            last = np.zeros(size, dtype=np.int64)
            last[list(map(index.__getitem__, common))] = 1
            return last, np.cumsum(last) - last

        last_a, group_a = slices(index_a, len(first))
        last_b, group_b = slices(index_b, len(second))
        names = np.concatenate([2 * first + last_a, 2 * (len(self._first_lengths) + second) + last_b])
        in_order = names[np.argsort(np.concatenate([group_a, group_b]), kind="stable")]
        groups = "".join(map(self._names.__getitem__, in_order.tolist()))[:-1]
        # Between two neighbouring ends, of either side, lies the text that one link shares.
        ends = np.sort(np.concatenate([first_ends, second_ends]), kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]
        pairs = (first[np.searchsorted(first_ends, ends)] * self.second_size
                 + second[np.searchsorted(second_ends, ends)])
        return len(first), len(second), len(common), len(pairs), groups, pairs


@lru_cache(maxsize=2)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def read_tokenizers(byte_level_path: str | None, piece_path: str | None) -> tuple[str, bytes]:
    """Both tokenizer files, by default those of the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(piece_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return definition, file.read()


def align_documents(
    documents: DataFrame, byte_level_path: str | None = None, piece_path: str | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per document: ``doc_id, n_a, n_b, n_groups, n_links`` and ``groups``.

    ``groups`` lists the ids that spell the same text, as ``a1,a2|b1;a3|b2,b3``.  Missing and
    empty texts, and texts that a tokenizer alters, have no tokens.  Repeated rows and missing
    ids stay.
    """
    return _aligned(documents, read_tokenizers(byte_level_path, piece_path), id_column, text_column,
                    "groups string", lambda groups, pairs: (groups,))


def _aligned(documents: DataFrame, tokenizers: tuple[str, bytes], id_column: str, text_column: str,
             more: str, finish) -> DataFrame:
    rows = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))

    def compute(doc_ids: list, texts: list[str]) -> list[list]:
        align = _aligner(*tokenizers).align
        found = [(*counts, *finish(groups, pairs)) for *counts, groups, pairs in map(align, texts)]
        return [doc_ids, *map(list, zip(*found, strict=True))]

    return map_columns(
        rows, with_types_of(rows, ["doc_id"], f"n_a long, n_b long, n_groups long, n_links long, {more}"), compute)


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """``pair, count`` of linked ids in the whole corpus, and whether no other pair of the same
    second id is more frequent (``best``).  ``aligned`` has ``pairs`` and ``times``."""
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy(
        F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count"))
    counts = counts.withColumn("second", F.col("pair") % second_size)
    # One row for each id of the second vocabulary.
    highest = F.broadcast(counts.groupBy("second").agg(F.max("count").alias("highest")))
    return counts.join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


@lru_cache(maxsize=2)
def _value(shared: Broadcast) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return shared.value


def link_report(
    documents: DataFrame, byte_level_path: str | None = None, piece_path: str | None = None,
    id_column: str = "doc_id", text_column: str = "text", frequent_pairs: int = FREQUENT_PAIRS,
) -> DataFrame:
    """Per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    The count of a pair of ids is how many links of the whole corpus hold it.  ``count_sum`` adds
    up the counts of a document's links; ``n_best`` counts the links whose second id is in no
    more frequent pair.  ``groups_sha256`` is the digest of the groups, empty without tokens.
    Other cases are those of ``align_documents``.
    """
    spark = documents.sparkSession
    tokenizers = read_tokenizers(byte_level_path, piece_path)

    def finish(groups: str, pairs: np.ndarray) -> tuple:
        different, times = np.unique(pairs, return_counts=True)
        return hashlib.sha256(groups.encode()).hexdigest() if groups else "", different, times

    folder = fresh_folder(spark, "alignments")
    _aligned(documents, tokenizers, id_column, text_column,
             "groups_sha256 string, pairs array<long>, times array<long>", finish).write.parquet(folder)
    # The stored files fix the numbers of the rows.
    aligned = spark.read.parquet(folder).withColumn("row", F.monotonically_increasing_id())
    counted = fresh_folder(spark, "pair-counts")
    pair_counts(aligned, _aligner(*tokenizers).second_size).write.parquet(counted)
    counts = spark.read.parquet(counted)
    frequent = counts.orderBy(F.desc("count"), "pair").limit(frequent_pairs).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast(tuple(frequent[name].to_numpy() for name in ("pair", "count", "best")))

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    schema = with_types_of(aligned, kept, "n_best long, count_sum long, rare array<long>, rare_times array<long>")
    arrow = to_arrow_schema(schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = _value(shared)
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            borders = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
            pairs = pairs.flatten().to_numpy()
            place = np.minimum(np.searchsorted(pair, pairs), max(len(pair) - 1, 0))
            known = pair[place] == pairs if len(pair) else np.zeros(len(pairs), dtype=bool)

            def per_row(values: np.ndarray, borders: np.ndarray = borders) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[borders])

            rare = np.concatenate([[0], np.cumsum(~known)])[borders].astype(np.int32)
            summed = [np.where(known, times * value[place], 0) if len(pair) else times * 0 for value in (best, count)]
            yield pa.RecordBatch.from_arrays([
                *[batch.column(name) for name in kept], *[pa.array(per_row(values), pa.int64()) for values in summed],
                *[pa.ListArray.from_arrays(rare, values[~known]) for values in (pairs, times)],
            ], schema=arrow)

    scored = fresh_folder(spark, "scored-alignments")
    aligned.select(*kept, "pairs", "times").mapInArrow(score, schema).write.parquet(scored)
    rows = spark.read.parquet(scored)
    links = rows.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("link"))
    of_rare = links.join(counts, F.col("link.rare") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("link.rare_times")).otherwise(0)).alias("rare_best"),
        F.sum(F.col("link.rare_times") * F.col("count")).alias("rare_sum"))
    return rows.join(of_rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
