"""Stored token ids and aligned tokenizers, against the tokenizer libraries on whole texts."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicktrail.llm import token_files
from clicktrail.llm.byte_level import byte_symbols
from clicktrail.llm.jobs import aligned_tokens, stored_token_ids
from clicktrail.llm.token_alignment import align_documents, link_report
from clicktrail.llm.token_files import read_document, read_token_files, write_token_files
from clicktrail.session import fresh_folder

SCHEMA = "doc_id long, text string, ids string"
#: Texts made up for the tests: spaces of all kinds, marks, special strings, other scripts.
TEXTS = [
    "Hello, world", "  two  spaces ", " a\n b\n\n  c\t d \r\n", "no break   em \x1c sep \x85 next",
    "<|endoftext|> in <|endoftext|>text <s> </s>", "日本語の 文章 🙂 é", "it's we'll 3.14 1000000", "",
    "▁mark ▁", "x" * 3000, "word " * 2000, " ", "\n", "don't’ stop — now",
]


def documents_of(spark, root: str) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{root}/documents.parquet").collect()]


@pytest.fixture(scope="module")
def byte_level() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_stored_ids_equal_those_of_the_library(spark, byte_level, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 300)
    rows = [(7 * i % 101, text, "other column") for i, text in enumerate(TEXTS * 3)]
    rows += [(None, "without an id", None), (5, None, None), (5, "shares its id", None), (5, "shares its id", None)]
    folder = fresh_folder(spark, "token-files")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, ranges=5)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    expected = Counter(
        (i, tuple(byte_level.encode(text or "", add_special_tokens=False).ids) + (2,)) for i, text, _ in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected
    blocks = spark.read.parquet(f"{folder}/blocks")
    assert blocks.count() >= 5 and blocks.select("range").distinct().count() > 1
    assert (7, tuple(read_document(spark, folder, 7).tolist())) in expected
    assert read_document(spark, folder, 4000) is None


def test_stored_ids_of_whole_tables(spark, byte_level, sf0001, odd):
    for root in (sf0001, odd):
        start, expected = 0, []
        for doc_id, text in sorted(documents_of(spark, root), key=lambda d: (d[0] is not None, d[0])):
            ids = np.array([*byte_level.encode(text, add_special_tokens=False).ids, 2], "<u4")
            expected.append((len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
        found = stored_token_ids(spark, root).collect()
        assert Counter((r.n_tokens, r.ids_crc32) for r in found) == Counter(expected)
        assert max(r.start + r.n_tokens for r in found) == start


def test_a_dictionary_shortens_the_files_and_is_checked(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    folder = fresh_folder(spark, "token-files")
    write_token_files(documents, folder)
    name, content = token_files._dictionary(spark, folder)
    assert content and hashlib.sha256(content).hexdigest() == name
    with pytest.raises(ValueError, match="written with the dictionary"):
        token_files._decompressor("another", (name, content))
    empty = fresh_folder(spark, "token-files")
    write_token_files(documents.limit(0), empty)
    assert read_token_files(spark, empty).count() == 0


def aligned_by_hand(rows: list[tuple]) -> Counter:
    """Links and groups by comparing the byte ranges of all tokens of a text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbols, names = byte_symbols(), {i: t for t, i in a.get_vocab().items()}

    def spans(ids, bytes_of):
        end, found = 0, []
        for i in ids:
            found.append((end, end := end + len(bytes_of(i)), i))
        return found, b"".join(map(bytes_of, ids))

    def of_piece(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    documents, counts = [], Counter()
    for doc_id, text in rows:
        left, left_bytes = spans(a.encode(" " + text, add_special_tokens=False).ids,
                                 lambda i: bytes(symbols[c] for c in names[i]))
        right, right_bytes = spans(b.encode(text), of_piece)
        if not text or not left_bytes == right_bytes == (" " + text).encode():
            left = right = []
        links, first = [], 0
        for start, end, i in left:
            while first < len(right) and right[first][1] <= start:
                first += 1
            for other_start, _, j in right[first:]:
                if other_start >= end:
                    break
                links.append((i, j))
        ends = sorted({end for _, end, _ in left} & {end for _, end, _ in right})
        groups = ";".join(
            "|".join(",".join(str(i) for start, _, i in side if low <= start < high) for side in (left, right))
            for low, high in zip([0, *ends], ends)) if len(left) < 3000 else None
        documents.append((doc_id, len(left), len(right), len(ends), links, groups))
        counts.update(links)
    best = Counter()
    for (_, j), count in counts.items():
        best[j] = max(best[j], count)
    return Counter(
        (doc_id, n_a, n_b, n_groups, len(links), sum(counts[link] == best[link[1]] for link in links),
         sum(counts[link] for link in links),
         groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, n_a, n_b, n_groups, links, groups in documents)


@pytest.mark.parametrize("frequent_pairs", [0, 40, 500_000])
def test_alignments_equal_those_by_hand(spark, frequent_pairs):
    rows = [(i, text, "") for i, text in enumerate(TEXTS)] + [(None, "Hello, world", ""), (3, "it's", ""), (3, "it's", "")]
    table = spark.createDataFrame([*rows, (90, None, None)], SCHEMA).repartition(3)
    found = link_report(table, frequent_pairs=frequent_pairs).collect()
    assert Counter(map(tuple, found)) == aligned_by_hand([r[:2] for r in rows] + [(90, "")])
    assert link_report(table.limit(0), frequent_pairs=frequent_pairs).count() == 0


def test_alignments_of_a_whole_table(spark, odd):
    expected = aligned_by_hand(documents_of(spark, odd))
    unhashed = {row[:-1] for row in expected if row[-1] is None}
    found = [tuple(r) for r in aligned_tokens(spark, odd).collect()]
    assert Counter((*r[:-1], None) if r[:-1] in unhashed else r for r in found) == expected


def test_groups_as_text(spark, byte_level):
    found = align_documents(spark.createDataFrame([(1, "Hello", "")], SCHEMA)).first()
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert (found.n_groups, found.groups) == (
        1, f"{byte_level.token_to_id('ĠHello')}|{pieces.piece_to_id('▁Hello')}")
