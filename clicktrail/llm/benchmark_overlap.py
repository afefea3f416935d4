"""Benchmark texts inside documents, found by greedy string tiling.

Runs of ``SEED`` words that a document shares with a benchmark item are the seeds of a
match.  For each such pair, the longest common runs are marked again and again, each word
once, until no run of ``SEED`` words is left; the tiles may lie in any order.  An item leaks
into a document if tiles cover enough of the item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.llm.rows import Remembered, map_columns, whole_text, with_types_of

#: Words of the shortest tile.
SEED = 5
#: Share of an item's words that tiles must cover.
LEAST_COVERAGE = 0.5
#: Bytes of benchmark text that one pass over the documents looks for, about.
BLOCK_BYTES = 16_000_000
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: Base of the fingerprints, which are taken modulo 2**64.
BASE = np.uint64(0x100000001B3)


def plain(word: str) -> str:
    """A word in lower case without the marks around it."""
    return EDGES.sub("", word).lower()


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin fingerprints of all runs of ``size`` words."""
    total = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        total = total * BASE + words[k:k + len(total)]
    return total


def tile(item: np.ndarray, text: np.ndarray, least: int = SEED) -> int:
    """Words of ``item`` that greedy tiles of at least ``least`` words cover.

    Zeros in ``text`` match nothing.  Lengths are tried from long to short; each pass finds
    its matches by fingerprints, extends them and marks the longest first.
    """
    item, text = item.copy(), text.copy()
    covered, size = 0, max(least, min(len(item), len(text)))
    while size >= least:
        places = defaultdict(list)
        for start, value in enumerate(run_hashes(text, size).tolist()):
            places[value].append(start)
        matches = []
        for a, value in enumerate(run_hashes(item, size).tolist()):
            for b in places.get(value, ()):
                if item[a] and text[b] and (a == 0 or b == 0 or item[a - 1] != text[b - 1] or not item[a - 1]):
                    ends = min(len(item) - a, len(text) - b)
                    differ = np.flatnonzero((item[a:a + ends] != text[b:b + ends]) | (item[a:a + ends] == 0))
                    length = int(differ[0]) if len(differ) else ends
                    if length >= size:
                        matches.append((-length, a, b))
        marked = False
        for length, a, b in sorted(matches):
            if item[a:a - length].all() and text[b:b - length].all():
                item[a:a - length], text[b:b - length] = 0, 0
                covered, marked = covered - length, True
        if not marked:  # what overlapped a longer tile may still hold a run of this size
            size = size // 2 if size >= 2 * least else least if size > least else 0
    return covered


class LeakFinder:
    """Finds the items of one block of the benchmark in texts."""

    def __init__(self, items: list[tuple[int, str]], least_coverage: float):
        numbers: dict[str, int] = {}
        self._least = least_coverage
        self._items = []
        seeds = defaultdict(list)
        for item_id, text in items:
            words = [w for w in map(plain, text.split()) if w]
            ids = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], dtype=np.uint64)
            for place, value in enumerate(run_hashes(ids, SEED).tolist()):
                seeds[value].append((len(self._items), place))
            self._items.append((item_id, ids))
        self._seeds = dict(seeds)
        self._sorted = np.array(sorted(self._seeds), dtype=np.uint64)
        # Words of marks alone (-1) are skipped; words of no item (0) match nothing.
        self._number = Remembered(lambda word: numbers.get(p, 0) if (p := plain(word)) else -1)

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """``(item_id, words of the item, words covered)`` of each item that leaks."""
        words = np.fromiter(map(self._number.__getitem__, text.split()), dtype=np.int64)
        words = words[words >= 0].astype(np.uint64)
        if len(words) < SEED or not len(self._sorted):
            return []
        known = words > 0
        runs = known[:len(words) - SEED + 1].copy()
        for k in range(1, SEED):
            runs &= known[k:len(runs) + k]
        starts = np.flatnonzero(runs)
        if not len(starts):
            return []
        hashes = run_hashes_at(words, starts)
        found = np.minimum(np.searchsorted(self._sorted, hashes), len(self._sorted) - 1)
        hits = self._sorted[found] == hashes
        seeds = defaultdict(lambda: (set(), set()))
        for start, value in zip(starts[hits].tolist(), hashes[hits].tolist(), strict=True):
            for item, place in self._seeds[value]:
                in_text, in_item = seeds[item]
                in_text.update(range(start, start + SEED))
                in_item.update(range(place, place + SEED))
        leaks = []
        for item, (in_text, in_item) in seeds.items():
            item_id, ids = self._items[item]
            if len(in_item) < self._least * len(ids):
                continue  # tiles cover no more than the seeds do
            places = np.array(sorted(in_text))
            gaps = np.flatnonzero(np.diff(places) > 1) + 1
            covered = tile(ids, np.insert(words[places], gaps, 0))
            if covered >= self._least * len(ids):
                leaks.append((item_id, len(ids), covered))
        return leaks


@lru_cache(maxsize=2)
def _finder(items: Broadcast, least_coverage: float) -> LeakFinder:
    return LeakFinder(items.value, least_coverage)


def run_hashes_at(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Fingerprints of the runs of ``SEED`` words at some places."""
    total = np.zeros(len(starts), dtype=np.uint64)
    for k in range(SEED):
        total = total * BASE + words[starts + k]
    return total


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE,
    id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Leaks as ``doc_id, item_id, item_words, covered_words, coverage``, one row per pair.

    The benchmark is searched for in blocks of bounded size, each with one pass over the
    documents, so neither side needs to fit in memory.  Items of fewer than five words and
    missing texts match nothing.  Repeated documents are each reported; repeated items count
    once.
    """
    items = benchmark.select(
        F.col(item_column).alias("item_id"), whole_text(item_text_column).alias("text")
    ).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    schema = StructType([
        *with_types_of(texts, ["doc_id"], "item_words int").fields[:1],
        *with_types_of(items, ["item_id"], "item_words int, covered_words int").fields,
    ])

    def leaks_of(block: list[tuple[int, str]]) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def search(ids: list, texts: list[str]) -> list[list]:
            finder = _finder(shared, least_coverage)
            found = [(doc_id, *leak) for doc_id, text in zip(ids, texts, strict=True)
                     for leak in finder.find(text)]
            return [[row[i] for row in found] for i in range(len(schema))]

        return map_columns(texts, schema, search)

    result = None
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        leaks = leaks_of([(row["item_id"], row["text"]) for row in rows])
        result = leaks if result is None else result.unionByName(leaks)
    return result.withColumn("coverage", F.col("covered_words") / F.col("item_words"))
