"""Removal of long byte strings that a corpus already holds elsewhere.

Every string of ``LENGTH`` bytes that also starts earlier (in a document of smaller id, or
earlier in the same one) is removed.  Equal strings are brought together by anchors: of all
short strings inside a window of ``LENGTH`` bytes, the one with the smallest hash is its
anchor, so equal windows have equal anchors.  Neighbouring windows with one anchor form a
segment.  Only segments whose anchor occurs more than once are looked at.

Equal segments are counted once.  Where segments share an anchor but differ, a
Burrows-Wheeler transform of their text is searched breadth first: extending strings backward
by one byte at a time yields the common prefixes of neighbouring suffixes by increasing
length, and the search stops at ``LENGTH``.  Suffixes that no shorter prefix has parted by
then start with equal strings.  An anchor with very many differing segments is not searched
in one place: its windows are compared one by one, by fingerprints that spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.rows import map_columns, portions, whole_text, with_types_of
from clicktrail.session import fresh_folder

#: Bytes of the shortest string that is removed.
LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 24
#: Bytes of segments that one transform holds, about.
CHUNK = 1_500_000
#: Differing segments of one anchor that a transform takes; each has under 2 * LENGTH bytes.
MOST_SEGMENTS = CHUNK // (2 * LENGTH)
#: Bytes of text that are cut into segments at once, about.
PORTION = 2_000_000
LAST = np.iinfo(np.int64).max
PLACE_BITS = 31
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def scatter(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number; zeros follow the end."""
    values = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        values = values[:-step] | (values[step:] << np.uint64(8 * step))
    return values[:len(data)]


def anchor_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each place on; ``words`` are its scattered ``eights``."""
    count = len(words) - ANCHOR + 1
    return scatter(scatter(words[:count] + words[8:8 + count] * np.uint64(3)) + words[16:16 + count])


def segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of joined texts that end at ``ends``: index of the text, first and number of
    window starts, anchor and fingerprint of the whole segment."""
    windows = len(data) - LENGTH + 1
    if windows < 1:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    words = scatter(eights(data))
    anchors = len(data) - ANCHOR + 1
    hashes = anchor_hashes(words)
    places = np.arange(anchors, dtype=np.uint64)
    low = np.uint64(2**PLACE_BITS - 1)
    least = (hashes & ~low) | places
    width, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:windows], least[width - reach:width - reach + windows])
    anchor = (least & low).astype(np.int64)
    starts = np.arange(windows)
    text = np.searchsorted(ends, starts, side="right")
    inside = starts + LENGTH <= ends[text]
    begins = np.flatnonzero(inside & np.concatenate([
        [True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]]))
    stops = np.flatnonzero(inside & np.concatenate([
        (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[1:], [True]])) + 1
    powers = np.cumprod(np.full(len(data), ODD))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * powers)])
    inverse = np.cumprod(np.full(len(data), ODD_INVERSE))
    content = scatter((sums[stops + LENGTH - 8] - sums[begins]) * inverse[begins] + (stops - begins).astype(np.uint64))
    return (text[begins], begins, stops - begins, hashes[anchor[begins]].view(np.int64), content.view(np.int64))


def same_prefix(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Class of each place of ``data``: places of one class start with equal strings of
    ``length`` bytes (zeros follow the end)."""
    size = len(data)
    # Suffixes in order of their first 128 bytes or more, by doubling.
    _, rank = np.unique(eights(data)[:size].byteswap(), return_inverse=True)
    reach = 8
    while reach < length:
        following = np.concatenate([rank[reach:] + 1, np.zeros(min(reach, size), dtype=rank.dtype)])[:size]
        _, rank = np.unique(rank * np.int64(size + 1) + following, return_inverse=True)
        reach *= 2
    order = np.argsort(rank, kind="stable")
    place_of = np.empty(size, dtype=np.int64)
    place_of[order] = np.arange(size)
    transform = data[order - 1].astype(np.int64)  # the byte before each suffix
    before = place_of[order - 1]  # and where the suffix that starts with it is
    # The first suffix has nothing before it.
    whole = place_of[0]
    parted = np.zeros(size + 1, dtype=bool)
    parted[size] = True
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        sizes = high - low
        group = np.repeat(np.arange(len(low)), sizes)
        inside = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        kept = inside != whole
        group, inside = group[kept], inside[kept]
        if not len(inside):
            break
        key = group * 256 + transform[inside]
        by_key = np.argsort(key, kind="stable")
        key, targets = key[by_key], before[inside[by_key]]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        low = np.minimum.reduceat(targets, first)
        high = np.maximum.reduceat(targets, first) + 1
        new = ~parted[high]
        parted[high[new]] = True
        # The interval that ends the order parts nothing new but may still be extended.
        new |= high == size
        low, high = low[new], high[new]
    classes = np.empty(size, dtype=np.int64)
    classes[order] = np.cumsum(np.concatenate([[0], parted[1:size].astype(np.int64)]))
    return classes


def comparable(parts: list[bytes], anchors: np.ndarray) -> np.ndarray:
    """Which segments may share a window with another one of the same anchor.

    Half or more of a window's bytes outside its anchor lie on one side of it.  So segments that
    share a window agree in ``(LENGTH - ANCHOR) // 2`` bytes before the anchor or after it.
    """
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    lengths = np.array([len(part) for part in parts])
    stops = np.cumsum(lengths)
    hashes = anchor_hashes(scatter(eights(data))).view(np.int64)
    places = np.flatnonzero(hashes == np.repeat(anchors, lengths)[:len(hashes)])
    # The first such place in a segment is that of its anchor.
    place = places[np.searchsorted(places, stops - lengths)]
    side = (LENGTH - ANCHOR) // 2
    weights = np.cumprod(np.full(side, ODD))
    found = np.zeros(len(parts), dtype=bool)
    for begin in (place - side, place + ANCHOR):
        whole = np.flatnonzero((begin >= stops - lengths) & (begin + side <= stops))
        around = data[begin[whole][:, None] + np.arange(side)].astype(np.uint64) @ weights
        _, group, sizes = np.unique(
            scatter(around) + anchors[whole].view(np.uint64), return_inverse=True, return_counts=True)
        found[whole] |= sizes[group] > 1
    return found


def repeated_starts(parts: list[tuple[int, int, int, int, bytes]]) -> list[list[int]]:
    """For each segment ``(id, copy, start, windows, bytes)``, which of its windows also start
    earlier in one of the segments."""
    if not parts:
        return []
    data = np.frombuffer(b"\0".join(part[4] for part in parts), dtype=np.uint8)
    classes = same_prefix(data)
    lengths = np.array([len(part[4]) for part in parts])
    begins = np.cumsum(lengths + 1) - lengths - 1
    windows = np.array([part[3] for part in parts])
    owner = np.repeat(np.arange(len(parts)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    ids, copies, starts = (np.array([part[i] for part in parts])[owner] for i in range(3))
    found = classes[begins[owner] + offset]
    order = np.lexsort((starts + offset, copies, ids, found))
    later = np.concatenate([[False], found[order][1:] == found[order][:-1]])
    result: list[list[int]] = [[] for _ in parts]
    for i in np.sort(order[later]).tolist():
        result[owner[i]].append(int(offset[i]))
    return result


def runs(offsets: list[int]) -> list[tuple[int, int]]:
    """Consecutive numbers as ``(first, last)``."""
    found: list[tuple[int, int]] = []
    for offset in offsets:
        if found and found[-1][1] == offset - 1:
            found[-1] = (found[-1][0], offset)
        else:
            found.append((offset, offset))
    return found


def _segments_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "copy", "start", "windows", "anchor", "content"]
    for batch in batches:
        every = [text.encode() for text in batch.column(2).to_pylist()]
        every_id, every_copy = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        for part in portions([len(text) for text in every], PORTION):
            texts, ids, copies = every[part], every_id[part], every_copy[part]
            ends = np.cumsum([len(text) for text in texts])
            text, begins, windows, anchor, content = segments(
                np.frombuffer(b"".join(texts), dtype=np.uint8), ends)
            start = begins - np.concatenate([[0], ends[:-1]])[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64())
                 for column in (ids[text], copies[text], start, windows, anchor, content)], names=names)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of segments that arrive ordered by anchor."""
    names = ["id", "copy", "start", "from", "to"]
    held: list[dict] = []

    def solve() -> pa.RecordBatch:
        may_share = comparable([r["bytes"] for r in held], np.array([r["anchor"] for r in held]))
        searched = [r for r, wanted in zip(held, may_share.tolist(), strict=True) if wanted]
        found = repeated_starts([(r["id"], r["copy"], r["start"], r["windows"], r["bytes"]) for r in searched])
        rows = [(r["id"], r["copy"], r["start"], r["start"] + a, r["start"] + b + LENGTH)
                for r, offsets in zip(searched, found, strict=True) for a, b in runs(offsets)]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], pa.int64()) for i in range(5)], names=names)

    size, anchor, places = 0, None, set()
    for batch in batches:
        for row in batch.to_pylist():
            if row["anchor"] != anchor:
                places.clear()
                if size >= CHUNK:
                    yield solve()
                    held, size = [], 0
            # Repeated rows bring the same segment again, which is no earlier place.
            place = row["id"], row["copy"], row["start"]
            if place in places:
                continue
            places.add(place)
            held.append(row)
            size, anchor = size + len(row["bytes"]), row["anchor"]
    if held:
        yield solve()


def removed_ranges(texts: DataFrame) -> DataFrame:
    """Byte ranges to remove as ``id, copy, from, to``; ``texts`` has ``doc_id, id, copy, text``."""
    found = texts.where(F.octet_length("text") >= LENGTH).select("id", "copy", "text").mapInArrow(
        _segments_of, "id long, copy long, start long, windows long, anchor long, content long")
    repeated = found.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    # Stored as a table: columns of numbers take far less room there than in a checkpoint.
    folder = fresh_folder(texts.sparkSession, "segments")
    found.join(repeated, "anchor").write.parquet(folder)
    shared = texts.sparkSession.read.parquet(folder)
    place = F.struct("id", "copy", "start")
    # Read three times below, and much smaller than the segments.
    folder = fresh_folder(texts.sparkSession, "segment-contents")
    shared.groupBy("anchor", "content").agg(
        F.min(place).alias("first"), F.first("windows").alias("windows")).write.parquet(folder)
    contents = texts.sparkSession.read.parquet(folder)
    # Of equal segments all but the first go whole.
    copies = shared.join(contents.select("anchor", "content", "first"), ["anchor", "content"]).where(
        place != F.col("first")
    ).select("id", "copy", F.col("start").alias("from"), (F.col("start") + F.col("windows") + LENGTH - 1).alias("to"))
    # Segments that share an anchor but differ may still share some windows.
    mixed = contents.groupBy("anchor").count().where(F.col("count") > 1)

    def with_texts(anchors: DataFrame) -> DataFrame:
        wanted = contents.join(anchors.select("anchor"), "anchor").groupBy("first.id", "first.copy").agg(
            F.collect_list(F.struct("first.start", "windows", "anchor")).alias("wanted"))
        # With all columns of the texts, this join can share its shuffle of them with the last one.
        return texts.join(wanted, ["id", "copy"]).select("id", "copy", "text", "wanted", "doc_id")

    schema = with_types_of(shared, ["anchor", "id", "copy", "start", "windows"], "bytes binary")

    def cut(ids: list, copies: list, texts: list[str], wanted: list[list[dict]], _: list) -> list[list]:
        rows = []
        for doc, copy, text, parts in zip(ids, copies, texts, wanted, strict=True):
            data = text.encode()
            rows += [(p["anchor"], doc, copy, p["start"], p["windows"],
                      data[p["start"]:p["start"] + p["windows"] + LENGTH - 1]) for p in parts]
        return [[row[i] for row in rows] for i in range(6)]

    searched = (
        map_columns(with_texts(mixed.where(F.col("count") <= MOST_SEGMENTS)), schema, cut).repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_search, "id long, copy long, start long, from long, to long")
    )
    crowded = repeated_windows(with_texts(mixed.where(F.col("count") > MOST_SEGMENTS)))
    return copies.unionByName(searched.select("id", "copy", "from", "to")).unionByName(crowded)


def repeated_windows(parts: DataFrame) -> DataFrame:
    """``id, copy, from, to`` of each window that also starts earlier in one of the segments
    ``wanted`` of ``parts (id, copy, text, wanted, doc_id)``."""

    def fingerprints(ids: list, copies: list, texts: list[str], wanted: list[list[dict]], _: list) -> list[list]:
        rows = []
        for doc, copy, text, segments_of in zip(ids, copies, texts, wanted, strict=True):
            data = text.encode()
            rows += [(doc, copy, start, xxhash.xxh3_128_digest(data[start:start + LENGTH]))
                     for p in segments_of for start in range(p["start"], p["start"] + p["windows"])]
        return [[row[i] for row in rows] for i in range(4)]

    windows = map_columns(parts, with_types_of(parts, ["id", "copy"], "start long, window binary"), fingerprints)
    place = F.struct("id", "copy", "start")
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("places")).where(
        F.col("places") > 1).select("window", "first")
    return windows.join(firsts, "window").where(place != F.col("first")).select(
        "id", "copy", F.col("start").alias("from"), (F.col("start") + LENGTH).alias("to"))


def drop_repeated_spans(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_kept: bool = True,
) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if asked for,
    the bytes ``kept``.

    A missing text counts as an empty one.  Documents without an id come after all others.
    Of different texts with one id, that of the smaller hash comes first; equal rows count as
    one document and have equal results.
    """
    text = whole_text(text_column)
    texts = documents.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(id_column).cast("long"), F.lit(int(LAST))).alias("id"),
        F.xxhash64(text).alias("copy"), text.alias("text"),
    )
    ranges = removed_ranges(texts).groupBy("id", "copy").agg(
        F.collect_set(F.struct("from", "to")).alias("ranges"))
    joined = texts.join(ranges, ["id", "copy"], "left").select("doc_id", "text", "ranges")
    schema = with_types_of(
        joined, ["doc_id"],
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_kept)

    def remove(ids: list, texts: list[str], ranges: list[list[dict] | None]) -> list[list]:
        rows = []
        for doc_id, text, found in zip(ids, texts, ranges, strict=True):
            data, kept, place, spans = text.encode(), [], 0, 0
            reach = -1
            for start, end in sorted((r["from"], r["to"]) for r in found or ()):
                if start > reach:
                    spans += 1
                    kept.append(data[place:start])
                reach = place = max(reach, end)
            kept = b"".join([*kept, data[place:]])
            rows.append((doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        return [[row[i] for row in rows] for i in range(len(schema))]

    return map_columns(joined, schema, remove)
