"""Near-duplicate documents by improved consistent weighted sampling.

A text is a weighted set of five-word shingles, weighted by term and document frequency.
Consistent weighted sampling draws one shingle per sample so that two texts draw the same one
with the probability of their weighted Jaccard similarity.  Samples are banded; texts that
agree on a whole band are compared by the exact weighted similarity, and linked texts form a
group.

Equal texts are one node from the start.  Within a band's bucket every text is compared with
one leader, which settles a large group of copies at a cost in proportion to its members.
What the leaders leave apart is compared in blocks, inside the tasks, so that every two texts
of a bucket are compared or in one group.  The number of jobs does not grow with the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.llm.rows import Remembered, map_columns, portions, small_parts, whole_text
from clicktrail.session import checkpoint_root, fresh_folder

SHINGLE = 5
LEAST_SIMILARITY = 0.8
#: A pair at the least similarity shares one of the bands with probability 0.993.
BANDS, ROWS = 7, 3
#: Document frequencies are kept for this many hashed shingles, so their size is fixed.
FEATURES = 2**17
#: How much more a shingle of one document weighs than one that all documents have.
RARITY = 0.25
#: Characters of text in one block of a bucket, about; two blocks are compared in one group.
BLOCK = 2_000_000

#: Characters of text that are sampled at once, about.
PORTION = 2_000_000

Frequencies = tuple[np.ndarray, int]
Shingles = tuple[np.ndarray, np.ndarray]
WORD_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of numbers."""
    values = values + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_word_numbers = Remembered(xxhash.xxh3_64_intdigest)


def shingles(text: str) -> Shingles:
    """Distinct shingles of a text and how often each occurs.

    A text of one to four words is a single shingle; a text without words has none.
    """
    words = text.lower().split()
    numbers = np.fromiter(map(_word_numbers.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(words))
    total = np.zeros(len(words) - size + 1 if size else 0, dtype=np.uint64)
    for k in range(size):
        total = total * WORD_BASE + numbers[k:k + len(total)]
    return np.unique(total, return_counts=True)


def feature_of(values: np.ndarray) -> np.ndarray:
    return (mix(values, 1) % np.uint64(FEATURES)).astype(np.int64)


def weights(values: np.ndarray, counts: np.ndarray, frequencies: Frequencies) -> np.ndarray:
    """Term frequency times a smoothed inverse document frequency.

    The smoothing keeps the shared wording of a large group of copies from losing its weight
    against the few words in which they differ.
    """
    documents, total = frequencies
    rare = 1 - np.log(documents[feature_of(values)]) / np.log(max(total, 2))
    return counts * (1 + RARITY * np.clip(rare, 0, 1))


def uniform(values: np.ndarray, seed: int) -> np.ndarray:
    return ((mix(values, seed) >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-24)


def band_keys(texts: list[str], frequencies: Frequencies) -> list[list[int]]:
    """The keys of each text's bands; none for a text without words."""
    sets = [shingles(text) for text in texts]
    sizes = np.array([len(values) for values, _ in sets])
    filled = np.flatnonzero(sizes)
    keys: list[list[int]] = [[] for _ in texts]
    if not len(filled):
        return keys
    values = np.concatenate([sets[i][0] for i in filled])
    logs = np.log(weights(values, np.concatenate([sets[i][1] for i in filled]), frequencies)).astype(np.float32)
    starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
    owner = np.repeat(np.arange(len(filled)), sizes[filled])
    for band in range(BANDS):
        key = np.full(len(filled), band, dtype=np.uint64)
        for row in range(ROWS):
            seed = 10 + 5 * (band * ROWS + row)
            # r and c follow the gamma distribution of shape 2; beta shifts the grid of steps.
            r = -np.log(uniform(values, seed) * uniform(values, seed + 1))
            beta = uniform(values, seed + 2)
            step = np.floor(logs / r + beta)
            c = -np.log(uniform(values, seed + 3) * uniform(values, seed + 4))
            rank = np.log(c) - r * (step - beta + 1)
            least = np.minimum.reduceat(rank, starts)
            drawn = np.flatnonzero(rank == least[owner])
            _, first = np.unique(owner[drawn], return_index=True)
            drawn = drawn[first]
            key = mix(key ^ values[drawn] ^ step[drawn].astype(np.int64).astype(np.uint64), 3)
        for i, value in zip(filled.tolist(), key.view(np.int64).tolist(), strict=True):
            keys[i].append(value)
    return keys


def set_similarity(a: Shingles, b: Shingles, frequencies: Frequencies) -> float:
    """Weighted Jaccard similarity of two sets of shingles; 1 for two empty sets."""
    (values_a, counts_a), (values_b, counts_b) = a, b
    if not len(values_a) and not len(values_b):
        return 1.0
    weights_a, weights_b = weights(values_a, counts_a, frequencies), weights(values_b, counts_b, frequencies)
    _, in_a, in_b = np.intersect1d(values_a, values_b, assume_unique=True, return_indices=True)
    shared = np.minimum(weights_a[in_a], weights_b[in_b]).sum()
    return float(shared / (weights_a.sum() + weights_b.sum() - shared))


def similarity(a: str, b: str, frequencies: Frequencies) -> float:
    """Weighted Jaccard similarity of two texts; 1 for two texts without words."""
    return set_similarity(shingles(a), shingles(b), frequencies)


def links_within(
    texts: list[str], labels: list[str], visiting: list[bool], frequencies: Frequencies, least: float,
) -> list[tuple[int, int]]:
    """Links between the visiting texts and all others that join the labels of similar texts.

    A visiting text is held against all texts at once: the weights it shares with each are
    summed over the shingles of the whole block.  Labels that are joined need no second link.
    """
    sets = [shingles(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(values) for values, _ in sets])
    values = np.concatenate([values for values, _ in sets])
    weight = weights(values, np.concatenate([counts for _, counts in sets]), frequencies)
    totals = np.bincount(owner, weight, minlength=len(texts))
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    distinct, place = np.unique(values, return_inverse=True)
    own, links = np.zeros(len(distinct)), []
    _, group = np.unique(labels, return_inverse=True)
    for i in np.flatnonzero(visiting):
        mine = slice(starts[i], starts[i + 1])
        own[place[mine]] = weight[mine]
        shared = np.bincount(owner, np.minimum(own[place], weight), minlength=len(texts))
        own[place[mine]] = 0
        similar = shared >= least * (totals[i] + totals - shared)
        while len(apart := np.flatnonzero(similar & (group != group[i]))):
            links.append((int(i), int(apart[0])))
            group[group == group[apart[0]]] = group[i]
    return links


def document_frequencies(texts: DataFrame) -> Frequencies:
    """Documents of ``texts (text)`` by hashed shingle, at least 1 each, and their number.

    What an average feature counts by chance is taken off, so the numbers stay meaningful
    however many shingles share a feature.
    """

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        found, total = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            total += batch.num_rows
            for part in small_parts(batch):
                values = [shingles(text)[0] for text in part.column(0).to_pylist()]
                found += np.bincount(feature_of(np.concatenate(values)), minlength=FEATURES)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*used.tolist(), -1], pa.int32()), pa.array([*found[used].tolist(), total], pa.int64())],
            names=["feature", "documents"],
        )

    rows = texts.mapInArrow(count, "feature int, documents long").groupBy("feature").agg(
        F.sum("documents").alias("documents")
    ).toPandas()  # at most FEATURES + 1 rows
    totals = dict(zip(rows["feature"], rows["documents"], strict=True))
    total = int(totals.pop(-1, 0))
    documents = np.zeros(FEATURES)
    documents[np.fromiter(totals, dtype=np.int64, count=len(totals))] = list(totals.values())
    return np.maximum(documents - np.median(documents), 1), total


@lru_cache(maxsize=2)
def _value(shared: Broadcast) -> Frequencies:
    return shared.value


def linked(pairs: DataFrame, texts: DataFrame, frequencies: Broadcast, least: float) -> DataFrame:
    """The ``pairs (node, leader)`` whose texts are similar enough; ``texts`` has ``node, text``."""

    def compare(members: list, leaders: list, a: list[str], b: list[str]) -> list[list]:
        sets = {text: shingles(text) for text in {*a, *b}}
        kept = [i for i in range(len(members))
                if set_similarity(sets[a[i]], sets[b[i]], _value(frequencies)) >= least]
        return [[members[i] for i in kept], [leaders[i] for i in kept]]

    leader_texts = texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text"))
    with_texts = pairs.join(texts, "node").join(leader_texts, "leader")
    return map_columns(
        with_texts.select("node", "leader", "text", "leader_text"),
        StructType.fromDDL("node string, leader string"), compare,
    ).distinct()


def find_links(members: DataFrame, texts: DataFrame, frequencies: Broadcast, least: float) -> DataFrame:
    """Links ``(node, leader)`` that join all similar texts of ``members (node, bucket)``.

    Every text is compared with the leader, the smallest node, of each of its buckets.  Where
    a bucket then holds texts of several groups, these are compared with each other.
    """
    leading = members.groupBy("bucket").agg(F.min("node").alias("leader"))
    led = members.join(leading, "bucket").where(F.col("node") != F.col("leader")).checkpoint()
    found = linked(led.select("node", "leader").distinct(), texts, frequencies, least).checkpoint()
    labels = components(found)
    named = led.join(labels, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("label"))
    return found.union(linked_in_blocks(named, texts, frequencies, least)).checkpoint()


def linked_in_blocks(named: DataFrame, texts: DataFrame, frequencies: Broadcast, least: float) -> DataFrame:
    """Links between texts of different labels in the buckets of ``named (bucket, node, label)``.

    The largest label of a bucket needs no comparison within itself.  All other texts are cut
    into blocks that visit each other and the blocks of the largest label, so a group of two
    blocks has bounded size, and few texts outside a large label mean few visits.
    """
    sized = named.join(texts.select("node", F.char_length("text").alias("size")), "node")
    of_label = sized.groupBy("bucket", "label").agg(F.sum("size").alias("size"))
    of_bucket = of_label.groupBy("bucket").agg(
        F.max(F.struct("size", "label")).alias("main"), F.sum("size").alias("total"), F.count("*").alias("labels"),
    ).where(F.col("labels") > 1).select(
        "bucket", F.col("main.label").alias("main"),
        F.ceil((F.col("total") - F.col("main.size")) / BLOCK).alias("others"),
        F.ceil(F.col("main.size") / BLOCK).alias("mains"),
    )
    is_main, place = F.col("label") == F.col("main"), F.xxhash64("node")
    block = F.when(is_main, F.col("others") + F.pmod(place, "mains")).otherwise(F.pmod(place, "others"))
    last = F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    visits = (
        named.join(of_bucket, "bucket").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .where(F.col("block") != F.col("other"))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "node", "label", (F.col("block") < F.col("other")).alias("visiting"))
    )

    def compare(group):
        import pyarrow as pa

        nodes, *columns = (group[name].to_pylist() for name in ("node", "text", "label", "visiting"))
        links = [sorted((nodes[i], nodes[j])) for i, j in links_within(*columns[:3], _value(frequencies), least)]
        return pa.table({"node": pa.array([high for _, high in links], pa.string()),
                         "leader": pa.array([low for low, _ in links], pa.string())})

    return visits.join(texts, "node").groupBy("bucket", "low", "high").applyInArrow(
        compare, "node string, leader string")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every linked node; a component is named by its smallest node."""
    edges = links.select(F.col("node").alias("a"), F.col("leader").alias("b"))
    edges = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component"))
    labels = labels.select(F.col("a").alias("node"), "component").checkpoint()
    while True:
        # A node takes the smallest name among its neighbours, then that name's own name.
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(
            F.min("component").alias("near"))
        better = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("name"))
        names = better.select(F.col("node").alias("name"), F.col("name").alias("further"))
        better = better.join(names, "name", "left").select(
            "node", "old", F.least("name", F.coalesce("further", "name")).alias("component")).checkpoint()
        labels = better.select("node", "component")
        if better.where(F.col("old") != F.col("component")).isEmpty():
            return labels


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    least_similarity: float = LEAST_SIMILARITY,
) -> DataFrame:
    """Per document: ``doc_id``, ``group_id`` (the smallest id in its group), ``group_size``
    and ``text_key``, equal for equal texts.

    A document without near duplicates is a group of one.  Missing and empty texts are equal
    texts.  Repeated rows stay and belong to one group; groups in which no document has an id
    have none.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.md5(whole_text(text_column)).alias("node"),
        whole_text(text_column).alias("text"),
    )
    nodes = rows.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    frequencies = document_frequencies(rows.select("text"))
    shared = spark.sparkContext.broadcast(frequencies)
    # Each copy draws the same samples; the first aggregation leaves one row for each text.
    keys = map_columns(
        rows.select("node", "text"), StructType.fromDDL("node string, keys array<long>"),
        lambda node, text: [node, [
            keys for part in portions([len(t) for t in text], PORTION)
            for keys in band_keys(text[part], _value(shared))
        ]],
    )
    members = (
        keys.groupBy("node").agg(F.first("keys").alias("keys"))
        .select("node", F.explode("keys").alias("bucket")).checkpoint()
    )
    # Texts that share a bucket with another, each read from the first document that has it.
    crowded = members.groupBy("bucket").count().where(F.col("count") > 1).select("bucket")
    members = members.join(crowded, "bucket").select("node", "bucket").checkpoint()
    wanted = members.select("node").distinct().join(nodes, "node").select(
        F.col("node").alias("wanted"), "first_id")
    folder = fresh_folder(spark, "texts")
    rows.join(
        wanted, (F.col("node") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    ).select("node", "text").write.parquet(folder)
    links = find_links(members, spark.read.schema("node string, text string").parquet(folder),
                       shared, least_similarity)
    named = nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = named.groupBy("component").agg(
        F.min("first_id").alias("group_id"), F.sum("copies").alias("group_size"))
    return rows.select("doc_id", "node").join(
        named.join(groups, "component").select("node", "group_id", "group_size"), "node"
    ).select("doc_id", "group_id", "group_size", F.col("node").alias("text_key"))
