"""Operators that compare documents, on small corpora made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter

from clicktrail.llm import near_duplicates, repeated_spans
from clicktrail.llm.line_templates import DEPTH, FIELD, LEAST_DOCUMENTS, line_report, mask
from clicktrail.llm.near_duplicates import (
    LEAST_SIMILARITY, band_keys, document_frequencies, find_links, near_duplicate_groups, similarity,
)
from clicktrail.llm.repeated_spans import LENGTH, drop_repeated_spans
from clicktrail.llm.toxicity import toxicity_scores
from corpus_pipeline import drop_contaminated

SCHEMA = "doc_id long, text string"


def removed_by_hand(rows: list[tuple[int, str]]) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        marked = [False] * len(data)
        for start in range(len(data) - LENGTH + 1):
            part = data[start:start + LENGTH]
            if part in seen:
                marked[start:start + LENGTH] = [True] * LENGTH
            seen.add(part)
        kept = bytes(b for b, m in zip(data, marked, strict=True) if not m)
        spans = sum(m and not before for m, before in zip(marked, [False, *marked], strict=False))
        result[doc_id] = (len(data), sum(marked), spans, hashlib.sha256(kept).hexdigest())
    return result


def test_repeated_spans_equal_brute_force(spark):
    chance = random.Random(3)
    words = ["the", "of", "ünd", "alpha", "ga", "x", "12"]
    text = lambda n: " ".join(chance.choices(words, k=n))
    shared, rows = text(300), []
    for i in range(40):
        place = chance.randint(0, 900)
        rows.append((i, text(chance.randint(0, 80)) + shared[place:place + chance.randint(50, 400)] + text(20)))
    rows += [(40, "ab" * 200), (41, "a" * 350), (42, shared), (43, shared), (44, "")]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in drop_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == removed_by_hand(rows)
    assert drop_repeated_spans(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_passage_between_many_different_texts_is_spread_over_tasks(spark, monkeypatch):
    chance, most, search = random.Random(7), 20, repeated_spans._search
    text = lambda n: "".join(chance.choices("abcdefgh ", k=n))
    shared = text(150)
    rows = [(i, text(100) + shared + text(100)) for i in range(60)]

    def bounded(batches):
        batches = list(batches)
        anchors = Counter(anchor for batch in batches for anchor in batch.column(0).to_pylist())
        assert max(anchors.values(), default=0) <= most
        yield from search(iter(batches))

    monkeypatch.setattr(repeated_spans, "MOST_SEGMENTS", most, raising=False)
    monkeypatch.setattr(repeated_spans, "_search", bounded)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in drop_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == removed_by_hand(rows)


def test_a_repeated_row_is_no_earlier_document(spark):
    chance = random.Random(9)
    text = lambda n: "".join(chance.choices("abcdefgh ", k=n))
    shared = text(130)
    rows = [(1, text(90) + shared + text(90)), (2, text(80) + shared + text(70)), (3, None), (None, text(200))]
    found = {(r.doc_id, r.n_removed) for r in drop_repeated_spans(
        spark.createDataFrame([*rows, rows[0], rows[0]], SCHEMA)).collect()}
    assert found == {(1, 0), (2, 130), (3, 0), (None, 0)}


def test_near_duplicates_share_a_group(spark):
    chance = random.Random(5)
    text = [f"w{chance.randint(0, 10**6)}" for _ in range(300)]
    near = [*text[:150], "changed", *text[151:]]
    rows = [(5, " ".join(text)), (3, " ".join(near)), (9, " ".join(text)), (1, " ".join(text[::-1])), (7, None), (8, "")]
    groups = {r.doc_id: (r.group_id, r.group_size)
              for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert groups == {5: (3, 3), 3: (3, 3), 9: (3, 3), 1: (1, 1), 7: (7, 2), 8: (7, 2)}
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_meet_every_leader_though_the_first_is_unlike_them(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    near = " ".join(f"w{i}" for i in range(200))
    texts = spark.createDataFrame([("a", "quite another text of its own"), ("b", near), ("c", f"{near} end")],
                                  "node string, text string")
    members = spark.createDataFrame([("a", 1), ("c", 1), ("b", 2), ("c", 2)], "node string, bucket long")
    shared = spark.sparkContext.broadcast(document_frequencies(texts.select("text")))
    links = find_links(members, texts, shared, 0.8)
    assert [tuple(link) for link in links.collect()] == [("c", "b")]


def test_groups_join_all_similar_texts_that_share_a_bucket(spark):
    chance, rows = random.Random(11), []
    words = lambda n: [f"w{chance.randint(0, 10**6)}" for _ in range(n)]
    common = words(200)
    for _ in range(60):  # pairs of near copies; texts of different pairs are about half alike
        place = chance.randint(0, 180)
        pair = [*common[:place], *words(20), *common[place + 20:]]
        for _ in range(2):
            copy = list(pair)
            for _ in range(2):
                copy[chance.randint(0, 199)] = words(1)[0]
            rows.append((len(rows), " ".join(copy)))
    documents = spark.createDataFrame(rows, SCHEMA)
    frequencies = document_frequencies(documents.select("text"))
    keys = dict(zip([i for i, _ in rows], map(set, band_keys([text for _, text in rows], frequencies)), strict=True))
    texts, group = dict(rows), {i: i for i in keys}
    for a, b in itertools.combinations(sorted(keys), 2):
        if keys[a] & keys[b] and similarity(texts[a], texts[b], frequencies) >= LEAST_SIMILARITY:
            low, high = sorted((group[a], group[b]))
            group = {i: low if name == high else name for i, name in group.items()}
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(documents).collect()} == group


def test_blocks_of_a_bucket_give_the_links_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3_000)  # a few texts each
    chance = random.Random(3)
    word = lambda: f"w{chance.randint(0, 10**6)}"
    rows = []
    for size in (12, 3, 3, 1, 1, 1):  # groups of near copies in one bucket
        text = [word() for _ in range(100)]
        for _ in range(size):
            rows.append((f"{len(rows):02}", " ".join([*text, word()]), len(rows) - len(rows) % 2 if size == 12 else len(rows)))
    texts = spark.createDataFrame([row[:2] for row in rows], "node string, text string")
    named = spark.createDataFrame([(1, node, f"{label:02}") for node, _, label in rows],
                                  "bucket long, node string, label string")
    shared = spark.sparkContext.broadcast(document_frequencies(texts.select("text")))
    group = {node: f"{label:02}" for node, _, label in rows}
    for high, low in near_duplicates.linked_in_blocks(named, texts, shared, 0.8).collect():
        assert low < high and similarity(dict(r[:2] for r in rows)[low], dict(r[:2] for r in rows)[high], shared.value) >= 0.8
        group = {node: group[low] if name == group[high] else name for node, name in group.items()}
    sizes = sorted(Counter(group.values()).values())
    assert sizes == [1, 1, 1, 3, 3, 12]


def test_recurring_templates_leave_all_but_the_first_document(spark):
    names = ["ann", "bob", "cy", "dee"]
    rows = [(i, f"own{chr(97 + i)} line only {chr(98 + i)} here\nPosted by user{i} on day {i}\n"
                f"All of this was written by {names[i % 4]}{chr(97 + i)}") for i in range(12)] + [(99, None)]
    report = {r.doc_id: r for r in line_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert report[0].text == rows[0][1]
    assert all(report[i].text == rows[i][1].split("\n")[0] for i in range(1, 12))
    assert report[99].text is None


def test_clean_lines_stay(spark):
    word = lambda *numbers: "q" + "".join(chr(97 + n) for n in numbers)
    opening = [(i, f"we ship the {word(i, 1)} {word(i, 2)} {word(i, 3)}") for i in range(12)]
    # Five documents with two forms of one template each.
    twice = [(20 + i, "\n".join(f"this page was last changed by {word(i, k)}" for k in (4, 5))) for i in range(5)]
    notice = "all rights to these pages are reserved"
    shared = [(40, f"a line\n{word(7, 7)} stays"), (40, f"another line of its own\n{notice}")]
    notices = [(30 + i, notice) for i in range(10)]
    rows = opening + twice + shared + notices + [(None, notice)]
    left = Counter((r.doc_id, r.text) for r in line_report(spark.createDataFrame(rows, SCHEMA)).collect())
    assert left == Counter([*opening, *twice, shared[0], (40, "another line of its own"), notices[0], (None, notice)]
                           + [(i, "") for i, _ in notices[1:]])
    assert line_report(spark.createDataFrame([], SCHEMA)).count() == 0


def templates_by_hand(rows: list[tuple[int, str]], least: int) -> dict[int, str]:
    """What line deduplication leaves, for lines of at most 50 words and unique ids."""
    leaves: dict[tuple, dict[tuple, set]] = {}
    for doc_id, text in rows:
        for words in filter(None, map(mask, text.split("\n"))):
            leaves.setdefault((len(words), *words[:DEPTH]), {}).setdefault(tuple(words), set()).add(doc_id)
    first = {}
    for forms in leaves.values():
        steady = Counter()
        for form, ids in forms.items():
            steady.update({place: len(ids) for place in enumerate(form)})
        templates: dict[tuple, list] = {}
        for form in forms:
            later = [w if w != FIELD and steady[i, w] >= least else None for i, w in enumerate(form)][DEPTH:]
            if later.count(None) <= 0.5 * len(later):
                templates.setdefault(tuple(later), []).append(form)
        for same in templates.values():
            ids = set().union(*(forms[form] for form in same))
            if len(ids) >= least:
                first.update(dict.fromkeys(same, min(ids)))
    return {doc_id: "\n".join(line for line in text.split("\n")
                              if first.get(tuple(mask(line)), doc_id) == doc_id) for doc_id, text in rows}


def test_templates_equal_those_by_hand(spark):
    chance = random.Random(13)
    line = lambda: " ".join(chance.choices(["the", "old", "sea", "7", "x1", "wind"], weights=[9, 4, 2, 1, 1, 1],
                                           k=chance.randint(0, 7)))
    rows = [(i, "\n".join(line() for _ in range(chance.randint(1, 9)))) for i in range(150)]
    left = {r.doc_id: r.text for r in line_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert left == templates_by_hand(rows, LEAST_DOCUMENTS) != dict(rows)


def test_long_lines_stay_in_their_first_document_only(spark):
    long = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(51))
    short = long.rsplit(" ", 1)[0]
    rows = [(4, f"one\n{long}"), (2, f"{long}\ntwo\n{long}"), (7, short), (8, short), (9, f"{long} more")]
    left = {r.doc_id: r.text for r in line_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert left == dict(rows) | {4: "one"}


def test_contaminated_documents_go_whatever_their_id(spark, tmp_path):
    item = "which of these seven old rivers flows north past the quiet harbour town before winter"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item} then"), (3, f"now {item}"), (3, "a clean text"), (None, None)]
    kept = drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert {tuple(row) for row in kept} == {(3, "a clean text"), (None, None)}


def test_toxicity_on_held_out_documents(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scores = toxicity_scores(spark.read.parquet(f"{root}/documents.parquet"), labels)
    held = scores.where("held_out").join(labels, "doc_id").toPandas()
    toxic = held["toxic"] == 1
    assert (held["predicted"][toxic] == 1).mean() > 0.85
    assert (held["predicted"][~toxic] == 1).mean() < 0.02
