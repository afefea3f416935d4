"""Loading folders of CSV files made up for the tests, cut into small blocks."""

from __future__ import annotations

import csv
import datetime as dt
import pathlib
import random

import pytest

from clicktrail.plans.load import DifferentHeaders, TableNameCollision, load_csv_folder
from clicktrail.session import checkpoint_root, fresh_folder, local_path
from clicktrail.sources.csv_files import csv_lines


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of 700 bytes, far shorter than some of the cells."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write_csv(path, rows, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_no_record_is_lost_or_split_at_a_block_border(spark, small_blocks, tmp_path, line_end):
    chance = random.Random(4)
    parts = ["a", ",", '"', "\n", '"\n"', "é", " ", "\r", "word, word\n"]
    text = lambda most: "x" + "".join(chance.choices(parts, k=chance.randint(0, most))) + "x"
    rows = [[str(i), text(12), text(1500 if i % 40 == 7 else 5)] for i in range(200)]
    write_csv(tmp_path / "deep" / "Notes.csv", [["id", "text", "more\nlines"], *rows], line_end)
    assert csv_lines(spark, str(tmp_path)).select("block").distinct().count() > 20
    warehouse = fresh_folder(spark, "raw-tables")
    report = load_csv_folder(spark, str(tmp_path), warehouse).collect()
    assert [tuple(r) for r in report] == [
        ("notes", 1, "id", "bigint", 200, 200), ("notes", 2, "text", "string", 200, 200),
        ("notes", 3, "more\nlines", "string", 200, 200)]
    loaded = spark.read.parquet(f"{warehouse}/notes").collect()
    assert sorted(map(tuple, loaded)) == [(int(i), a, b) for i, a, b in rows]


def test_datetimes_show_in_the_first_values_across_blocks(spark, small_blocks, tmp_path):
    time = lambda i, most: "2025-03-03 10:00:00" if i < most else f"text {i}"
    # Every other cell of the last two columns is missing, so their first 100 values are in 200 records.
    rows = [[str(i), *("NA" if i % 2 else time(i // 2, most) for most in (81, 80))] for i in range(400)]
    write_csv(tmp_path / "times.csv", [["id", "mostly", "too few"], *rows])
    report = load_csv_folder(spark, str(tmp_path), fresh_folder(spark, "raw-tables")).collect()
    assert [tuple(r)[2:] for r in report] == [
        ("id", "bigint", 400, 400), ("mostly", "timestamp", 400, 81), ("too few", "string", 400, 200)]


def test_records_are_stored_once_on_the_way(spark, tmp_path):
    chance = random.Random(5)
    write_csv(tmp_path / "in" / "codes.csv", [["code"], *([chance.randbytes(50).hex()] for _ in range(20_000))])
    root = pathlib.Path(local_path(checkpoint_root(spark)))
    stored = lambda: sum(file.stat().st_size for file in root.rglob("*.parquet"))
    before = stored()
    load_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "tables"))
    assert 0 < stored() - before < (tmp_path / "in" / "codes.csv").stat().st_size


def test_parts_repeated_names_and_byte_order_marks(spark, tmp_path):
    header = ["﻿id", "at", "id", "ID"]
    write_csv(tmp_path / "events.csv" / "part-0.csv", [header, ["1", "2025-03-03 10:00:00.5", "NA", "x"]])
    write_csv(tmp_path / "events.csv" / "part-1.csv", [header, ["2", "2025-03-04 00:00:00", "", "y"], ["3"]])
    write_csv(tmp_path / "only header.csv", [["a", "b"]])
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "notes.txt").write_text("not a table")
    warehouse = fresh_folder(spark, "raw-tables")
    report = {tuple(r) for r in load_csv_folder(spark, str(tmp_path), warehouse).collect()}
    assert report == {
        ("events", 1, "id", "bigint", 3, 3), ("events", 2, "at", "timestamp", 3, 2),
        ("events", 3, "id.1", "string", 3, 0), ("events", 4, "ID.2", "string", 3, 2),
        ("only header", 1, "a", "string", 0, 0), ("only header", 2, "b", "string", 0, 0)}
    assert spark.read.parquet(f"{warehouse}/events").where("id = 1").first()["at"] == dt.datetime(
        2025, 3, 3, 10, 0, 0, 500000)


def test_tables_that_cannot_be_told_apart(spark, tmp_path):
    write_csv(tmp_path / "one" / "events.csv" / "part-0.csv", [["a"], ["1"]])
    write_csv(tmp_path / "one" / "events.csv" / "part-1.csv", [["b"], ["1"]])
    with pytest.raises(DifferentHeaders):
        load_csv_folder(spark, str(tmp_path), fresh_folder(spark, "raw-tables"))
    write_csv(tmp_path / "two" / "Events.csv", [["a"], ["1"]])
    with pytest.raises(TableNameCollision):
        load_csv_folder(spark, str(tmp_path), fresh_folder(spark, "raw-tables"))
