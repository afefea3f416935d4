"""Inputs that are valid but unusual, and malformed payloads, with hand-written results.

All CSV bodies and payloads are made up for these tests.
"""

from __future__ import annotations

import pytest

from clicktrail.functions.json import json_object_entries, json_text_fields
from clicktrail.operators.marts import left_join_skipping_null_keys
from clicktrail.sources.landing import split_records


def test_csv_cells_of_any_length_and_lone_returns():
    long = "x" * 200_000
    assert split_records(f"a,b\n1,{long}\n") == [["a", "b"], ["1", long]]
    assert split_records("a,b\r\n1,x\ry\r\n") == [["a", "b"], ["1", "x\ry"]]


@pytest.mark.parametrize("payload, value", [
    ('{"k":"v"}', "v"), ('\n\t {"k":"v"} \n', "v"), ('{"k":"v"} trailing', ""), ('{"k":"v"}}', ""),
    ('{"k":5}', "5"), ('{"k":[1,2]}', "[1,2]"), ('{"k":null}', ""), ("[1]", ""), ("oops", ""), (None, None),
    ('{"k":"v"},{"k":"w"}', ""),
])
def test_json_payload_values(spark, payload, value):
    row = spark.createDataFrame([(payload,)], "p string").select(
        json_text_fields("p", ["k"])["k"].alias("k"), json_object_entries("p").alias("entries")).first()
    assert row.k == value
    assert (row.entries is not None) == bool(value or payload == '{"k":null}')


def test_left_join_reads_its_left_side_once(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "id long, key string")
    right = spark.createDataFrame([("a", 10), (None, 20)], "name string, amount long")
    joined = left_join_skipping_null_keys(left, right, "key", "name")
    assert {tuple(r) for r in joined.collect()} == {(1, "a", 10), (2, None, None), (3, "z", None)}
    assert "Union" not in joined._jdf.queryExecution().toString()
