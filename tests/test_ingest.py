"""CSV landing ingestion: discovery, parsing, null tokens, datetime detection, typing, loads."""

from __future__ import annotations

import datetime as dt
import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicktrail.operators import ingest
from clicktrail.plans.load import MissingTableName, TableNameCollision, load_raw_files, stage_records
from clicktrail.session import fresh_folder
from clicktrail.sources import landing
from clicktrail.sources.logs import read_table

LANDING_SCHEMA = "object_key string, last_modified timestamp_ntz, size_bytes bigint, body string"
WHEN = dt.datetime(2025, 3, 3)


def objects(spark, *pairs):
    return spark.createDataFrame(
        [(key, WHEN, len(body.encode()), body) for key, body in pairs], LANDING_SCHEMA
    )


def cells_for(spark, body, tokens=ingest.DEFAULT_NULL_TOKENS):
    cells = landing.read_csv_objects(objects(spark, ("t.csv", body)))
    return ingest.normalize_null_tokens(cells, tokens)


def column_values(header, values):
    return "\n".join([header, *values]) + "\n"


def test_discovery_keeps_lower_case_csv_at_any_depth(spark):
    found = landing.discover_csv_objects(
        objects(spark, ("a.csv", "x\n1"), ("sub/B.csv", "x\n1"), ("c.CSV", "x\n1"),
                ("e.txt", "x\n1"), ("d.csv.bak", "x\n1"), ("deep/er/f.csv", "x\n1"))
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a.csv", "a"), ("deep/er/f.csv", "f"), ("sub/B.csv", "b")
    ]


def test_parsing_matches_an_independent_csv_parser(spark, sf001):
    lo = read_table(spark, sf001, "landing_objects")
    ours = {
        (r.object_key, r.record_number, r.column_position): r.value
        for r in landing.read_csv_objects(lo).collect()
    }
    expected = {}
    for row in landing.csv_objects(lo).collect():
        frame = pd.read_csv(io.StringIO(row.body), dtype=str, keep_default_na=False, header=None)
        header, records = list(frame.iloc[0]), frame.iloc[1:]
        for r, (_, record) in enumerate(records.iterrows(), start=1):
            for c, name in enumerate(header, start=1):
                value = record.iloc[c - 1]
                expected[(row.object_key, r, c)] = None if pd.isna(value) else value
    assert ours == expected


def test_quoted_cells_short_records_and_blank_lines(spark):
    body = 'a,b,c\r\n"{""k"":""x,y""}","line\nbreak",3\n\n1,2\n4,5,6,7'
    got = sorted((r.record_number, r.column_position, r.column_name, r.value)
                 for r in landing.read_csv_objects(objects(spark, ("q.csv", body))).collect())
    assert got == [
        (1, 1, "a", '{"k":"x,y"}'), (1, 2, "b", "line\nbreak"), (1, 3, "c", "3"),
        (2, 1, "a", "1"), (2, 2, "b", "2"), (2, 3, "c", None),
        (3, 1, "a", "4"), (3, 2, "b", "5"), (3, 3, "c", "6"),
    ]


def test_null_tokens_are_exact(spark):
    values = ["", "NA", "null", "na", " NA", "Null", "#N/A N/A", "x"]
    body = column_values("k,v", [f"{i},{v}" for i, v in enumerate(values)])
    cells = cells_for(spark, body).where("column_name = 'v'")
    got = [r.value for r in cells.orderBy("record_number").collect()]
    assert got == [None, None, None, "na", " NA", "Null", None, "x"]


@pytest.mark.parametrize(
    "values, expected",
    [
        (["2019-10-01"] * 81 + ["junk"] * 19, True),
        (["2019-10-01"] * 80 + ["junk"] * 20, False),
        (["2019-10-01 10:00:00"] * 50 + ["10/01/2019 10:00:00"] * 50, False),
        (["2019/10/01"] * 100, False),
        (["2019-10-01"] * 100 + ["junk"] * 900, True),
        (["2019-13-45"] * 100, True),
    ],
)
def test_datetime_detection(spark, values, expected):
    detected = ingest.detect_datetime_columns(cells_for(spark, column_values("d", values))).first()
    assert detected.is_datetime is expected
    assert detected.sampled == min(100, len(values))


def test_coercion_forms_and_failures(spark):
    values = ["2019-10-01T04:00:17+02:00", "2019-10-01 04:00:17.123456", "10/01/2019 04:00:17",
              "2019/10/01 04:00:17", "2019-10-01", "10/01/2019", "2019-13-45", "TBD", "2025",
              "2019-10-01T04:00:17Z", "2019-10-01T04:00:17.123Z"]
    frame = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.value: r.parsed for r in frame.select("value", ingest.parse_wall_clock(F.col("value")).alias("parsed")).collect()}
    assert got == {
        "2019-10-01T04:00:17+02:00": dt.datetime(2019, 10, 1, 4, 0, 17),
        "2019-10-01 04:00:17.123456": dt.datetime(2019, 10, 1, 4, 0, 17, 123000),
        "10/01/2019 04:00:17": dt.datetime(2019, 10, 1, 4, 0, 17),
        "2019/10/01 04:00:17": dt.datetime(2019, 10, 1, 4, 0, 17),
        "2019-10-01": dt.datetime(2019, 10, 1),
        "10/01/2019": dt.datetime(2019, 10, 1),
        "2019-13-45": None, "TBD": None, "2025": None,
        "2019-10-01T04:00:17Z": dt.datetime(2019, 10, 1, 4, 0, 17),
        "2019-10-01T04:00:17.123Z": dt.datetime(2019, 10, 1, 4, 0, 17, 123000),
    }


def test_detected_columns_are_coerced_with_failures_as_null(spark):
    values = ["2019-10-01"] * 100 + ["junk"] * 900
    cells = cells_for(spark, column_values("d", values))
    coerced = ingest.coerce_datetimes(cells, ingest.detect_datetime_columns(cells))
    assert coerced.count() == 1000
    assert coerced.where(F.col("parsed").isNull()).count() == 900


def test_type_inference(spark):
    body = (
        "ints,floats,bools,flags,empty,padded,huge,dates\n"
        "1,1,True,t,,1,99999999999999999999,2019-10-01\n"
        ",2.5,false,f,NA, 2,1,2019-10-02\n"
        "-3,1e3,TRUE,t,,3,2,2019-10-03\n"
    )
    cells = cells_for(spark, body)
    types = {r.column_name: r.type for r in
             ingest.infer_column_types(cells, ingest.detect_datetime_columns(cells)).collect()}
    assert types == {"ints": "bigint", "floats": "double", "bools": "boolean", "flags": "string",
                     "empty": "string", "padded": "string", "huge": "double", "dates": "timestamp"}


def test_load_writes_typed_tables_and_replaces_them(spark):
    warehouse = fresh_folder(spark, "test-warehouse")
    first = objects(spark, ("in/searches_1.csv", "id,n,at\ns1,1,2019-10-01 10:00:00\ns2,,2019-10-02 11:00:00\n"))
    report = load_raw_files(spark, first, warehouse)
    assert [tuple(r) for r in report.collect()] == [("searches_1", "in/searches_1.csv", 2, 3)]
    table = spark.read.parquet(f"{warehouse}/searches_1")
    assert table.dtypes == [("id", "string"), ("n", "bigint"), ("at", "timestamp_ntz")]
    again = objects(spark, ("in/searches_1.csv", "id,flag\ns9,true\n"))
    load_raw_files(spark, again, warehouse)
    table = spark.read.parquet(f"{warehouse}/searches_1")
    assert table.dtypes == [("id", "string"), ("flag", "boolean")]
    assert [tuple(r) for r in table.collect()] == [("s9", True)]


def test_many_objects_take_no_more_spark_jobs_than_few(spark):
    tracker, warehouse = spark.sparkContext.statusTracker(), fresh_folder(spark, "test-warehouse")

    def jobs_to_load(n):
        before = max(tracker.getJobIdsForGroup(None), default=0)
        exports = [(f"t{i}.csv", f"id,table\n{i},x\n{i + 1},y\n" if i % 5 else "id,table\n") for i in range(n)]
        assert load_raw_files(spark, objects(spark, *exports), warehouse).count() == n
        return max(tracker.getJobIdsForGroup(None)) - before

    few = jobs_to_load(6)
    warehouse = fresh_folder(spark, "test-warehouse")
    assert jobs_to_load(60) < few + 20
    assert sorted(os.listdir(warehouse)) == sorted(f"t{i}" for i in range(60))
    assert [tuple(r) for r in spark.read.parquet(f"{warehouse}/t7").collect()] == [(7, "x"), (8, "y")]
    assert spark.read.parquet(f"{warehouse}/t5").dtypes == [("id", "string"), ("table", "string")]


def test_objects_from_one_file_are_parsed_by_several_tasks(spark):
    landed = fresh_folder(spark, "test-landing")
    # Made-up cells that hardly compress.
    exports = [(f"t{i}.csv", "x\n" + os.urandom(250_000).hex() + "\n") for i in range(16)]
    objects(spark, *exports).coalesce(1).write.parquet(landed)
    staged = stage_records(spark, spark.read.parquet(landed), fresh_folder(spark, "test-records"))
    assert staged.count() == 16 and staged.select("_metadata.file_path").distinct().count() > 1


def test_few_tables_are_not_written_by_many_tasks(spark):
    tracker, before = spark.sparkContext.statusTracker(), spark.conf.get("spark.sql.shuffle.partitions")
    earlier = set(tracker.getJobIdsForGroup(None))
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        load_raw_files(spark, objects(spark, ("t.csv", "x\n1\n")), fresh_folder(spark, "test-warehouse"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stages = [stage for job in set(tracker.getJobIdsForGroup(None)) - earlier for stage in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) < 1000


def test_tables_have_no_checksum_files(spark):
    warehouse = fresh_folder(spark, "test-warehouse")
    load_raw_files(spark, objects(spark, ("t.csv", "x\n1\n")), warehouse)
    files = os.listdir(f"{warehouse}/t")
    assert files and not [name for name in files if name.endswith(".crc")]


def test_colliding_names_fail_before_writing(spark):
    warehouse = fresh_folder(spark, "test-warehouse")
    with pytest.raises(TableNameCollision):
        load_raw_files(spark, objects(spark, ("A.csv", "x\n1"), ("x/a.csv", "x\n2")), warehouse)
    assert not os.path.exists(warehouse)


def test_header_only_objects_replace_the_table(spark):
    warehouse = fresh_folder(spark, "test-warehouse")
    load_raw_files(spark, objects(spark, ("t.csv", "old\n1\n")), warehouse)
    report = load_raw_files(spark, objects(spark, ("t.csv", "a,b\n"), ("none.csv", "")), warehouse)
    assert [tuple(r) for r in report.collect()] == [("t", "t.csv", 0, 2)]
    table = spark.read.parquet(f"{warehouse}/t")
    assert table.dtypes == [("a", "string"), ("b", "string")] and table.count() == 0


def test_repeated_header_names_get_a_number(spark):
    warehouse = fresh_folder(spark, "test-warehouse")
    load_raw_files(spark, objects(spark, ("t.csv", "id,ID,id.1,id\n1,x,2.5,true\n")), warehouse)
    table = spark.read.parquet(f"{warehouse}/t")
    assert table.columns == ["id", "ID.2", "id.1", "id.3"]
    assert [tuple(r) for r in table.collect()] == [(1, "x", 2.5, True)]


def test_an_object_without_a_table_name_fails_before_writing(spark):
    warehouse = fresh_folder(spark, "test-warehouse")
    with pytest.raises(MissingTableName):
        load_raw_files(spark, objects(spark, ("a.csv", "x\n1"), ("x/.csv", "x\n2")), warehouse)
    assert not os.path.exists(warehouse)


def test_legacy_types_follow_the_earlier_loader(spark):
    warehouse = fresh_folder(spark, "test-warehouse")
    iso_rows = [f"{i},True,2019-10-0{i} 10:00:00" for i in range(1, 10)]
    body = column_values("gappy,bools,at", [*iso_rows, ",,10/02/2019 10:00:00"])
    load_raw_files(spark, objects(spark, ("old.csv", body)), warehouse, legacy_types=True)
    table = spark.read.parquet(f"{warehouse}/old")
    assert table.dtypes == [("gappy", "double"), ("bools", "string"), ("at", "timestamp_ntz")]
    # The first value's form wins: the US-form value is lost, as it was before.
    assert table.where(F.col("at").isNull()).count() == 1


def test_whole_files_reach_the_parser_in_small_batches(spark):
    """An Arrow batch would hold thousands of files at once."""
    cells = landing.read_csv_objects(objects(spark, ("t.csv", "x\n1")))
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
