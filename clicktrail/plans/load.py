"""Load CSV objects from the landing area into one raw table each.

Steps:

1. List the CSV objects under the prefix and their table names; if two objects map to
   one table name, or an object has none, fail before any table is written.
2. Parse every body once (one Spark pass, objects spread over tasks), apply the
   missing-value tokens, and store the records under the checkpoint root.
3. Profile every (object, column) in one grouped pass: datetime detection over the first
   100 values and type inference over all values.
4. Store the records again, apart by layout: the names and types of an object's columns.
   Exports of one kind share a layout, so there are few, however many objects arrive.
5. Write all tables of a layout with one Spark job, several layouts at a time, and move each
   table to its place in the warehouse, where it replaces an earlier one, schema included.

``legacy_types=True`` reproduces the type and date rules of the earlier pandas-based
loader (see ``legacy_column_types``) for tables that must match ones loaded before.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators.ingest import (
    DEFAULT_NULL_TOKENS,
    DETECTION_SAMPLE,
    detect_datetime_columns,
    infer_column_types,
    parse_wall_clock,
    typed_value,
)
from clicktrail.session import fresh_folder
from clicktrail.sources.csv_files import read_csv_records
from clicktrail.sources.landing import (
    cells_of,
    colliding_table_names,
    csv_objects,
    discover_csv_objects,
    parse_csv_objects,
    table_name_of,
)

FOLDER_REPORT_SCHEMA = (
    "table_name string, column_position bigint, column_name string, type string, rows bigint, filled bigint")
STAGED_SCHEMA = "object_key string, header array<string>, records array<array<string>>, table_name string"
LAYOUT_SCHEMA = f"{STAGED_SCHEMA}, names array<string>, types array<string>, forms array<string>, layout string"
#: The folder of a layout's example of a table without rows.
NO_ROWS = "no-rows"
#: On a local disk Hadoop starts a process for each folder and file that it makes, which takes longer
#: than a small table.  Without checksum files these are two for a table, not three.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


class TableNameCollision(ValueError):
    """Two CSV objects would load into the same table."""


class DifferentHeaders(ValueError):
    """The parts of one table have different columns."""


class MissingTableName(ValueError):
    """The key of a CSV object leaves no table name, as in ``folder/.csv``."""


@dataclass(frozen=True)
class ColumnPlan:
    position: int
    name: str
    type: str


def distinct_names(header: list[str]) -> list[str]:
    """Column names that differ in more than letter case: a repeated ``id`` becomes ``id.1``."""
    in_header, used, names = {name.lower() for name in header}, set(), []
    for name in header:
        new, repeat = name, 0
        while new.lower() in used or (repeat and new.lower() in in_header):
            repeat += 1
            new = f"{name}.{repeat}"
        used.add(new.lower())
        names.append(new)
    return names


def check_table_names(spark: SparkSession, discovered: DataFrame) -> None:
    """Raise an error unless every discovered object has a table name of its own."""
    unnamed = discovered.where(F.col("table_name") == "").first()
    if unnamed:
        raise MissingTableName(f"no table name is left of the object key {unnamed.path!r}")
    collisions = colliding_table_names(discovered)
    example = collisions.first()
    if example:
        listed = fresh_folder(spark, "table-name-collisions")
        collisions.write.parquet(listed)
        raise TableNameCollision(
            f"several CSV objects load into one table, {example.table_name!r} for one; all such names are in {listed}")


def _null_tokens_in_records(records, tokens):
    return F.transform(
        records,
        lambda record: F.transform(
            record, lambda v: F.when(v.isin(*tokens), F.lit(None).cast("string")).otherwise(v)
        ),
    )


def stage_records(
    spark: SparkSession, objects: DataFrame, path: str, null_tokens=DEFAULT_NULL_TOKENS
) -> DataFrame:
    """Parse CSV objects once, apply null tokens, and store them at ``path``.

    The objects are dealt out first: many small ones may lie in one file, which one task would
    parse alone, and the steps that read the records would have no more tasks either.
    """
    parsed = parse_csv_objects(objects.repartition("object_key"))
    parsed.select(
        "object_key",
        "header",
        _null_tokens_in_records(F.col("records"), null_tokens).alias("records"),
        table_name_of(F.col("object_key")).alias("table_name"),
    ).write.mode("overwrite").parquet(path)
    return spark.read.schema(STAGED_SCHEMA).parquet(path)


def legacy_column_types(cells: DataFrame, detected: DataFrame) -> DataFrame:
    """Column types as the earlier pandas-based loader chose them.

    Differences from ``infer_column_types``: any missing value turns an integer column
    into ``double`` and a true/false column into ``string``; a column without values is
    ``double``; only text columns are tested for datetimes.
    """
    value = F.col("value")
    present = value.isNotNull()
    stats = cells.groupBy("object_key", "column_position", "column_name").agg(
        F.count_if(F.col("record_number") > 0).alias("cells"),
        F.count_if(present).alias("values"),
        F.count_if(present & value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull()).alias("ints"),
        F.count_if(present & value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")).alias("decimals"),
        F.count_if(present & value.isin("True", "False", "TRUE", "FALSE", "true", "false")).alias("booleans"),
    )
    flags = detected.select("object_key", "column_position", "is_datetime")
    n, complete = F.col("values"), F.col("values") == F.col("cells")
    chosen = (
        F.when(n == 0, F.lit("double"))
        .when((F.col("ints") == n) & complete, F.lit("bigint"))
        .when(F.col("decimals") == n, F.lit("double"))
        .when((F.col("booleans") == n) & complete, F.lit("boolean"))
        .when(F.coalesce(F.col("is_datetime"), F.lit(False)), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )
    return stats.join(flags, ["object_key", "column_position"], "left").select(
        "object_key", "column_position", "column_name", chosen.alias("type")
    )


def _datetime_form(value) -> F.Column:
    """Which written form a datetime value uses: ISO (any ISO variant), US or slashed ISO."""
    return (
        F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.lit("iso"))
        .when(value.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:"), F.lit("us_time"))
        .when(value.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}"), F.lit("us_date"))
        .when(value.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}"), F.lit("slashed"))
    )


def first_forms(cells: DataFrame) -> DataFrame:
    """``form`` of the first non-null value of each column."""
    first = F.min_by("value", "record_number")
    return cells.where(F.col("value").isNotNull()).groupBy("object_key", "column_position").agg(
        _datetime_form(first).alias("form"))


def _column_expr(plan: ColumnPlan, legacy_form: Column | None = None) -> Column:
    cell = F.get(F.col("record"), F.lit(plan.position - 1))
    if plan.type == "timestamp" and legacy_form is not None:
        # The earlier loader took one format from the first value; other forms were lost.
        value = F.when(_datetime_form(cell) == legacy_form, parse_wall_clock(cell))
    else:
        value = typed_value(cell, plan.type)
    spark_type = {"timestamp": "timestamp_ntz"}.get(plan.type, plan.type)
    return value.cast(spark_type)


def table_key(table_name: Column) -> Column:
    """Stands for a table name in a path while tables are written; needs no escaping."""
    return F.md5(table_name)


def store_by_layout(staged: DataFrame, types: DataFrame, path: str) -> DataFrame:
    """The staged objects with the ``names``, ``types`` and ``forms`` of their columns, stored
    apart by ``layout``.  Objects without a header are left out."""
    column = F.struct("column_position", "column_name", "type", "form")
    columns = types.groupBy("object_key").agg(F.array_sort(F.collect_list(column)).alias("columns")).select(
        "object_key", *(F.col(f"columns.{field}").alias(name) for field, name in (
            ("column_name", "names"), ("type", "types"), ("form", "forms"))))
    staged.join(columns, "object_key").withColumn(
        "layout", F.md5(F.to_json(F.struct("names", "types")))).write.partitionBy("layout").parquet(path)
    return staged.sparkSession.read.schema(LAYOUT_SCHEMA).parquet(path)


def write_layout(objects: DataFrame, names: list[str], types: list[str], path: str, legacy_types: bool) -> str:
    """Write the tables of objects that share one layout below ``path``, all in one job.

    Returns the column that tells them apart; a table lies in ``<path>/<column>=<table_key>``.
    Tables without rows have no folder; ``<path>/no-rows`` is an example of them.
    """
    plans = [ColumnPlan(i, name, kind)
             for i, (name, kind) in enumerate(zip(distinct_names(names), types, strict=True), 1)]
    taken = {plan.name.lower() for plan in plans}
    table = next(name for name in ("table" + "_" * i for i in range(len(taken) + 1)) if name not in taken)
    # A fixed number: small tables are few bytes but many files, which one task would write alone.
    # Many more tasks than cores would only add folders, one for each task.
    spark = objects.sparkSession
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism)
    records = objects.repartition(partitions, "table_name").select(
        table_key(F.col("table_name")).alias("key"), "forms", F.posexplode("records").alias("number", "record"))
    forms = [F.get("forms", F.lit(plan.position - 1)) if legacy_types else None for plan in plans]
    typed = records.sortWithinPartitions("key", "number").select(
        F.col("key").alias(table),
        *(_column_expr(plan, form).alias(plan.name) for plan, form in zip(plans, forms, strict=True)))
    typed.write.options(**NO_CHECKSUM_FILES).partitionBy(table).parquet(path)
    typed.drop(table).limit(0).write.parquet(f"{path}/{NO_ROWS}")
    return table


def put_table(spark: SparkSession, source: str, target: str, copy: bool) -> None:
    """Make the table at ``source`` the table at ``target``, in place of an earlier one."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    old, new = hadoop.Path(target), hadoop.Path(source)
    files = new.getFileSystem(conf)
    if files.exists(old):
        # An overwrite without rows drops the earlier files and writes none.
        spark.createDataFrame([], "part int, value int").write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy("part").parquet(target)
    elif copy:
        files.mkdirs(old)
    else:
        _done(files.rename(new, old), target)
        return
    for file in files.listStatus(new):
        path, place = file.getPath(), hadoop.Path(old, file.getPath().getName())
        _done(hadoop.FileUtil.copy(files, path, files, place, False, conf) if copy else files.rename(path, place), target)


def _done(success: bool, target: str) -> None:
    if not success:
        raise OSError(f"the table {target} could not be put in place")


def load_raw_files(
    spark: SparkSession,
    landing: DataFrame,
    warehouse: str,
    prefix: str = "",
    null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS,
    legacy_types: bool = False,
    parallel_writes: int = 8,
) -> DataFrame:
    """Load each CSV object under ``prefix`` into ``<warehouse>/<table_name>``.

    Returns one row per loaded object: ``table_name, object_key, rows, columns``.  An object
    with a header only gives an empty table; one without a header has no columns and is not
    loaded.  Column names that repeat, letter case aside, get a number.
    Raises ``TableNameCollision`` before writing if two objects share a table name, and
    ``MissingTableName`` if one has none.
    """
    check_table_names(spark, discover_csv_objects(landing, prefix))

    staged_path = fresh_folder(spark, "csv-records")
    staged = stage_records(spark, csv_objects(landing, prefix), staged_path, null_tokens)
    cells = cells_of(staged, with_header=True)
    detected = detect_datetime_columns(cells)
    if legacy_types:
        types = legacy_column_types(cells, detected).join(
            first_forms(cells), ["object_key", "column_position"], "left")
    else:
        types = infer_column_types(cells, detected).withColumn("form", F.lit(None).cast("string"))
    objects = store_by_layout(staged, types, fresh_folder(spark, "csv-layouts"))
    layouts = objects.select("layout", "names", "types").distinct().collect()
    report = objects.select(
        "table_name", "object_key", F.size("records").cast("bigint").alias("rows"),
        F.size("header").cast("bigint").alias("columns"))

    # In the warehouse, so that finished tables are moved and not copied.
    target = warehouse.rstrip("/")
    loading = f"{target}/_loading-{uuid.uuid4().hex[:12]}"
    tables = objects.select("layout", "table_name", table_key(F.col("table_name")).alias("key"),
                            F.size("records").alias("rows")).collect()
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        key_columns = dict(pool.map(lambda row: (row.layout, write_layout(
            objects.where(F.col("layout") == row.layout), row.names, row.types, f"{loading}/{row.layout}",
            legacy_types)), layouts))

        def publish(row: Row) -> None:
            name = f"{key_columns[row.layout]}={row.key}" if row.rows else NO_ROWS
            put_table(spark, f"{loading}/{row.layout}/{name}", f"{target}/{row.table_name}", copy=not row.rows)

        list(pool.map(publish, tables))
    path = spark._jvm.org.apache.hadoop.fs.Path(loading)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return report


def load_csv_folder(
    spark: SparkSession, folder: str, warehouse: str, null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Load all ``.csv`` files under ``folder`` into ``<warehouse>/<table_name>``, by the rules of
    ``load_raw_files``.

    A file may be larger than the memory of a task.  A folder of parts, each with the header, is
    one table named after the folder; parts with different headers raise ``DifferentHeaders``.
    Returns one row per table and column: ``table_name, column_position, column_name, type, rows,
    filled`` (the column's values that are not NULL once loaded).  Empty files load nothing.
    """
    is_header = (F.col("block") == 0) & (F.col("place") == 0)
    records = read_csv_records(spark, folder, null_tokens, DETECTION_SAMPLE)
    headers = records.where(is_header).withColumnRenamed("cells", "record")
    check_table_names(spark, headers.select(F.col("source").alias("path"), "table_name").distinct())
    # One row for each table, unless its parts differ.
    columns: dict[str, list[str]] = {}
    for row in headers.select("table_name", "record").distinct().collect():
        if row["table_name"] in columns:
            raise DifferentHeaders(f"the parts of {row['table_name']!r} have different headers")
        columns[row["table_name"]] = row["record"]

    def present(cells: str) -> Column:
        return F.transform(cells, lambda v: F.when(~v.isin(*null_tokens), v))

    data = records.where(~is_header).withColumn("record", present("cells"))

    def values(cells: str) -> DataFrame:
        # Cells beyond the header are typed too, but no column of the table asks for them.
        return records.where(~is_header).select(
            F.col("table_name").alias("object_key"), F.struct("file", "block", "place").alias("record_number"),
            F.posexplode(present(cells)).alias("index", "value"),
        ).select("object_key", "record_number", (F.col("index") + 1).alias("column_position"),
                 F.lit("").alias("column_name"), "value").where(F.col("value").isNotNull())

    # Datetimes show in the first values, so that the others need not be sorted.
    detected = detect_datetime_columns(values("first"))
    types = {(row["object_key"], row["column_position"]): row["type"]
             for row in infer_column_types(values("cells"), detected).collect()}

    report = []
    for table_name, header in sorted(columns.items()):
        unique = distinct_names(header)
        plans = [ColumnPlan(i, name, types.get((table_name, i), "string")) for i, name in enumerate(unique, 1)]
        target = f"{warehouse.rstrip('/')}/{table_name}"
        data.where(F.col("table_name") == table_name).select(
            *(_column_expr(plan).alias(plan.name) for plan in plans)
        ).write.mode("overwrite").option("compression", "zstd").parquet(target)
        loaded = spark.read.parquet(target).toDF(*(f"c{plan.position}" for plan in plans))
        rows, *filled = loaded.agg(F.count(F.lit(1)), *(F.count(name) for name in loaded.columns)).first()
        report += [(table_name, plan.position, plan.name, plan.type, rows, count)
                   for plan, count in zip(plans, filled, strict=True)]
    return spark.createDataFrame(report, FOLDER_REPORT_SCHEMA)
