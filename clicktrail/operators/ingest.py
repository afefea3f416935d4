"""Typing CSV cells: missing-value tokens, datetime detection and parsing, type choice.

All steps work on the long cell table (``object_key, record_number, column_position,
column_name, value``) and are grouped per (object, column), so the work spreads over any
number of objects and columns.  Only patterns and casts built into Spark are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Text that counts as a missing value (exact match, case- and space-sensitive).
DEFAULT_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Datetime shapes tested at the start of a value; d is a digit.  A column is a datetime
# column when one shape matches strictly more than 80% of its first 100 non-null values.
DATETIME_SHAPES = (
    r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",  # yyyy-MM-dd HH:mm:ss[.f]
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}",  # yyyy-MM-ddTHH:mm:ss
    r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}",  # MM/dd/yyyy HH:mm:ss
    r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}",  # yyyy/MM/dd HH:mm:ss
    r"^\d{4}-\d{2}-\d{2}",  # yyyy-MM-dd
    r"^\d{2}/\d{2}/\d{4}",  # MM/dd/yyyy
)
DETECTION_SAMPLE = 100
DETECTION_THRESHOLD = 0.8

_COLUMN_KEY = ["object_key", "column_position"]


def normalize_null_tokens(cells: DataFrame, tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Cells whose value equals a token exactly become NULL; the rest is unchanged."""
    value = F.col("value")
    return cells.withColumn(
        "value", F.when(value.isin(*tokens), F.lit(None).cast("string")).otherwise(value)
    )


def detect_datetime_columns(
    cells: DataFrame, sample: int = DETECTION_SAMPLE, threshold: float = DETECTION_THRESHOLD
) -> DataFrame:
    """Per object and column with a non-null value: sample size, best single-shape match
    count among the first ``sample`` non-null values (record order), and the verdict.

    ``row_number() <= sample`` per column lets Spark cut each column to its first values
    inside every task before the shuffle.
    """
    first_values = Window.partitionBy(*_COLUMN_KEY).orderBy("record_number")
    sampled = (
        cells.where(F.col("value").isNotNull())
        .withColumn("nth", F.row_number().over(first_values))
        .where(F.col("nth") <= sample)
    )
    per_shape = [
        F.count_if(F.col("value").rlike(shape)).alias(f"shape{i}")
        for i, shape in enumerate(DATETIME_SHAPES)
    ]
    profile = sampled.groupBy(*_COLUMN_KEY).agg(
        F.first("column_name").alias("column_name"),
        F.count(F.lit(1)).alias("sampled"),
        *per_shape,
    )
    best = F.greatest(*(F.col(f"shape{i}") for i in range(len(DATETIME_SHAPES))))
    return profile.select(
        "object_key",
        "column_position",
        "column_name",
        "sampled",
        best.cast("bigint").alias("best_matches"),
        (best > F.lit(threshold) * F.col("sampled")).alias("is_datetime"),
    )


def parse_wall_clock(value: Column) -> Column:
    """Zone-free timestamp written in ``value``, truncated to milliseconds, or NULL.

    Accepted: ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` with optional fraction,
    ``MM/dd/yyyy HH:mm:ss``, ``yyyy/MM/dd HH:mm:ss``, ``yyyy-MM-dd`` and ``MM/dd/yyyy``.
    A trailing ``Z`` or offset is dropped without shifting the time; a bare date is
    midnight.  Each form is rewritten to ISO text and cast; impossible dates give NULL.
    """
    d = "[0-9]"
    no_zone = F.regexp_replace(
        value, rf"^(.*{d}{{2}}:{d}{{2}}:{d}{{2}}(?:\.{d}+)?)(?:Z|[+-]{d}{{2}}(?::?{d}{{2}})?)$", "$1"
    )
    iso = F.regexp_replace(
        no_zone, rf"^({d}{{4}}-{d}{{2}}-{d}{{2}})T({d}{{2}}:{d}{{2}}:{d}{{2}}(?:\.{d}+)?)$", "$1 $2"
    )
    iso = F.regexp_replace(
        iso, rf"^({d}{{2}})/({d}{{2}})/({d}{{4}})( {d}{{2}}:{d}{{2}}:{d}{{2}})?$", "$3-$1-$2$4"
    )
    iso = F.regexp_replace(
        iso, rf"^({d}{{4}})/({d}{{2}})/({d}{{2}}) ({d}{{2}}:{d}{{2}}:{d}{{2}})$", "$1-$2-$3 $4"
    )
    iso = F.regexp_replace(iso, rf"(\.{d}{{3}}){d}+$", "$1")
    well_formed = iso.rlike(rf"^{d}{{4}}-{d}{{2}}-{d}{{2}}( {d}{{2}}:{d}{{2}}:{d}{{2}}(\.{d}{{1,3}})?)?\z")
    return F.when(well_formed, iso.try_cast("timestamp_ntz"))


def coerce_datetimes(cells: DataFrame, detected: DataFrame) -> DataFrame:
    """Non-null cells of detected datetime columns with their parsed timestamp."""
    marked = detected.where("is_datetime").select(*_COLUMN_KEY)
    return (
        cells.where(F.col("value").isNotNull())
        .join(marked, _COLUMN_KEY, "left_semi")
        .select(
            "object_key",
            "record_number",
            "column_name",
            "value",
            parse_wall_clock(F.col("value")).alias("parsed"),
        )
    )


_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BOOLEAN = r"^(?i)(true|false)\z"


def infer_column_types(cells: DataFrame, detected: DataFrame) -> DataFrame:
    """Stored type of each column of each object, from all of its non-null values.

    ``timestamp`` when detected as datetimes; otherwise the narrowest of ``bigint``
    (sign and digits within 64 bits), ``double`` (decimal number, optional exponent),
    ``boolean`` (true/false in any case) and ``string`` that fits every non-null value.
    A column without values is ``string``; to type objects without data records as well,
    read their cells ``with_header``.  One grouped aggregate of conditional counts.
    """
    value = F.col("value")
    present = value.isNotNull()
    # The name is a key, since text among the aggregates would make Spark sort all cells.
    stats = cells.groupBy(*_COLUMN_KEY, "column_name").agg(
        F.count_if(present).alias("values"),
        F.count_if(present & value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull()).alias("ints"),
        F.count_if(present & value.rlike(_DECIMAL)).alias("decimals"),
        F.count_if(present & value.rlike(_BOOLEAN)).alias("booleans"),
    )
    flags = detected.select(*_COLUMN_KEY, "is_datetime")
    n = F.col("values")
    chosen = (
        F.when(F.coalesce(F.col("is_datetime"), F.lit(False)), F.lit("timestamp"))
        .when(n == 0, F.lit("string"))
        .when(F.col("ints") == n, F.lit("bigint"))
        .when(F.col("decimals") == n, F.lit("double"))
        .when(F.col("booleans") == n, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return stats.join(flags, _COLUMN_KEY, "left").select(
        "object_key", "column_position", "column_name", chosen.alias("type")
    )


def typed_value(value: Column, type_name: str) -> Column:
    """A cell converted to its inferred type (values were validated by the inference)."""
    if type_name == "timestamp":
        return parse_wall_clock(value)
    if type_name == "bigint":
        return value.try_cast("bigint")
    if type_name == "double":
        return value.try_cast("double")
    if type_name == "boolean":
        return F.lower(value) == F.lit("true")
    return value
