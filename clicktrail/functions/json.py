"""Reading values out of the sparse JSON payload columns of the logs.

Payloads are text.  They may be NULL, ``{}``, an object whose values are strings, numbers,
booleans, arrays or JSON ``null``, or not JSON at all (``oops``, truncated or single-quoted
text).  The extraction rule used throughout staging is:

* NULL payload -> NULL
* payload that is not a JSON object, lacks the key, or maps it to JSON null -> ``''``
* string value -> the string itself
* any other value -> its compact JSON text (``5`` -> ``'5'``, ``true`` -> ``'true'``)

Spark's JSON reader implements the value rendering; single quotes are switched off so
that non-JSON text is rejected, and a leading ``{`` is required so a top-level array is
never taken for an object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

STRICT_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def _looks_like_object(payload: Column) -> Column:
    return payload.rlike(r"^[ \t\r\n]*\{")


def _only_value(payload: Column, kind: DataType) -> Column:
    """The payload parsed as ``kind``, or NULL if anything but white space follows it.

    Spark's reader stops after the first value; as the only element of an array, a value
    with text behind it does not parse.
    """
    parsed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), ArrayType(kind), STRICT_JSON)
    return F.when(F.size(parsed) == 1, F.get(parsed, 0))


def json_text_fields(payload: Column | str, keys: list[str]) -> dict[str, Column]:
    """Top-level ``keys`` of a JSON payload as text, parsing the payload once.

    Returns one column expression per key, following the extraction rule above.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    schema = StructType([StructField(k, StringType(), True) for k in keys])
    parsed = _only_value(col, schema)
    is_object = _looks_like_object(col)
    out = {}
    for key in keys:
        value = F.when(is_object, parsed.getField(key))
        out[key] = F.when(col.isNotNull(), F.coalesce(value, F.lit("")))
    return out


def json_object_entries(payload: Column | str) -> Column:
    """The payload as a map of top-level key -> value text, or NULL if it is not an object.

    JSON ``null`` values map to NULL; nested values keep their compact JSON text.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    parsed = _only_value(col, MapType(StringType(), StringType()))
    return F.when(_looks_like_object(col), parsed)
