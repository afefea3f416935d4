"""Time arithmetic on zone-free (``timestamp_ntz``) columns.

The logs store wall-clock times without a zone, so everything here is independent of the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def millis_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole milliseconds (NULL if either side is NULL)."""
    return F.timestamp_diff("MILLISECOND", start, end)
