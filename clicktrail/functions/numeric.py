"""Numeric helpers for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even, on the double value.

    ``F.round`` rounds halves up and ``F.bround`` works on the decimal expansion, so
    ``3.125`` and ``1.015`` would not come out as ``3.12`` and ``1.01``.  ``rint`` on the
    scaled double gives banker's rounding of the binary value.
    """
    scale = float(10**places)
    return F.rint(value.cast("double") * F.lit(scale)) / F.lit(scale)


def percentage(part: Column, whole: Column, places: int = 2) -> Column:
    """``round(100 * part / whole, places)`` as a double, halves to even."""
    share = F.lit(100.0) * part.cast("double") / whole.cast("double")
    return round_half_even(share, places)
