"""Numeric helpers: half-even rounding, exact floor division, fixed-point text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_zero(col: Column) -> Column:
    """Map -0.0 to 0.0 so printed figures never read ``-0.0``."""
    return F.when(col == 0, F.lit(0.0)).otherwise(col)


def round_half_even(col: Column, digits: int) -> Column:
    """Banker's rounding of a double, with negative zero folded to zero."""
    return positive_zero(F.bround(col.cast("double"), digits))


def floor_div(col: Column, divisor: int) -> Column:
    """Exact integer floor division of a long column."""
    return ((col - F.pmod(col, F.lit(divisor))) / F.lit(divisor)).cast("long")


def fixed1(col: Column) -> Column:
    """Print a double with exactly one decimal and no grouping separators."""
    return F.format_string("%.1f", positive_zero(col))


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines too)."""
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))
