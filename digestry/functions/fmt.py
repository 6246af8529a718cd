"""Number and time formatting that matches the digest's display rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTENT_STAMP = "%Y-%m-%d %H:%M:%S"
NAME_STAMP = "%Y%m%d_%H%M%S"


def fixed(c: Column | str, decimals: int) -> Column:
    """Fixed-point text with ``decimals`` places, rounded half-even on the exact
    binary value of the double (0.25 -> '0.2', 0.35 -> '0.3'); no grouping."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    expr = F.col(c) if isinstance(c, str) else c
    return F.call_function("format_number", expr, F.lit(pattern))


def round_exact(c: Column | str, decimals: int) -> Column:
    """Round a double to ``decimals`` places the way Python's round() does."""
    return fixed(c, decimals).try_cast("double")


def percentage(part: Column, whole: Column, decimals: int = 1) -> Column:
    """100 * part / whole rounded like round(); null when whole is 0."""
    return round_exact(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), decimals)


def content_stamp(ts: datetime) -> str:
    """Run time as shown inside reports: yyyy-MM-dd HH:mm:ss."""
    return ts.strftime(CONTENT_STAMP)


def name_stamp(ts: datetime) -> str:
    """Run time as used in output names: yyyyMMdd_HHmmss."""
    return ts.strftime(NAME_STAMP)
