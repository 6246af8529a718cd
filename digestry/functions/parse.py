"""Lenient parsing of the free-text quantity and date columns.

Unparsable text becomes null instead of failing the job. Parsing is guarded by
exact patterns, so ANSI casts never see text they would reject, and dates are
built from their parts, so no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# Optional sign, digits with optional fraction (or a fraction alone), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted date forms: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, MM/dd/yyyy.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"


def coerce_number(c: Column | str) -> Column:
    """Parse a quantity; anything but a plain decimal number gives null."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def _part(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).try_cast("int")


def coerce_date(c: Column | str) -> Column:
    """Parse a due date to timestamp_ntz; impossible dates and other text give null."""
    s = strip_ws(c)
    zero = F.lit(0)
    iso = F.try_make_timestamp_ntz(
        _part(s, ISO_DATE, 1), _part(s, ISO_DATE, 2), _part(s, ISO_DATE, 3), zero, zero, zero)
    iso_time = F.try_make_timestamp_ntz(
        _part(s, ISO_DATETIME, 1), _part(s, ISO_DATETIME, 2), _part(s, ISO_DATETIME, 3),
        _part(s, ISO_DATETIME, 4), _part(s, ISO_DATETIME, 5), _part(s, ISO_DATETIME, 6))
    us = F.try_make_timestamp_ntz(
        _part(s, US_DATE, 3), _part(s, US_DATE, 1), _part(s, US_DATE, 2), zero, zero, zero)
    return (F.when(s.rlike(ISO_DATE), iso)
            .when(s.rlike(ISO_DATETIME), iso_time)
            .when(s.rlike(US_DATE), us))


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' label of a timestamp."""
    return F.date_format(ts, "yyyy-MM")
