"""Text expressions: white-space trimming, key normalisation, display cuts.

All are native Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that counts as white space when trimming names: the
# Unicode White_Space characters plus the four information separators
# U+001C..U+001F. Spark's own trim removes only U+0020.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def normalize_key(c: Column | str) -> Column:
    """Lookup key of a user id: trimmed, then upper-cased (full case mapping)."""
    return F.upper(strip_ws(c))


def is_blank(c: Column | str) -> Column:
    """True for null or white-space-only text."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def is_address(c: Column | str) -> Column:
    """Already an address: holds both '@' and '.' anywhere."""
    c = _col(c)
    return c.contains("@") & c.contains(".")


def is_acceptable_address(c: Column | str) -> Column:
    """Good enough to send to: holds '@'."""
    return _col(c).contains("@")


def truncate_cell(c: Column | str, limit: int) -> Column:
    """Cut inside the limit: over ``limit`` characters -> first limit-3 plus '...'."""
    c = _col(c)
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit - 3), F.lit("..."))).otherwise(c)


def truncate_preview(c: Column | str, limit: int) -> Column:
    """Cut after the limit: over ``limit`` characters -> first ``limit`` plus '...'."""
    c = _col(c)
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit("..."))).otherwise(c)


def html_escape(c: Column | str) -> Column:
    """Escape &, <, > and double quotes for HTML text."""
    c = _col(c)
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    return F.replace(c, F.lit('"'), F.lit("&quot;"))
