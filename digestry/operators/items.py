"""Line-item operators: status and requester filters, grouping and counts.

Digest items are the lines whose status is exactly one of the target statuses
and whose requester is not blank. Requesters are grouped by their raw value,
so 'abc' and 'ABC ' get separate digests; only lookups normalise names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ON_ORDER, RECEIVED, TARGET_STATUSES
from ..functions.text import is_blank, normalize_key, strip_ws
from .ordering import global_rank, group_positions, ordered_collect


class NoItemsError(RuntimeError):
    """Raised when a run has no line left after filtering."""


def require_columns(lines: DataFrame, *names: str) -> None:
    """Fail fast when a column the run cannot do without is absent."""
    missing = [n for n in names if n not in lines.columns]
    if missing:
        raise ValueError(f"required column(s) missing: {', '.join(missing)}")


def filter_status(lines: DataFrame, targets: Sequence[str] = TARGET_STATUSES) -> DataFrame:
    """Lines whose status equals a target exactly (case and spaces matter)."""
    require_columns(lines, "status")
    return lines.filter(F.col("status").isin(list(targets)))


def filter_requester(lines: DataFrame) -> DataFrame:
    """Lines whose requester is not blank; the requester value is kept untrimmed."""
    require_columns(lines, "requester")
    return lines.filter(~is_blank("requester"))


def digest_items(lines: DataFrame, targets: Sequence[str] = TARGET_STATUSES) -> DataFrame:
    """The lines a digest lists: status filter, then requester filter."""
    return filter_requester(filter_status(lines, targets))


def ensure_not_empty(df: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Fail the run when ``df`` has no row, naming up to 20 of the statuses that ``lines`` had before filtering."""
    if df.isEmpty():
        seen = [] if lines is None else [r["status"] for r in lines.select("status").distinct().orderBy("status").limit(20).collect()]
        raise NoItemsError(f"no digest items left after filtering; statuses seen: {seen}")
    return df


def requester_counts(items: DataFrame, group: Sequence[str] = ("requester",)) -> DataFrame:
    """Per raw requester: on-order, received and total item counts.

    A plain aggregate: partial counts are combined map-side, so a requester
    owning a large share of lines costs no more than any other.
    """
    return items.groupBy(*group).agg(
        F.count_if(F.col("status") == ON_ORDER).alias("on_order"),
        F.count_if(F.col("status") == RECEIVED).alias("received"),
        F.count(F.lit(1)).alias("total"),
    )


def status_breakdown(lines: DataFrame, targets: Sequence[str] = TARGET_STATUSES) -> DataFrame:
    """Count of status-filtered lines per status, blank requesters included."""
    return filter_status(lines, targets).groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def distinct_statuses(lines: DataFrame, targets: Sequence[str] = TARGET_STATUSES) -> DataFrame:
    """Each status seen before filtering, where it first appears and how often."""
    first = F.min(F.struct("workbook", "row_idx"))
    return (lines.filter(F.col("status").isNotNull())
            .groupBy("status")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("rows"))
            .select("status",
                    F.col("_first.workbook").alias("first_workbook"),
                    F.col("_first.row_idx").alias("first_row_idx"),
                    "rows",
                    F.col("status").isin(list(targets)).alias("kept")))


def distinct_users(lines: DataFrame) -> DataFrame:
    """Distinct trimmed requesters over all lines (case kept), ranked by binary order."""
    users = (lines.select(strip_ws("requester").alias("username"))
             .filter(F.col("username").isNotNull() & (F.col("username") != ""))
             .groupBy("username").agg(F.count(F.lit(1)).alias("rows")))
    return global_rank(users, "username").select("username", "rank", "rows")


def group_by_requester(items: DataFrame) -> DataFrame:
    """Per raw requester: item count, request ids in source order and name rank."""
    grouped = ordered_collect(items, F.col("request_id"), out="request_ids", count="item_count")
    ranks = global_rank(items.select("requester").distinct(), "requester")
    return grouped.join(ranks, "requester").select("requester", "item_count", "request_ids", "rank")


def with_item_positions(items: DataFrame) -> DataFrame:
    """Add ``idx``: 0-based position of each item within its requester's digest."""
    return group_positions(items, ("requester",), "idx")


def normalized_names(lines: DataFrame) -> DataFrame:
    """Distinct non-null requester spellings with their trimmed text and lookup key."""
    return (lines.select("requester").filter(F.col("requester").isNotNull()).distinct()
            .select("requester", strip_ws("requester").alias("trimmed"),
                    normalize_key("requester").alias("key")))


def latest_line_state(lines: DataFrame) -> DataFrame:
    """Current state of each (request_id, item_no): its most recently changed row.

    Ties go to the latest load, then the greatest workbook and row. ``versions``
    counts the distinct sheet positions that held the pair. One aggregation
    with max_by on a struct key; no window over the pair.
    """
    keyed = lines.filter(F.col("request_id").isNotNull() & F.col("item_no").isNotNull())
    order = F.struct("changed_at", "loaded_at", "workbook", "row_idx")
    latest = F.struct("status", "requester", "qty", "due_date", "changed_at", "workbook")
    # Copies share a sheet position: collapse them first, then count positions.
    positions = (keyed.groupBy("request_id", "item_no", "workbook", "row_idx")
                 .agg(F.max_by(latest, order).alias("_s"), F.max(order).alias("_o")))
    return (positions.groupBy("request_id", "item_no")
            .agg(F.max_by("_s", "_o").alias("_s"), F.count(F.lit(1)).alias("versions"))
            .select("request_id", "item_no", "_s.status", "_s.requester", "_s.qty", "_s.due_date",
                    "_s.changed_at", "_s.workbook", "versions"))


def largest_digests(items: DataFrame, k: int = 10) -> DataFrame:
    """The k requesters with the most items and their share of all items.

    A distributed top-k (take-ordered) over the per-requester counts; the
    grand total is a scalar subquery.
    """
    counts = items.groupBy("requester").agg(F.count(F.lit(1)).alias("item_count"))
    total = items.select(F.count(F.lit(1))).scalar()
    order = [F.desc("item_count"), F.asc("requester")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "requester", "item_count",
        (F.col("item_count") * F.lit(100.0) / total).alias("share"))
