"""Queries over the landed request lines: filters, listings, counts, parsing.

Each query takes ``(spark, base_dir)``, reads the tables under ``base_dir``
and returns a DataFrame. The ``*_SQL`` constants state the same result in
SQL over the input tables, as a check of the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import coerce_date as parse_date
from ..functions.parse import coerce_number as parse_number
from ..functions.parse import month_label
from ..functions.text import is_acceptable_address, is_address
from ..operators import items as ops
from ..config import TARGET_STATUSES
from ..operators.render import row_colour as colour_of
from ..operators.ordering import group_positions
from ..sinks.versions import newest_version, write_version
from ..sources.tables import Tables
from .sql import ITEMS, trim, norm

_LINE_COLUMNS = ["workbook", "row_idx", "request_id", "item_no", "requester", "status"]


def items_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest items of the lines under ``base_dir``."""
    return ops.digest_items(Tables(spark, base_dir).request_lines)


def filter_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose status is exactly 'On order' or 'Received'."""
    return ops.filter_status(Tables(spark, base_dir).request_lines).select(*_LINE_COLUMNS)


FILTER_STATUS_SQL = """
SELECT workbook, row_idx, request_id, item_no, requester, status
FROM request_lines WHERE status IN ('On order', 'Received')
"""


def filter_requester(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status-filtered lines with a non-blank requester (kept untrimmed)."""
    return items_of(spark, base_dir).select(*_LINE_COLUMNS)


FILTER_REQUESTER_SQL = f"""
SELECT workbook, row_idx, request_id, item_no, requester, status FROM ({ITEMS})
"""


def distinct_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct statuses before filtering, with first appearance and row count."""
    return ops.distinct_statuses(Tables(spark, base_dir).request_lines)


DISTINCT_STATUSES_SQL = """
SELECT status, arg_min(workbook, (workbook, row_idx)) AS first_workbook,
       arg_min(row_idx, (workbook, row_idx)) AS first_row_idx,
       count(*) AS rows, status IN ('On order', 'Received') AS kept
FROM request_lines WHERE status IS NOT NULL GROUP BY status
"""


def distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trimmed requesters over all lines, ranked in binary order."""
    return ops.distinct_users(Tables(spark, base_dir).request_lines)


DISTINCT_USERS_SQL = f"""
SELECT username, row_number() OVER (ORDER BY username COLLATE "binary") AS rank, rows
FROM (SELECT {trim('requester')} AS username, count(*) AS rows FROM request_lines
      WHERE requester IS NOT NULL AND {trim('requester')} <> '' GROUP BY 1)
"""


def status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status-filtered line counts per status, blank requesters included."""
    return ops.status_breakdown(Tables(spark, base_dir).request_lines)


STATUS_BREAKDOWN_SQL = """
SELECT status, count(*) AS n FROM request_lines
WHERE status IN ('On order', 'Received') GROUP BY status
"""


def group_by_requester(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items per raw requester: count, request ids in source order, name rank."""
    return ops.group_by_requester(items_of(spark, base_dir))


GROUP_BY_REQUESTER_SQL = f"""
SELECT requester, count(*) AS item_count,
       list(request_id ORDER BY workbook, row_idx) AS request_ids,
       row_number() OVER (ORDER BY requester COLLATE "binary") AS rank
FROM ({ITEMS}) GROUP BY requester
"""


def requester_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-order, received and total items per raw requester."""
    return ops.requester_counts(items_of(spark, base_dir))


REQUESTER_STATUS_COUNTS_SQL = f"""
SELECT requester, count(*) FILTER (WHERE status = 'On order') AS on_order,
       count(*) FILTER (WHERE status = 'Received') AS received, count(*) AS total
FROM ({ITEMS}) GROUP BY requester
"""


def normalize_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each raw requester spelling trims and normalises to its lookup key."""
    return ops.normalized_names(Tables(spark, base_dir).request_lines)


NORMALIZE_KEY_SQL = f"""
SELECT DISTINCT requester, {trim('requester')} AS trimmed, {norm('requester')} AS key
FROM request_lines WHERE requester IS NOT NULL
"""


def coerce_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct quantity text with its lenient numeric value."""
    qty = Tables(spark, base_dir).request_lines.select("qty").distinct()
    return qty.select("qty", parse_number("qty").alias("qty_num"))


COERCE_NUMBER_SQL = f"""
SELECT qty, CASE WHEN regexp_full_match({trim('qty')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST({trim('qty')} AS DOUBLE) END AS qty_num
FROM (SELECT DISTINCT qty FROM request_lines)
"""


def coerce_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct due-date text with its parsed time and month label."""
    due = Tables(spark, base_dir).request_lines.select("due_date").distinct()
    parsed = due.withColumn("due_ts", parse_date("due_date"))
    return parsed.select("due_date", "due_ts", month_label("due_ts").alias("month"))


COERCE_DATE_SQL = f"""
WITH d AS (SELECT due_date, {trim('due_date')} AS s FROM (SELECT DISTINCT due_date FROM request_lines)),
p AS (
  SELECT due_date,
    CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(s, '%Y-%m-%d')
         WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(s, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(s, '%m/%d/%Y')
    END AS due_ts
  FROM d)
SELECT due_date, CAST(due_ts AS TIMESTAMP) AS due_ts, strftime(due_ts, '%Y-%m') AS month FROM p
"""


def address_predicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requester spellings and mapped addresses classified as address / acceptable."""
    t = Tables(spark, base_dir)
    values = (t.request_lines.select(F.col("requester").alias("value"))
              .union(t.user_map.select(F.col("email").alias("value")))
              .filter(F.col("value").isNotNull()).distinct())
    return values.select("value", is_address("value").alias("is_address"),
                         is_acceptable_address("value").alias("acceptable"))


ADDRESS_PREDICATES_SQL = """
SELECT value, contains(value, '@') AND contains(value, '.') AS is_address,
       contains(value, '@') AS acceptable
FROM (SELECT requester AS value FROM request_lines UNION SELECT email FROM user_map)
WHERE value IS NOT NULL
"""


def latest_line_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of each (request_id, item_no) over repeated exports."""
    return ops.latest_line_state(Tables(spark, base_dir).request_lines)


LATEST_LINE_STATE_SQL = """
SELECT request_id, item_no,
       arg_max_null(status, (coalesce(changed_at, TIMESTAMP '0001-01-01'), coalesce(loaded_at, TIMESTAMP '0001-01-01'), workbook, row_idx)) AS status,
       arg_max_null(requester, (coalesce(changed_at, TIMESTAMP '0001-01-01'), coalesce(loaded_at, TIMESTAMP '0001-01-01'), workbook, row_idx)) AS requester,
       arg_max_null(qty, (coalesce(changed_at, TIMESTAMP '0001-01-01'), coalesce(loaded_at, TIMESTAMP '0001-01-01'), workbook, row_idx)) AS qty,
       arg_max_null(due_date, (coalesce(changed_at, TIMESTAMP '0001-01-01'), coalesce(loaded_at, TIMESTAMP '0001-01-01'), workbook, row_idx)) AS due_date,
       max(changed_at) AS changed_at,
       arg_max(workbook, (coalesce(changed_at, TIMESTAMP '0001-01-01'), coalesce(loaded_at, TIMESTAMP '0001-01-01'), workbook, row_idx)) AS workbook,
       count(DISTINCT (workbook, row_idx)) AS versions
FROM request_lines WHERE request_id IS NOT NULL AND item_no IS NOT NULL
GROUP BY request_id, item_no
"""


def largest_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten requesters with the most digest items and their share."""
    return ops.largest_digests(items_of(spark, base_dir))


LARGEST_DIGESTS_SQL = f"""
WITH c AS (SELECT requester, count(*) AS item_count FROM ({ITEMS}) GROUP BY requester),
t AS (SELECT sum(item_count) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY item_count DESC, requester COLLATE "binary") AS INTEGER) AS rank,
       requester, item_count, item_count * 100.0 / total AS share
FROM c, t ORDER BY item_count DESC, requester COLLATE "binary" LIMIT 10
"""


def row_colour(spark: SparkSession, base_dir: str, targets=TARGET_STATUSES) -> DataFrame:
    """Background colour of every digest row, with its position in the digest."""
    items = ops.digest_items(Tables(spark, base_dir).request_lines, targets)
    positioned = group_positions(items, ("requester",), "idx")
    return positioned.select("requester", "workbook", "row_idx", "idx",
                             colour_of(F.col("status"), F.col("idx")).alias("colour"))


ROW_COLOUR_SQL = f"""
SELECT requester, workbook, row_idx,
       row_number() OVER (PARTITION BY requester ORDER BY workbook, row_idx) - 1 AS idx,
       CASE WHEN status = 'On order' THEN '#FFF3CD' WHEN status = 'Received' THEN '#D4EDDA'
            WHEN (row_number() OVER (PARTITION BY requester ORDER BY workbook, row_idx) - 1) % 2 = 0
            THEN '#f9f9f9' ELSE '#ffffff' END AS colour
FROM ({ITEMS})
"""


def merge_line_state(spark: SparkSession, lines: DataFrame, state_dir: str) -> str:
    """Merge lines into the current-state table kept under ``state_dir``.

    The state holds, per (request_id, item_no), the latest row and the set of
    sheet positions seen so far; merging new lines keeps the later row and
    unions the positions, so reprocessing the same input changes nothing.
    Each merge writes a new version, so one that broke off leaves the old one in use.
    """
    keyed = lines.filter(F.col("request_id").isNotNull() & F.col("item_no").isNotNull())
    order = F.struct("changed_at", "loaded_at", "workbook", "row_idx")
    fresh = keyed.select("request_id", "item_no", order.alias("_order"),
                         F.struct("status", "requester", "qty", "due_date", "changed_at", "workbook").alias("_row"),
                         F.array(F.struct("workbook", "row_idx")).alias("_positions"))
    current = newest_version(spark, state_dir)
    both = fresh if current is None else fresh.unionByName(current)
    merged = both.groupBy("request_id", "item_no").agg(
        F.max("_order").alias("_order"), F.max_by("_row", "_order").alias("_row"),
        F.array_distinct(F.flatten(F.collect_list("_positions"))).alias("_positions"))
    return write_version(merged, state_dir)


def read_line_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current state table in the latest_line_state layout."""
    return newest_version(spark, state_dir).select(
        "request_id", "item_no", "_row.status", "_row.requester", "_row.qty", "_row.due_date",
        "_row.changed_at", "_row.workbook", F.size("_positions").cast("long").alias("versions"))
