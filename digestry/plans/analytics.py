"""Per-requester analytics queries over digest items."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as ops
from ..operators.items import digest_items
from ..sinks.versions import read_written
from .lines import COERCE_DATE_SQL, items_of
from .sql import ITEMS, round1, trim

_NUM = (f"CASE WHEN regexp_full_match({trim('qty')}, "
        "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({trim('qty')} AS DOUBLE) END")

_ITEMS_Q = f"SELECT *, {_NUM} AS q FROM ({ITEMS})"

_ITEMS_M = f"""
SELECT i.*, d.month FROM ({ITEMS}) i
LEFT JOIN ({COERCE_DATE_SQL}) d ON d.due_date IS NOT DISTINCT FROM i.due_date
"""


def status_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percentage of each status among a requester's items."""
    return ops.status_share(items_of(spark, base_dir))


STATUS_SHARE_SQL = f"""
SELECT requester, status, count(*) AS n,
       {round1('100.0 * count(*) / sum(count(*)) OVER (PARTITION BY requester)')} AS pct
FROM ({ITEMS}) GROUP BY requester, status
"""


def monthly_due_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items per requester and due month."""
    return ops.monthly_due_counts(items_of(spark, base_dir))


MONTHLY_DUE_COUNTS_SQL = f"""
SELECT requester, month, count(*) AS n FROM ({_ITEMS_M}) WHERE month IS NOT NULL GROUP BY 1, 2
"""


def status_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled month x status grid of item counts per requester."""
    return ops.status_timeline(items_of(spark, base_dir))


STATUS_TIMELINE_SQL = f"""
WITH i AS (SELECT * FROM ({_ITEMS_M}) WHERE month IS NOT NULL),
c AS (SELECT requester, month, status, count(*) AS n FROM i GROUP BY 1, 2, 3),
g AS (SELECT DISTINCT a.requester, a.month, b.status FROM i a JOIN i b ON a.requester = b.requester)
SELECT g.requester, g.month, g.status, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (requester, month, status)
"""


def quantity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, mean and max of numeric quantities per requester."""
    return ops.quantity_stats(items_of(spark, base_dir))


QUANTITY_STATS_SQL = f"""
SELECT requester, count(q) AS n_numeric, sum(q) AS total_qty, avg(q) AS mean_qty, max(q) AS max_qty
FROM ({_ITEMS_Q}) GROUP BY requester
"""


def quantity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram of numeric quantities per requester."""
    return ops.quantity_histogram(items_of(spark, base_dir))


QUANTITY_HISTOGRAM_SQL = f"""
WITH q AS (SELECT requester, q FROM ({_ITEMS_Q}) WHERE q IS NOT NULL),
b AS (SELECT requester, min(q) AS lo, max(q) AS hi, least(count(DISTINCT q), 20) AS k FROM q GROUP BY 1),
bins AS (SELECT requester, lo, hi, k, unnest(range(0, k)) AS bin FROM b),
e AS (SELECT *, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo + bin * (hi - lo) / k END AS bin_lo,
             CASE WHEN lo = hi THEN hi + 0.5 WHEN bin + 1 >= k THEN hi ELSE lo + (bin + 1) * (hi - lo) / k END AS bin_hi
      FROM bins)
SELECT e.requester, CAST(e.bin AS INTEGER) AS bin, e.bin_lo, e.bin_hi,
       (SELECT count(*) FROM q WHERE q.requester = e.requester
          AND (e.lo = e.hi OR (q.q >= e.bin_lo
               AND (q.q < e.bin_hi OR (e.bin = e.k - 1 AND q.q <= e.hi))))) AS n
FROM e
"""


def requester_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six display metrics per requester."""
    return ops.requester_kpis(items_of(spark, base_dir))


REQUESTER_KPIS_SQL = f"""
WITH a AS (
  SELECT requester, count(*) AS total, count(*) FILTER (WHERE status = 'On order') AS on_order,
         count(*) FILTER (WHERE status = 'Received') AS received, coalesce(sum(q), 0.0) AS qs,
         count(DISTINCT material) AS mats, coalesce(avg(q), 0.0) AS qa
  FROM ({_ITEMS_Q}) GROUP BY requester)
SELECT requester, position, metric, value FROM (
  SELECT requester, 1 AS position, 'Total Items' AS metric, CAST(total AS VARCHAR) AS value FROM a
  UNION ALL SELECT requester, 2, 'On Order', CAST(on_order AS VARCHAR) FROM a
  UNION ALL SELECT requester, 3, 'Received', CAST(received AS VARCHAR) FROM a
  UNION ALL SELECT requester, 4, 'Total Quantity', printf('%.0f', qs) FROM a
  UNION ALL SELECT requester, 5, 'Unique Materials', CAST(mats AS VARCHAR) FROM a
  UNION ALL SELECT requester, 6, 'Avg Quantity', printf('%.1f', qa) FROM a)
"""


def top_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent materials per requester."""
    return ops.top_materials(items_of(spark, base_dir))


TOP_MATERIALS_SQL = f"""
WITH c AS (SELECT requester, material, count(*) AS n, min((workbook, row_idx)) AS f
           FROM ({ITEMS}) WHERE material IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY requester ORDER BY n DESC, f) AS rank FROM c)
SELECT requester, CAST(rank AS INTEGER) AS rank, material, n,
       CASE WHEN length(material) > 20 THEN substr(material, 1, 20) || '...' ELSE material END AS label
FROM r WHERE rank <= 10
"""


def approx_distinct_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-estimated distinct materials per requester."""
    return ops.approx_distinct_materials(items_of(spark, base_dir))


# Exact counts; the estimate equals them while a group stays under the sketch size.
APPROX_DISTINCT_MATERIALS_SQL = f"""
SELECT requester, count(*) AS n_items, count(DISTINCT material) AS est_materials
FROM ({ITEMS}) GROUP BY requester
"""


def figures_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The figures behind the requester charts, over all lines."""
    return ops.figures(items_of(spark, base_dir))


FIGURES_REFRESH_SQL = f"""
SELECT requester, status, d.month AS due_month, material, count(*) AS items, count(q) AS qty_items,
       sum(q) AS qty_total, max(q) AS qty_max
FROM ({_ITEMS_Q}) i
LEFT JOIN ({COERCE_DATE_SQL}) d ON d.due_date IS NOT DISTINCT FROM i.due_date
GROUP BY requester, status, d.month, material
"""

FIGURES = "requester string, status string, due_month string, material string, items long, qty_items long, qty_total double, qty_max double"
# Loads are merged into one when more than this many have piled up.
MOST_LOADS = 50


def run_figures_refresh(spark: SparkSession, lines: DataFrame, store: str) -> dict:
    """Add the lines loaded since the last refresh to the figures in ``store``.

    Only these lines are read. Their figures become a part of their own, which counts from the
    moment its mark is written, so a refresh that broke off is repeated in full and one
    without new lines changes nothing. A mark names the newest load time it covers and
    the earlier parts it replaces. Returns that time and the number of parts.
    """
    marks = _figure_marks(spark, store)
    since = marks.agg(F.max("high_water")).first()[0]
    fresh = lines if since is None else lines.filter(F.col("loaded_at") > F.lit(since.isoformat(" ")).cast("timestamp_ntz"))
    high = fresh.agg(F.max("loaded_at")).first()[0]
    parts = _current_parts(marks)
    if high is None:
        return {"high_water": since, "parts": len(parts)}
    # Lines that land from now on belong to the next refresh.
    added = ops.figures(digest_items(fresh.filter(F.col("loaded_at") <= F.lit(high.isoformat(" ")).cast("timestamp_ntz"))))
    replaces = parts if len(parts) >= MOST_LOADS else []
    if replaces:
        added = ops.merged_figures(added.unionByName(spark.read.schema(FIGURES).parquet(*replaces)))
    path = f"{store}/parts/{time.time_ns()}"
    added.write.parquet(path)
    spark.createDataFrame([(path, high, replaces)], FIGURE_MARK).write.mode("append").parquet(f"{store}/marks")
    return {"high_water": high, "parts": len(parts) + 1 - len(replaces)}


FIGURE_MARK = "path string, high_water timestamp_ntz, replaces array<string>"


def _figure_marks(spark: SparkSession, store: str) -> DataFrame:
    return read_written(spark, f"{store}/marks", FIGURE_MARK)


def _current_parts(marks: DataFrame) -> list[str]:
    """Paths of the parts in use: one short row per refresh."""
    rows = marks.select("path", "replaces").collect()
    replaced = {path for row in rows for path in row["replaces"]}
    return sorted(row["path"] for row in rows if row["path"] not in replaced)


def read_figures(spark: SparkSession, store: str) -> DataFrame:
    """The figures over all loads so far, in the layout of ``figures_refresh``."""
    parts = _current_parts(_figure_marks(spark, store))
    return ops.merged_figures(spark.read.schema(FIGURES).parquet(*parts) if parts else spark.createDataFrame([], FIGURES))
