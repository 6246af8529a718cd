"""Per-requester analytics over digest items: shares, monthly counts, quantity
statistics and histograms, KPI tables, top materials and distinct estimates.

All are aggregations keyed by requester with map-side partial aggregation;
windows appear only over already-aggregated rows (a handful per requester).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import HISTOGRAM_MAX_BINS, MATERIAL_LABEL_CHARS, ON_ORDER, RECEIVED, TOP_MATERIALS
from ..functions.fmt import fixed, percentage
from ..functions.parse import coerce_date, coerce_number, month_label
from ..functions.text import truncate_preview


def status_share(items: DataFrame) -> DataFrame:
    """Per requester and status: count and rounded percentage of the requester's items."""
    counts = items.groupBy("requester", "status").agg(F.count(F.lit(1)).alias("n"))
    size = F.sum("n").over(Window.partitionBy("requester"))
    return counts.select("requester", "status", "n", percentage(F.col("n"), size).alias("pct"))


def with_due_month(items: DataFrame) -> DataFrame:
    """Add ``month`` ('yyyy-MM' of the parsed due date; null when unparsable)."""
    return items.withColumn("month", month_label(coerce_date("due_date")))


def monthly_due_counts(items: DataFrame) -> DataFrame:
    """Items per requester and due month; months without items are absent."""
    return (with_due_month(items).filter(F.col("month").isNotNull())
            .groupBy("requester", "month").agg(F.count(F.lit(1)).alias("n")))


def status_timeline(items: DataFrame) -> DataFrame:
    """Month x status grid of item counts per requester, zero-filled over the
    requester's own observed months and statuses.

    One aggregation per requester gathers its (month, status) counts, months
    and statuses (bounded by the calendar span and the status list); the grid
    is expanded from those arrays, so the items are read once.
    """
    dated = with_due_month(items).filter(F.col("month").isNotNull())
    counts = dated.groupBy("requester", "month", "status").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("requester").agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("month", "status"), "n"))).alias("_cells"),
        F.collect_set("month").alias("_months"), F.collect_set("status").alias("_statuses"))
    grid = (per.select("requester", "_cells", F.explode("_months").alias("month"), "_statuses")
            .select("requester", "_cells", "month", F.explode("_statuses").alias("status")))
    cell = F.col("_cells")[F.struct(F.col("month").alias("month"), F.col("status").alias("status"))]
    return grid.select("requester", "month", "status", F.coalesce(cell, F.lit(0)).cast("long").alias("n"))


def with_quantity(items: DataFrame) -> DataFrame:
    """Add ``q``: the parsed quantity (null when unparsable)."""
    return items.withColumn("q", coerce_number("qty"))


def quantity_stats(items: DataFrame) -> DataFrame:
    """Count, sum, mean and max of the parsed quantities per requester."""
    return with_quantity(items).groupBy("requester").agg(
        F.count("q").alias("n_numeric"), F.sum("q").alias("total_qty"),
        F.avg("q").alias("mean_qty"), F.max("q").alias("max_qty"))


def quantity_histogram(items: DataFrame, max_bins: int = HISTOGRAM_MAX_BINS) -> DataFrame:
    """Equal-width histogram of parsed quantities per requester, empty bins included.

    k = min(max_bins, distinct quantities) bins over [min, max]; edges are
    lo + i * (hi - lo) / k with the last edge exactly hi, and each value is placed by
    comparing against those explicit edges (the last bin is closed). A single
    value gives one bin [v - 0.5, v + 0.5].
    """
    # One row per requester and quantity: a busy requester has many items, but few quantities.
    q = with_quantity(items).filter(F.col("q").isNotNull()).groupBy("requester", "q").agg(F.count(F.lit(1)).alias("n"))
    bounds = q.groupBy("requester").agg(
        F.min("q").alias("lo"), F.max("q").alias("hi"),
        F.least(F.count(F.lit(1)), F.lit(max_bins)).cast("int").alias("k"))
    bounds = bounds.withColumn("step", (F.col("hi") - F.col("lo")) / F.col("k"))

    def edge(i):
        return F.when(i >= F.col("k"), F.col("hi")).otherwise(F.col("lo") + i * (F.col("hi") - F.col("lo")) / F.col("k"))

    placed = q.join(bounds, "requester")
    guess = F.least(F.greatest(F.floor((F.col("q") - F.col("lo")) / F.col("step")).cast("int"), F.lit(0)),
                    F.col("k") - 1)
    placed = placed.withColumn("_g", F.when(F.col("lo") == F.col("hi"), F.lit(0)).otherwise(guess))
    placed = placed.withColumn("_g", F.when(F.col("q") < edge(F.col("_g")), F.col("_g") - 1).otherwise(F.col("_g")))
    placed = placed.withColumn(
        "bin", F.when((F.col("_g") < F.col("k") - 1) & (F.col("q") >= edge(F.col("_g") + 1)),
                      F.col("_g") + 1).otherwise(F.col("_g")))
    counts = placed.groupBy("requester", "bin").agg(F.sum("n").alias("n"))

    bins = bounds.select("requester", "lo", "hi", "k", "step",
                         F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    single = F.col("lo") == F.col("hi")
    bin_lo = F.when(single, F.col("lo") - 0.5).otherwise(edge(F.col("bin")))
    bin_hi = F.when(single, F.col("hi") + 0.5).otherwise(edge(F.col("bin") + 1))
    return (bins.join(counts, ["requester", "bin"], "left")
            .select("requester", F.col("bin").cast("int"), bin_lo.alias("bin_lo"), bin_hi.alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


KPI_METRICS = ("Total Items", "On Order", "Received", "Total Quantity", "Unique Materials", "Avg Quantity")


def requester_kpis(items: DataFrame) -> DataFrame:
    """Six display lines per requester: items, on order, received, total
    quantity (0 decimals), distinct materials and mean quantity (1 decimal)."""
    agg = with_quantity(items).groupBy("requester").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == ON_ORDER).alias("on_order"),
        F.count_if(F.col("status") == RECEIVED).alias("received"),
        F.coalesce(F.sum("q"), F.lit(0.0)).alias("qty_sum"),
        F.count_distinct("material").alias("materials"),
        F.coalesce(F.avg("q"), F.lit(0.0)).alias("qty_avg"))
    values = [F.col("total").cast("string"), F.col("on_order").cast("string"),
              F.col("received").cast("string"), fixed("qty_sum", 0),
              F.col("materials").cast("string"), fixed("qty_avg", 1)]
    lines = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("metric"), v.alias("value"))
        for i, (m, v) in enumerate(zip(KPI_METRICS, values))])
    return agg.select("requester", F.inline(lines))


def top_materials(items: DataFrame, k: int = TOP_MATERIALS) -> DataFrame:
    """The k most frequent materials per requester; ties by first appearance.

    The rank filter plans as a window group limit, so each task keeps only its
    local top k per requester before the shuffle.
    """
    counts = (items.filter(F.col("material").isNotNull())
              .groupBy("requester", "material")
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("workbook", "row_idx")).alias("_first")))
    order = Window.partitionBy("requester").orderBy(F.desc("n"), F.asc("_first"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("requester", F.col("rank").cast("int"), "material", "n",
                    truncate_preview("material", MATERIAL_LABEL_CHARS).alias("label")))


def approx_distinct_materials(items: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Estimated distinct materials per requester from a mergeable theta sketch.

    A theta sketch is exact until a group has 2**lg_nom_entries distinct
    values and has a relative standard error near 1/sqrt(2**lg_nom_entries)
    (1.6% at the default) beyond; sketches merge map-side, so a large group
    never needs its values in one place. Sketches skip empty text, so every
    value goes in behind a fixed letter.
    """
    return items.groupBy("requester").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("m"), "material"), lg_nom_entries)).alias("est_materials"))


FIGURE_KEY = ("requester", "status", "due_month", "material")


def figures(items: DataFrame) -> DataFrame:
    """Counts and quantities of items per FIGURE_KEY, from which all per-requester charts can be drawn.

    A null month or material is a group of its own. The figures of several sets of
    items can be merged by ``merged_figures``.
    """
    parsed = with_quantity(with_due_month(items)).withColumnRenamed("month", "due_month")
    return parsed.groupBy(*FIGURE_KEY).agg(
        F.count(F.lit(1)).alias("items"), F.count("q").alias("qty_items"), F.sum("q").alias("qty_total"), F.max("q").alias("qty_max"))


def merged_figures(parts: DataFrame) -> DataFrame:
    """One row per FIGURE_KEY from the figures of separate sets of items."""
    return parts.groupBy(*FIGURE_KEY).agg(
        *(F.sum(c).alias(c) for c in ("items", "qty_items", "qty_total")), F.max("qty_max").alias("qty_max"))
