"""Figures kept up load by load equal a count over all lines."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from digestry.plans import analytics
from digestry.sources.tables import read_table

from .compare import assert_same, spark_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_figures_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(analytics.figures_refresh(spark, base), base, analytics.FIGURES_REFRESH_SQL)


def test_loads_add_up_to_a_full_count(spark, odd_dir, scratch, monkeypatch):
    monkeypatch.setattr(analytics, "MOST_LOADS", 2)
    lines, store = read_table(spark, odd_dir, "request_lines"), f"{scratch}/figures"
    assert analytics.read_figures(spark, store).count() == 0
    parts = []
    for until in (datetime(2024, 6, 1), datetime(2025, 1, 1), datetime(2025, 1, 1), datetime(2026, 1, 1), datetime(2030, 1, 1)):
        parts.append(analytics.run_figures_refresh(spark, lines.filter(F.col("loaded_at") < F.lit(until)), store)["parts"])
    assert parts == [1, 2, 2, 1, 2]
    assert spark_rows(analytics.read_figures(spark, store)) == spark_rows(analytics.figures_refresh(spark, odd_dir))


def test_a_refresh_reads_the_new_load_alone(spark, small_dir, scratch):
    store, lines = f"{scratch}/figures-new", read_table(spark, small_dir, "request_lines")
    high = analytics.run_figures_refresh(spark, lines, store)["high_water"]
    # Anything loaded before would fail the refresh if it were read again.
    old = lines.withColumn("requester", F.when(F.col("loaded_at") > F.lit(high), F.col("requester")).otherwise(
        F.raise_error(F.lit("read again")).cast("string")))
    new = lines.limit(3).withColumn("loaded_at", F.lit(datetime(2031, 1, 1)).cast("timestamp_ntz")).withColumn("requester", F.lit("NEW")).withColumn(
        "status", F.lit("Received"))
    analytics.run_figures_refresh(spark, old.unionByName(new), store)
    assert analytics.read_figures(spark, store).filter("requester = 'NEW'").agg(F.sum("items")).first()[0] == 3
