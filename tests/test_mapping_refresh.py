"""Mapping versions: what a refresh writes, and that later runs use it."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from digestry.plans import digest, mapping

from .compare import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refreshed_mapping_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(mapping.mapping_refresh(spark, base), base, mapping.MAPPING_REFRESH_SQL)


def test_runs_use_the_refreshed_mapping_and_keep_earlier_corrections(spark, small_dir):
    out = tempfile.mkdtemp(prefix="mapping-")
    names = [r.requester for r in digest.preview_run(spark, small_dir).filter("requester NOT LIKE '%@%'")
             .orderBy("requester").select("requester").limit(2).collect()]
    for i, name in enumerate(names):
        # Made-up addresses.
        form = spark.createDataFrame([(name, f"corrected{i}@example.com")], "Username string, Email string")
        result = mapping.run_mapping_refresh(spark, small_dir, out, form, datetime(2026, 1, 1 + i))
    assert sum(result["sources"].values()) == spark.read.parquet(result["mapping"]).count()
    digest.run_request_digest(spark, small_dir, out, "R1", run_ts=datetime(2026, 1, 5))
    sent = {r.requester: r.to_address for r in spark.read.parquet(f"{out}/outbox").collect()}
    assert [sent[name] for name in names] == ["corrected0@example.com", "corrected1@example.com"]
