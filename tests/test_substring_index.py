"""The stored substring index: same answers as cutting every text, and only changed segments written."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from digestry.operators import resolution as res
from digestry.operators.mapping import build_mapping
from digestry.operators.substrings import INDEXED_CHARS, first_holders
from digestry.plans.resolution import all_names, stored_indexes
from digestry.sinks.substring_index import refreshed_index
from digestry.sources.tables import Tables

from .compare import spark_rows

LONG = "X" * INDEXED_CHARS + "YZ"


def texts_of(spark, names):
    return spark.createDataFrame([(name, (i,)) for i, name in enumerate(names)], "text string, entry struct<pos: long>")


def found(spark, texts, index, wanted):
    rows = first_holders(spark.createDataFrame([(w,) for w in wanted], "sub string"), texts, index).collect()
    return {r["sub"]: (r["entry"]["pos"], r["n"]) for r in rows}


def searched(names, wanted):
    holders = {w: [i for i, name in enumerate(names) if name and w in name] for w in wanted}
    return {w: (min(at), len(at)) for w, at in holders.items() if at}


def test_index_follows_changes_and_cuts_nothing_twice(spark):
    folder = tempfile.mkdtemp(prefix="substrings-")
    names = [f"USER{i:02d}" for i in range(40)] + ["ÅSA", "A", LONG, "", None]
    wanted = ["USER", "R0", "A", "ÅS", "9", LONG[1:], LONG, "absent"]
    texts = texts_of(spark, names)
    first = refreshed_index(texts, folder)
    assert found(spark, texts, first, wanted) == found(spark, texts, None, wanted) == searched(names, wanted)

    same = refreshed_index(texts, folder)
    assert sorted(same.inputFiles()) == sorted(first.inputFiles())

    # The first text goes, one comes in front of all others, the order of the rest stays.
    changed = ["R0-NEW"] + names[1:]
    texts = texts_of(spark, changed)
    second = refreshed_index(texts, folder)
    assert found(spark, texts, second, wanted) == searched(changed, wanted)
    assert len(set(second.inputFiles()) - set(first.inputFiles())) <= 2

    turned = [name for name in reversed(changed)]
    texts = texts_of(spark, turned)
    assert found(spark, texts, refreshed_index(texts, folder), wanted) == searched(turned, wanted)


def test_index_of_nothing(spark):
    texts = texts_of(spark, ["A"]).limit(0)
    assert found(spark, texts, refreshed_index(texts, tempfile.mkdtemp(prefix="substrings-")), ["A"]) == {}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_indexes_leave_the_cascade_as_it_is(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    mapping, names = build_mapping(t.user_map), all_names(t.request_lines)
    names = names.unionByName(spark.createDataFrame([("e",), (LONG,)], "name string"))
    indexes = stored_indexes(mapping, t.directory_entries, tempfile.mkdtemp(prefix="substrings-"))
    plain = res.resolve_cascade(names, mapping, t.directory_entries)
    assert spark_rows(res.resolve_cascade(names, mapping, t.directory_entries, indexes)) == spark_rows(plain)


def test_a_new_address_needs_no_new_index(spark, small_dir):
    t, out = Tables(spark, small_dir), tempfile.mkdtemp(prefix="substrings-")
    mapping = build_mapping(t.user_map)
    before = stored_indexes(mapping, t.directory_entries, out).keys.inputFiles()
    # A made-up address.
    moved = mapping.withColumn("email", F.lit("moved@example.com"))
    assert sorted(stored_indexes(moved, t.directory_entries, out).keys.inputFiles()) == sorted(before)
