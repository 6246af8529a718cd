"""The dataset manifest against a tree built in one piece, and witnesses of changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from digestry.llm import manifest

SCHEMA = "doc_id long, source string, text string, tree string, hash string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def taken(spark, rows, levels=8):
    table = spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA)
    return manifest.dataset_manifest(table, ["doc_id", "source", "text"], "source", "doc_id", keep=["doc_id", "source", "text"],
                                     levels=levels)


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_roots_equal_a_tree_built_in_one_piece(spark, levels):
    rows = [(i, source, f"text {i}") for source, n in (("a", 1), ("b", 2), ("c", 3), ("d", 4), ("", 9), (None, 28), ("é", 10))
            for i in range(n)]
    found = taken(spark, rows, levels).withColumn("folded", manifest.folded_root("leaf", "witness")).collect()
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(leaf(*row))
    subroots = {source: root_of(leaves) for source, leaves in groups.items()}
    root = root_of([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    assert len(found) == len(rows)
    for row in found:
        assert row["leaf"] == leaf(row["doc_id"], row["source"], row["text"])
        assert (row["subroot"], row["root"], row["folded"]) == (subroots[row["source"]], root, root)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = taken(spark, [(i, "a", f"line\n{i}") for i in range(5)])
    changed = manifest.row_hash(["doc_id", "source", F.translate("text", "\n", "")])
    assert not rows.filter(manifest.folded_root(changed, "witness") == F.col("root")).count()


def test_nulls_repeated_rows_and_long_texts(spark):
    # Three equal rows without an id may stand in any order; their leaves are equal.
    rows = [(None, "a", "same")] * 3 + [(None, "a", None), (1, "a", ""), (1, "a", "x " * 500_000)]
    found = taken(spark, rows, levels=1).withColumn("folded", manifest.folded_root("leaf", "witness")).collect()
    nulls = sorted(leaf(*r) for r in rows[:4])
    ones = sorted(leaf(*r) for r in rows[4:])
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {root_of(nulls + ones)}
    assert len(found) == 6


def test_single_row_and_empty_table(spark):
    row, = taken(spark, [(7, None, "only")]).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf(7, None, "only")
    assert row["witness"] == []
    assert taken(spark, []).count() == 0
