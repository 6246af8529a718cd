"""The pipeline's filtering stages on rows without a doc_id, repeated rows and shared doc_ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

from .test_models import plain_text


def test_stages_judge_rows_and_not_ids(spark, scratch):
    draw = random.Random(8)
    junk = lambda: " | ".join(plain_text(draw).split())
    labelled = [(i, plain_text(draw) if i % 3 else junk()) for i in range(300)]
    folder = f"{scratch}/pipeline-rows"
    spark.createDataFrame([(i, None, int(i % 3 != 0)) for i, _ in labelled], "doc_id long, toxic int, quality int").write.parquet(
        f"{folder}/labels.parquet")
    # Made-up texts; the insult is test input.
    toxic = lambda: plain_text(draw) + " You are an idiot."
    clean = [plain_text(draw) for _ in range(7)]
    rows = [(None, toxic()), (None, junk()), (None, clean[0]), (900, toxic()), (900, clean[1]), (901, junk()), (901, clean[2]),
            *[(902, clean[3])] * 3, (None, clean[3]), (903, clean[3]), *[(None, clean[4])] * 2, (904, clean[5]), (904, clean[6])]
    docs = spark.createDataFrame(labelled + rows, "doc_id long, text string").repartition(3)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
    kept = Counter((r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] is None or r["doc_id"] >= 900)
    assert kept == Counter(zip([None, 900, 901, 902, None, 904, 904], clean))


def test_whole_run_packs_what_is_kept(spark, scratch):
    draw = random.Random(9)
    folder = f"{scratch}/pipeline-run"
    kept = [(i, plain_text(draw)) for i in range(40)]
    # Made-up texts: toxic ones, one without words, a null text, a copy and a very long text.
    toxic = [(i, plain_text(draw) + " You are an idiot.") for i in range(60, 80)]
    rows = [*kept, *toxic, (50, plain_text(draw) + " You are an idiot."), (52, kept[0][1]), (None, None), (53, ""), (54, plain_text(draw) * 300)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i >= 60), 1) for i, _ in kept + toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in pieces}
    assert ids >= {i for i, _ in kept} | {54} and not ids & {50, 52, *range(60, 80)}
    for doc in ids:
        mine = sorted((r["start"], r["length"], r["doc_tokens"]) for r in pieces if r["doc_id"] == doc)
        assert sum(length for _, length, _ in mine) == mine[0][2]


def test_run_over_an_empty_table(spark, scratch):
    folder = f"{scratch}/pipeline-empty"
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
