"""Classifiers and the language model: hand-checked cases and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from digestry.llm import interpolation, quality, toxicity


# Made-up sentences; the insults are test input.
@pytest.mark.parametrize(("text", "clause"), [
    ("You are an idiot.", "insult_at_target"), ("What an idiot!", "insult"), ("You are not an idiot", "denied"),
    ("They said: the idiot left", "quoted"), ("I will kill you", "threat_at_target"), ("A nice day. You know it.", None),
    (None, None), ("", None), ("You there. An idiot passed", "insult"),
])
def test_clauses(text, clause):
    counts = dict(zip(toxicity.CLAUSES, toxicity.matched_clauses(text)))
    assert {c for c, n in counts.items() if n} == ({clause} if clause else set())


def test_composed_grammar_equals_its_parts_in_turn():
    parts = [(0, toxicity._negation), (False, toxicity._reported), ((toxicity.OTHER, False), toxicity._clause)]
    draw = random.Random(8)
    for _ in range(300):
        symbols = draw.choices(toxicity.SYMBOLS, k=30)
        expected = symbols
        for state, step in parts:
            out = []
            for symbol in expected:
                state, symbol = step(state, symbol)
                out.append(symbol)
            expected = out
        state, got = toxicity.GRAMMAR.start, []
        for symbol in symbols:
            state, clause = toxicity.TRANSITIONS[state, symbol]
            got.append(clause)
        assert got == expected


def test_every_doubling_of_insults_raises_the_score(spark):
    # Made-up insults. The last row repeats the one before it; a column of the input has the name of a result.
    texts = [" ".join(["What an idiot!"] * n) for n in (1, 2, 4, 300, 60_000, 60_000)]
    docs = spark.createDataFrame([(min(i, 4), t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    counts = toxicity.clause_counts(docs)
    weak = toxicity.toxicity([-9.0, *[0.5] * len(toxicity.CLAUSES)])
    scores = [r.s for r in counts.select(weak.alias("s")).orderBy("s").collect()]
    assert len(scores) == 6 and scores[4] == scores[5] and len(set(scores)) == 5
    assert counts.agg(F.sum("insult")).first()[0] == 120_307


def plain_text(draw: random.Random) -> str:
    syllables = "ba ce di fo gu ha je ki lo mu".split()
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(80)).capitalize() + "."


def test_toxicity_learns_unlisted_words(spark):
    draw = random.Random(2)
    rows = [(i, plain_text(draw) + (" Zorga" + draw.choice(["ba", "di", "lo"]) + "." if i % 5 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = docs.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("label"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(300, 600))
    assert 0 <= scores[None] < 0.3
    unlabelled = toxicity.toxicity_scores(docs.limit(3), labels.limit(0)).collect()
    assert len(unlabelled) == 3
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_toxicity_learns_stems_that_clean_texts_hold_once(spark):
    draw = random.Random(3)
    insults = ["zorga" + end for end in ("ba", "di", "lo", "ce", "fo")]
    rows = [(i, f"{plain_text(draw)} {' '.join(draw.sample(insults, 3 if i % 5 == 0 else i % 2))}.") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("label"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(300, 600))


def test_quality_rules_separate_junk(spark):
    draw = random.Random(4)
    rows = [(i, plain_text(draw) if i % 3 else " | ".join(plain_text(draw).split())) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None), (1000, "")], "doc_id long, text string")
    labels = docs.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, labels).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 != 0) for i in range(300, 600)) >= 297
    assert 0 <= scores[None] <= 1 and 0 <= scores[1000] <= 1
    assert {r["score"] for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_language_model(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    texts = {}
    for i in range(400):
        line = [draw.choice(words)]
        for _ in range(30):  # most words have a usual follower
            line.append(words[(words.index(line[-1]) * 7 + 3) % 40] if draw.random() < 0.8 else draw.choice(words))
        texts[i] = " ".join(line)
    texts |= {400: None, 401: "", 402: "W1\tw2 w3\x00 averylongunseenwordwithmanyletters w1", 403: texts[5]}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, score int").repartition(3)
    rows = {r["doc_id"]: r for r in interpolation.interpolated_scores(docs, F.col("doc_id") % 4 != 1).collect()}
    tokens = {i: [w.decode("utf-8") for w in (t or "").encode().lower().split()] + [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
    unseen = [i for i in range(400) if i % 4 == 1]
    assert sum(rows[i]["score"] for i in unseen) > 0.7 * sum(rows[i]["base_score"] for i in unseen)
    assert interpolation.interpolated_scores(docs.limit(0), F.lit(True)).count() == 0
    assert interpolation.interpolated_scores(docs.limit(2), F.lit(False)).filter("score < 0").count() == 2
