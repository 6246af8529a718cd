"""Benchmark passages and collocations against plain Python over the same small texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from digestry.llm import collocations, decontamination, wordcodes


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_hits(text, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    mine, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        size = min(window, len(theirs))
        runs = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(mine) - size + 1):
            if tuple(mine[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found |= {item} - {None}
    return len(mine), len(hit), sorted(found)


def hits(spark, docs, items, **sizes):
    docs = spark.createDataFrame([(*d, 1, "clash") for d in docs], "doc_id long, text string, start int, words string")
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, size int")
    return decontamination.contaminated_words(docs, items, **sizes)


@pytest.mark.parametrize("window, gram", [(10, 5), (6, 3), (4, 4), (3, 1)])
def test_shared_passages_equal_comparing_all_runs(spark, window, gram):
    draw = random.Random(window)
    # Few different words, so that runs repeat, overlap and meet by chance.
    text = lambda n: "".join(draw.choice(["a", "B", "é", "dog", "7"]) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(f"i{k}", text(draw.randint(1, 25))) for k in range(25)] + [("i3", text(12)), (None, text(9)), ("empty", "?!"), ("null", None)]
    docs = []
    for i in range(60):
        passage = draw.choice(items)[1] or ""
        docs.append((i, text(draw.randint(0, 12)) + " " + passage + " " + text(draw.randint(0, 12))))
    docs += [(None, docs[0][1]), (0, docs[0][1]), (90, None), (91, ""), (92, items[0][1])]
    found = hits(spark, docs, items, window=window, gram=gram).collect()
    expected = [(i, *brute_hits(t, items, window)) for i, t in docs]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_a_passage_at_the_end_of_a_very_long_text(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    row, = hits(spark, [(1, "filler words " * 600_000 + passage)], [("x", passage)]).collect()
    assert tuple(row) == (1, 1_200_011, 11, ["x"])


def test_empty_tables_share_nothing(spark):
    assert hits(spark, [], [("x", "a b c")]).count() == 0
    assert tuple(hits(spark, [(1, "a b c")], []).first()) == (1, 3, 0, [])


def test_bit_filter_never_misses_a_member(spark):
    codes = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, 20_000)
    known = wordcodes.BitFilter(spark.createDataFrame([(int(c),) for c in codes[:10_000]], "code long"))
    assert known.has(codes[:10_000].astype(np.uint64)).all()
    assert known.has(codes[10_000:].astype(np.uint64)).mean() < 0.01


def test_phrase_codes_of_tasks_and_of_spark_agree(spark):
    words = ["über", "a", "dog"]
    numbers, codes, _ = wordcodes.numbered([w.encode() for w in words])
    row = spark.range(1).select(wordcodes.phrase_code([F.lit(w) for w in words])).first()
    assert wordcodes.sequence_codes(codes[numbers], 3).astype(np.int64).tolist() == [row[0]]


def brute_collocations(docs, least, absorbed):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(zip(*(words[i:] for i in range(n))))
    rows = set()
    for lang, found in counts.items():
        for phrase, a in found.items():
            inside = any(len(longer) > len(phrase) and 100 * b >= absorbed * a and b >= least
                         and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer))) for longer, b in found.items())
            if len(phrase) > 1 and a >= least and not inside:
                cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                rows.add((lang, " ".join(phrase), a, found[phrase[:k]], found[phrase[k:]], totals[lang], score))
    return rows


def scored(spark, docs, **limits):
    table = spark.createDataFrame([(*d, 1, "clash") for d in docs], "lang string, text string, a int, phrase string")
    return collocations.collocations(table, **limits)


def test_collocations_equal_counting_all_phrases(spark):
    draw = random.Random(5)
    words = ["New", "york", "city", "hall", "the", "é", "x-1"]
    text = lambda: "".join(draw.choices(words, [6, 6, 4, 3, 2, 1, 1])[0] + draw.choice([" "] * 8 + ["\t ", ", ", "\n", " . "]) for _ in range(60))
    docs = [(draw.choice(["en", "de", None, "und"]), text() + "in new york city hall") for _ in range(60)]
    docs += [docs[0]] * 5 + [("en", None), ("en", ""), (None, " ,. ")]
    found = [tuple(r) for r in scored(spark, docs, least=8, absorbed_percent=60).collect()]
    assert len(found) == len(set(found)) > 30
    assert set(found) == brute_collocations(docs, 8, 60)


def test_best_collocations_break_ties_by_frequency_and_phrase(spark):
    rows = spark.createDataFrame([("en", "b", 5, 9), ("en", "a", 5, 9), ("en", "c", 6, 9), ("en", "d", 9, 1), ("de", "z", 1, 1)],
                                 "lang string, phrase string, a long, score long")
    best = collocations.best_collocations(rows, 3).collect()
    assert sorted((r["lang"], r["rank"], r["phrase"]) for r in best) == [("de", 1, "z"), ("en", 1, "c"), ("en", 2, "a"), ("en", 3, "b")]


def test_no_frequent_phrase_gives_an_empty_result(spark):
    assert scored(spark, [("en", "a b c")]).count() == 0
    assert scored(spark, []).count() == 0
