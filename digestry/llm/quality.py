"""Document quality from a sparse ensemble of rules.

Plain statistics of each text feed small boosted decision trees. Every path in a
tree is a rule, a conjunction of comparisons. A lasso-penalised logistic
regression keeps the few rules that matter, and the model is compiled into one
Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add, and_, eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

# Byte classes whose share of the text is a statistic.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "spaces": b" \t\r\n", "stops": b".,;:?'\"-",
    "bangs": b"!", "signs": b"#$%&*+/<=>@\\^_`{}~", "bars": b"|", "brackets": b"()[]", "high": bytes(range(128, 256)),
}
STATISTICS = (*CLASSES, "words", "word_length", "longest_word", "distinct_words", "repeated_words",
              "line_words", "distinct_lines")

Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text; all zero for one without words."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    octets = text.encode("utf-8", "replace")
    seen = np.bincount(np.frombuffer(octets, np.uint8), minlength=256)
    lines = text.split("\n")
    n = len(words)
    return [*(float(seen[list(c)].sum()) / len(octets) for c in CLASSES.values()),
            float(n), (len(text) - n) / n, float(max(map(len, words))), len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, n / len(lines), len(set(lines)) / len(lines)]


def statistics(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns ``keep`` and the ``STATISTICS`` of each row of ``docs`` (doc_id, text)."""
    kept = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in keep)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_statistics(t.as_py()) for t in batch["text"]], float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *(batch[c] for c in keep), *map(pa.array, found.T)],
                names=["doc_id", *keep, *STATISTICS])

    return docs.select("doc_id", "text", *keep).mapInArrow(
        measure, f"doc_id long, {kept}" + ", ".join(f"{s} double" for s in STATISTICS))


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    """Which rows of ``x``, with one column per statistic, meet every condition of ``rule``."""
    columns = [x[:, STATISTICS.index(name)] for name, _, _ in rule]
    return reduce(and_, (c > cut if above else c <= cut for c, (_, above, cut) in zip(columns, rule)))


def tree_rules(x: np.ndarray, target: np.ndarray, depth: int, least_rows: int, path: Rule = ()) -> tuple[list[Rule], np.ndarray]:
    """All paths of a regression tree for ``target``, and its prediction for each row."""
    best = (1e-9, None)
    if depth and len(x) >= 2 * least_rows:
        for i, name in enumerate(STATISTICS):
            order = np.argsort(x[:, i], kind="stable")
            values, sums = x[order, i], np.cumsum(target[order])
            left = np.arange(1, len(x))
            gain = sums[:-1] ** 2 / left + (sums[-1] - sums[:-1]) ** 2 / (len(x) - left) - sums[-1] ** 2 / len(x)
            gain[(values[1:] == values[:-1]) | (left < least_rows) | (len(x) - left < least_rows)] = 0
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (gain[at], (i, name, float((values[at] + values[at + 1]) / 2)))
    if best[1] is None:
        return [], np.full(len(x), target.mean() if len(x) else 0.0)
    i, name, cut = best[1]
    rules, predicted = [], np.empty(len(x))
    for above in (False, True):
        side = (x[:, i] > cut) == above
        longer = (*path, (name, above, cut))
        below, predicted[side] = tree_rules(x[side], target[side], depth - 1, least_rows, longer)
        rules += [longer, *below]
    return rules, predicted


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 20, depth: int = 3, penalty: float = 2e-4,
              seed: int = 7) -> tuple[float, list[tuple[Rule, float]]]:
    """Bias and weighted rules for labels ``y``: boosted trees propose, the lasso chooses."""
    bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    if len(set(y.tolist())) < 2:
        return bias, []
    draw, margin, rules = np.random.default_rng(seed), np.full(len(y), bias), {}
    for _ in range(trees):
        rows = draw.permutation(len(y))[:max(1, len(y) // 2)]
        found, _ = tree_rules(x[rows], (y - 1 / (1 + np.exp(-margin)))[rows], depth, max(2, len(y) // 500))
        fresh = [r for r in found if len(r) and r not in rules]
        rules |= dict.fromkeys(fresh)
        if found:  # move the margin by what this tree's leaves say about all rows
            leaves = [r for r in found if not any(o[:len(r)] == r and o != r for o in found)]
            for leaf in leaves:
                inside = holds(leaf, x)
                p = 1 / (1 + np.exp(-margin[inside]))
                margin[inside] += 0.5 * (y[inside] - p).sum() / ((p * (1 - p)).sum() + 1)
    rules = list(rules)
    met = np.stack([holds(r, x) for r in rules], 1).astype(float) if rules else np.zeros((len(y), 0))
    weights, bias = lasso_logistic(met, y, penalty, bias)
    return bias, [(r, float(w)) for r, w in zip(rules, weights) if w]


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, bias: float, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights with an absolute-value penalty, by accelerated proximal gradient steps."""
    x = np.hstack([x, np.ones((len(y), 1))])
    now = np.append(np.zeros(x.shape[1] - 1), bias)
    ahead, pace = now.copy(), 1.0
    size = 4 * len(y) / max(np.linalg.eigvalsh(x.T @ x)[-1], 1e-9)
    for _ in range(rounds):
        step = ahead - size * x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(y)
        shrunk = np.sign(step) * np.maximum(np.abs(step) - size * penalty, 0)
        shrunk[-1] = step[-1]
        faster = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead, now, pace = shrunk + (pace - 1) / faster * (shrunk - now), shrunk, faster
    return now[:-1], float(now[-1])


def compile_rules(bias: float, rules: list[tuple[Rule, float]]) -> Column:
    """The model as a column over the statistics: a probability from 0 to 1."""
    def meets(rule: Rule) -> Column:
        return reduce(and_, (F.col(s) > cut if above else F.col(s) <= cut for s, above, cut in rule))
    total = reduce(add, (F.when(meets(r), F.lit(w)).otherwise(0.0) for r, w in rules), F.lit(bias))
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns ``keep``, the statistics and ``score`` for each row of ``docs`` (doc_id, text).

    The model is fitted on up to ``sample_rows`` of the documents named in ``labels``
    (doc_id, label 0 or 1; null labels are ignored), drawn by a hash of doc_id;
    every document is measured and scored. Without labels all scores are one half.
    Null and empty texts have zero statistics and are scored like the rest. Rows with a
    null doc_id are scored but not learned from; repeated rows stay repeated; other
    columns are ignored.
    """
    measured = stored(statistics(docs, keep), "text-statistics")
    drawn = (measured.join(labels.filter("label is not null").select("doc_id", "label"), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select(*STATISTICS, "label").toPandas())
    bias, rules = fit_rules(drawn[list(STATISTICS)].to_numpy(float), drawn["label"].to_numpy(float))
    return measured.withColumn("score", compile_rules(bias, rules))
