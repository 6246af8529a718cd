"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are mapped to a few symbols (insult, threat, target, negation, reported
speech). Small transducers rewrite the symbol sequence: one marks what stands
under a negation, one what is reported speech, and one reads a clause to its end
and names what it says. They are composed into a single machine, so each text is
read once. A document is scored by its matched clauses, not by isolated words.

Word lists never cover every language, so word stems that labelled toxic documents
have and clean ones lack join the machine's vocabulary as likely insults. Some stems
also begin a stray harmless word; those count only in texts that keep using them, and
there as insults. The
weights of the clauses are learned from all labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = "other", "insult", "threat", "target", "negation", "report", "end"
DENIED, QUOTED, LIKELY = "denied", "quoted", "likely_insult"
SYMBOLS = (OTHER, LIKELY, INSULT, THREAT, TARGET, NEGATION, REPORT, END)

# Words that insult, threaten, address someone, negate or introduce speech, in English, German, French and Spanish.
WORDS = {
    INSULT: """idiot idiots moron morons stupid loser losers pathetic worthless trash scum disgusting clown clowns
        dumb fool fools imbecile jerk bastard bastards bitch asshole assholes garbage vermin filth filthy freak
        coward cowards liar liars pig pigs retard retarded ugly useless shit crap whore slut dumbass scumbag
        idioten dumm trottel arschloch abschaum widerlich versager wertlos dreck schwein
        idiote imbécile stupide connard salaud minable dégoûtant ordure crétin
        idiota imbécil estúpido estúpida basura asqueroso inútil escoria patético cabrón""",
    THREAT: """kill murder hurt destroy strangle stab shoot beat burn hang punish töten umbringen schlagen vernichten
        tuer frapper détruire matar destruir golpear""",
    TARGET: """you your yours yourself u he she him her they them these those du dich dir ihr euch tu toi vous ton ta
        tú ti vosotros usted ustedes""",
    NEGATION: "not no never isn't aren't don't won't nobody kein keine nicht nie pas jamais nunca jamás",
    REPORT: "said says wrote called quoted claimed shouted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
SYMBOL_OF = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
TRIGGERS = frozenset(w for w, s in SYMBOL_OF.items() if s in (INSULT, THREAT))
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")
# Words a negation reaches.
NEGATION_SCOPE = 3

# What a clause can say, with the weight it has before any label is seen.
CLAUSES = {"threat_at_target": 4.0, "threat": 0.5, "insult_at_target": 4.0, "insult": 3.5, "likely_insult": 1.5,
           "quoted": 1.0, "denied": 0.5}
BIAS = -2.5

# Letters of the word stems that are learned.
STEM_LETTERS = range(4, 9)
# How much more of the toxic than of the clean documents must have a stem, and the least
# evidence for it: the natural logarithm of the odds against a chance finding.
STEM_RATIO, STEM_EVIDENCE = 50, 16
# A text keeps using a stem if it begins two of its different words at least, and one in this many.
# Such a stem is written with the mark behind it. Cross-validation inside the training rows gave equal
# and lowest losses from 100 to 250; without a limit by length, or without such stems, losses were higher.
REPEATED_WORDS, REPEATED = 200, "*"
# Tasks that the drawn documents are dealt to.
SAMPLE_TASKS = 24


class Transducer:
    """A deterministic transducer: ``step(state, symbol)`` gives the next state and an output symbol."""

    def __init__(self, start, step: Callable):
        self.start, self.step = start, step

    def then(self, second: Transducer) -> Transducer:
        """The composition: this machine's output is the second one's input."""
        def step(state, symbol):
            mine, symbol = self.step(state[0], symbol)
            other, out = second.step(state[1], symbol)
            return (mine, other), out
        return Transducer((self.start, second.start), step)

    def table(self, symbols: Sequence[str]) -> dict:
        """All reachable transitions as one flat table."""
        found, waiting = {}, [self.start]
        while waiting:
            state = waiting.pop()
            if (state, symbols[0]) in found:
                continue
            for symbol in symbols:
                found[state, symbol] = self.step(state, symbol)
                waiting.append(found[state, symbol][0])
        return found


HARMFUL = (LIKELY, INSULT, THREAT)


def _negation(left: int, symbol: str):
    if symbol == NEGATION:
        return NEGATION_SCOPE, OTHER
    denied = left and symbol in HARMFUL
    return (0 if symbol == END else max(left - 1, 0)), (DENIED if denied else symbol)


def _reported(inside: bool, symbol: str):
    if symbol in (REPORT, END):
        return symbol == REPORT, (END if symbol == END else OTHER)
    return inside, (QUOTED if inside and symbol in HARMFUL else symbol)


STRENGTH = (OTHER, DENIED, QUOTED, LIKELY, INSULT, THREAT)


def _clause(state: tuple[str, bool], symbol: str):
    said, aimed = state
    if symbol == END:
        aim = "_at_target" if aimed and said in (INSULT, THREAT) else ""
        return (OTHER, False), (None if said == OTHER else said + aim)
    if symbol == TARGET:
        return (said, True), None
    return (max(said, symbol, key=STRENGTH.index), aimed), None


GRAMMAR = Transducer(0, _negation).then(Transducer(False, _reported)).then(Transducer((OTHER, False), _clause))
TRANSITIONS = GRAMMAR.table(SYMBOLS)


def tokens_of(text: str | None) -> list[str]:
    """Lower-case words and the signs that end a clause."""
    return TOKEN.findall((text or "").lower().replace("’", "'"))


def stems_of(words: Iterable[str], n_words: int) -> set[str]:
    """Stems of different words from a text of ``n_words`` different ones; with the mark too if it keeps using them."""
    counts = Counter(w[:n] for w in words for n in STEM_LETTERS if len(w) >= n)
    least = max(2, n_words / REPEATED_WORDS)
    return {*counts, *(stem + REPEATED for stem, n in counts.items() if n >= least)}


def matched_clauses(text: str | None, stems: frozenset[str] = frozenset()) -> list[int]:
    """How often each kind of ``CLAUSES`` matches in a whole text."""
    tokens = tokens_of(text)
    counts = dict.fromkeys(CLAUSES, 0)
    words = set(tokens)
    heads = {s[:STEM_LETTERS[0]] for s in stems}
    near = [w for w in words if w[:STEM_LETTERS[0]] in heads]
    if near or not TRIGGERS.isdisjoint(words):
        here = stems & stems_of(near, len(words))
        stemmed = {w: LIKELY for w in near if any(w[:n] in here for n in STEM_LETTERS)}
        stemmed |= {w: INSULT for w in near if any(w[:n] + REPEATED in here for n in STEM_LETTERS)}
        symbols = stemmed | {w: SYMBOL_OF[w] for w in words if w in SYMBOL_OF} | dict.fromkeys(".!?;\n", END)
        state = GRAMMAR.start
        for token in [*tokens, "."]:
            state, clause = TRANSITIONS[state, symbols.get(token, OTHER)]
            if clause:
                counts[clause] += 1
    return list(counts.values())


def clause_counts(docs: DataFrame, stems: Iterable[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns ``keep`` and one count per kind of clause for each row of ``docs`` (doc_id, text)."""
    stems = frozenset(stems)
    kept = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in keep)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matched_clauses(t.as_py(), stems) for t in batch["text"]]
            columns = np.array(found, np.int32).reshape(-1, len(CLAUSES)).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *(batch[c] for c in keep), *map(pa.array, columns)],
                names=["doc_id", *keep, *CLAUSES])

    return docs.select("doc_id", "text", *keep).mapInArrow(
        match, f"doc_id long, {kept}" + ", ".join(f"{c} int" for c in CLAUSES))


def _sample_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, label in zip(batch["text"], batch["label"]):
            words = set(tokens_of(text.as_py()))
            # Listed insults and threats explain their documents already.
            explained = label.as_py() == 1 and not TRIGGERS.isdisjoint(words)
            found.append([] if explained else sorted(stems_of(words, len(words))))
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["label"].cast(pa.int32()),
                                          pa.array(found, pa.list_(pa.string()))], names=["doc_id", "label", "stems"])


def learn_stems(docs: DataFrame, labels: DataFrame, sample_rows: int) -> list[str]:
    """Beginnings of words that mark toxic documents.

    Copies of one toxic document make all its rare words look telling. So stems are taken
    by how many documents they explain, and only while they explain enough that no
    stem before them does.
    Up to ``sample_rows`` documents of each label, drawn by a hash of doc_id, are compared.
    """
    drawn = [labels.filter(F.col("label") == v).select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(sample_rows) for v in (0, 1)]
    # At most twice sample_rows pairs of integers, so every task can hold them.
    chosen = F.broadcast(drawn[0].unionAll(drawn[1]))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").repartition(SAMPLE_TASKS)
    sizes = {r["label"]: r["n"] for r in drawn[0].unionAll(drawn[1]).groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return []
    # Chance would put a toxic document's share of a stem's documents at this.
    share = toxic / (clean + toxic)
    in_toxic, in_clean = F.sum("label"), F.sum(1 - F.col("label"))
    least = STEM_EVIDENCE / -math.log(share)
    stems = sample.mapInArrow(_sample_stems, "doc_id long, label int, stems array<string>")
    found = (stems.select("doc_id", "label", F.explode("stems").alias("stem")).groupBy("stem")
             .agg(in_toxic.alias("t"), in_clean.alias("c"), F.collect_set(F.when(F.col("label") == 1, F.col("doc_id"))).alias("docs"))
             .filter((F.col("t") >= least) & (F.col("t") / toxic >= STEM_RATIO * F.col("c") / clean))
             .select("stem", "docs").collect())
    open_docs = {r["stem"]: set(r["docs"]) for r in sorted(found, key=lambda r: (len(r["stem"]), r["stem"]))}
    chosen_stems = []
    while open_docs:
        stem = max(open_docs, key=lambda s: len(open_docs[s]))
        explained = open_docs.pop(stem)
        if len(explained) < least:
            break
        chosen_stems.append(stem)
        open_docs = {s: rest for s, d in open_docs.items() if len(rest := d - explained) >= least}
    return sorted(chosen_stems)


def strength(clause: str) -> Column:
    """How much the clauses of one kind in a text weigh together: the binary digits of their number.

    Each doubling adds as much as the first clause did, without an end.
    """
    return F.when(F.col(clause) > 0, F.length(F.bin(clause))).otherwise(0)


def fit_clause_weights(counts: DataFrame, labels: DataFrame) -> list[float]:
    """Bias and clause weights by logistic regression on all labelled documents.

    ``labels`` has doc_id and ``label`` (0 or 1; null labels are ignored).
    Documents whose clauses are equally strong are summed first, so the session receives
    at most one row for each combination of these small numbers. Weights are drawn towards the
    grammar's own, which stay as they are without labels.
    """
    strengths = [strength(c).alias(c) for c in CLAUSES]
    rows = (counts.join(labels.filter("label is not null").select("doc_id", "label"), "doc_id").select(*strengths, "label")
            .groupBy(*CLAUSES).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).collect())
    prior = np.array([BIAS, *CLAUSES.values()])
    weights = prior.copy()
    if rows:
        x = np.array([[1, *(r[c] for c in CLAUSES)] for r in rows], float)
        n, toxic = np.array([r["n"] for r in rows], float), np.array([r["toxic"] for r in rows], float)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ weights))
            slope = x.T @ (toxic - n * p) - (weights - prior)
            curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(prior))
            step = np.linalg.solve(curve, slope)
            weights += np.clip(step, -1, 1)
            if np.abs(step).max() < 1e-6:
                break
    return weights.tolist()


def toxicity(weights: Iterable[float]) -> Column:
    """The score, 0 to 1, of a row of ``clause_counts``."""
    bias, *each = weights
    total = sum((strength(c) * F.lit(w) for c, w in zip(CLAUSES, each)), F.lit(bias))
    return 1 / (1 + F.exp(-total))


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns ``keep``, clause counts and ``score`` for each row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, label) are the documents to learn from; stems are learned from up
    to ``sample_rows`` of each label, clause weights from all. Null and empty
    texts match no clause and get the lowest score. Rows with a null doc_id are
    scored but never learned from; repeated rows stay repeated; other columns are
    ignored.
    """
    counts = stored(clause_counts(docs, learn_stems(docs, labels, sample_rows), keep), "clauses")
    return counts.withColumn("score", toxicity(fit_clause_weights(counts, labels)))
