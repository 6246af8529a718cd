"""Language-model scores by deleted interpolation of word n-gram estimates.

The probability of a word mixes three estimates: how often it followed the
previous word, how often it occurs at all, and a uniform share. How far each is
trusted depends on how often the previous word was seen; those weights are
learned by expectation-maximisation on counts held out of the estimates.

A text needs the counts of all its words and word pairs. Blocks of documents ask
for them in bulk: a block sends its distinct n-grams, hashed and sorted, to the
tasks that add them up, and gets back bare totals in the order it asked. So each
n-gram travels once per block, frequent ones are summed before they travel, and
texts are never joined row by row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

BLOCK_BYTES = 8_000_000
# Bytes of text for each task that sums n-grams.
BUCKET_BYTES = 24_000_000
# One training document in this many is held out to learn the mixture weights.
HELD_OUT_SHARE = 20
UNSEEN, TRAINING, HELD_OUT = 0, 1, 2

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PRIME = np.uint64(0x9E3779B97F4A7C15)
END = np.uint64(0x5851F42D4C957F2D)
LOW_BYTES = np.array([(1 << (8 * i)) - 1 for i in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * PRIME
    return (x ^ (x >> np.uint64(29))) * PRIME ^ (x >> np.uint64(32))


def word_hashes(content: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of ``content``, eight bytes of all words at a time."""
    eights = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))
    hashes, live = mix(sizes.astype(np.uint64)), np.arange(len(starts))
    at, left = starts.copy(), sizes.copy()
    while len(live):
        hashes[live] = mix(hashes[live] ^ (eights[at] & LOW_BYTES[np.minimum(left, 8)]))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return hashes


class Tokens(NamedTuple):
    words: np.ndarray  # hashes of all words, each document closed by END
    pairs: np.ndarray  # hash of each word with the one before it
    sizes: np.ndarray  # tokens of each document


def tokens(texts: list[bytes]) -> Tokens:
    """Tokens of whole texts: words between ASCII white space, A-Z lower-cased, then one end each."""
    content = b" ".join([*texts, b""]).lower()
    space = SPACE[np.frombuffer(content, np.uint8)]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    of_doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    sizes = np.bincount(of_doc, minlength=len(texts)) + 1
    words = np.full(len(starts) + len(texts), END)
    words[np.arange(len(starts)) + of_doc] = word_hashes(content, starts, ends - starts)
    before = np.concatenate([[END], words[:-1]])  # a document's first word follows an end
    return Tokens(words, mix(before ^ PRIME) ^ mix(words * PRIME), sizes)


def pack(values: np.ndarray) -> bytes:
    """64-bit integers compressed by byte position: small or close values take little room."""
    return zstandard.ZstdCompressor(level=1).compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


BLOCKS = "block long, fold int, doc_ids array<long>, sizes array<int>, texts binary"


def blocks(docs: DataFrame, training: Column) -> DataFrame:
    """``docs`` gathered into blocks of compressed texts that are used for the same purpose."""
    held = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(HELD_OUT_SHARE)) == 0
    fold = F.when(~F.coalesce(training, F.lit(False)), UNSEEN).when(held, HELD_OUT).otherwise(TRAINING)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = {f: ([], []) for f in (UNSEEN, TRAINING, HELD_OUT)}
        held, made = dict.fromkeys(waiting, 0), TaskContext.get().partitionId() << 32

        def block(fold: int) -> pa.RecordBatch:
            ids, texts = waiting[fold]
            row = {"block": made, "fold": fold, "doc_ids": ids, "sizes": [len(t) for t in texts],
                   "texts": zstandard.ZstdCompressor(level=3).compress(b"".join(texts))}
            waiting[fold], held[fold] = ([], []), 0
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("block", pa.int64()), ("fold", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("sizes", pa.list_(pa.int32())), ("texts", pa.binary())]))

        for batch in batches:
            for doc_id, text, to in zip(*(batch[c] for c in ("doc_id", "text", "fold"))):
                to, text = to.as_py(), (text.as_py() or "").encode("utf-8", "replace")
                waiting[to][0].append(doc_id.as_py())
                waiting[to][1].append(text)
                held[to] += len(text) + 50
                if held[to] >= BLOCK_BYTES:
                    yield block(to)
                    made += 1
        for to in waiting:
            if waiting[to][0]:
                yield block(to)
                made += 1

    return stored(docs.select("doc_id", "text", fold.alias("fold")).mapInArrow(gather, BLOCKS), "text-blocks")


def texts_of(packed: bytes, sizes: Iterable[int]) -> list[bytes]:
    content, ends = zstandard.ZstdDecompressor().decompress(packed), np.cumsum(list(sizes))
    return [content[e - s:e] for e, s in zip(ends.tolist(), sizes)]


REQUESTS = "order int, bucket int, block long, fold int, grams binary, counts binary"
TOTALS = "block long, order int, bucket int, totals binary, kept binary, types long, tokens long, kept_tokens long"


def corpus_totals(gathered: DataFrame, buckets: int) -> DataFrame:
    """For each block, the training counts of its distinct n-grams, in sorted order of their hashes.

    ``kept`` leaves out the held-out part; only held-out blocks get it.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            found = tokens(texts_of(row["texts"], row["sizes"]))
            rows = []
            for order, grams in ((1, found.words), (2, found.pairs)):
                grams, counts = np.unique(grams, return_counts=True)
                bucket = ((grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                for i in np.flatnonzero(np.diff(cuts)):
                    part = slice(cuts[i], cuts[i + 1])
                    rows.append((order, i, row["block"], row["fold"],
                                 pack(np.diff(grams[part], prepend=np.uint64(0))), pack(counts[part])))
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["order", "bucket", "block", "fold", "grams", "counts"])

    def add_up(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        each = [np.cumsum(unpack(g)) for g in asked["grams"]]
        known, place = np.unique(np.concatenate(each), return_inverse=True)
        weights = [unpack(c).astype(float) for c in asked["counts"]]
        folds = np.repeat(asked["fold"].to_numpy(), list(map(len, each)))
        weights = np.concatenate(weights)
        kept = np.bincount(place, weights * (folds == TRAINING), len(known))
        total = kept + np.bincount(place, weights * (folds == HELD_OUT), len(known))
        cuts = np.cumsum([0, *map(len, each)])
        mine = [place[a:b] for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame({
            "block": asked["block"], "order": key[0], "bucket": key[1], "totals": [pack(total[m]) for m in mine],
            "kept": [pack(kept[m]) if f == HELD_OUT else None for m, f in zip(mine, asked["fold"])],
            "types": int((total > 0).sum()), "tokens": int(total.sum()), "kept_tokens": int(kept.sum())})

    asked = gathered.mapInArrow(ask, REQUESTS)
    return stored(asked.groupBy("order", "bucket").applyInPandas(add_up, TOTALS), "ngram-totals")


class Counted(NamedTuple):
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray


def counted(found: Tokens, totals: pd.DataFrame, column: str) -> Counted:
    """The corpus counts of each token, of the word before it, and of both together."""
    each = []
    for order, grams in ((1, found.words), (2, found.pairs)):
        answer = totals[totals["order"] == order].sort_values("bucket")[column]
        each.append(np.concatenate([unpack(a) for a in answer]).astype(float)[np.unique(grams, return_inverse=True)[1]])
    word, pair = each
    last = word[np.flatnonzero(found.words == END)[0]]
    return Counted(word, np.concatenate([[last], word[:-1]]), pair)


def context_class(context: np.ndarray) -> np.ndarray:
    """The bucket of a context by how often it was seen: 0 for never, then by doubling."""
    return np.ceil(np.log2(context + 1)).astype(int)


CLASSES = 64
# Estimates are grouped by their logarithm, this many steps to a factor of two, to learn weights from.
STEPS = 8
NEVER = -10_000


def fit_mixture(gathered: DataFrame, totals: DataFrame, types: int, kept_tokens: int) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each class of context.

    Held-out tokens are reduced to a grid of (context class, both estimates), whose
    size does not depend on the corpus; expectation-maximisation runs on the grid.
    """

    def estimates(asked: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        row = asked.iloc[0]
        seen = counted(tokens(texts_of(row["texts"], row["sizes"])), answered, "kept")
        with np.errstate(divide="ignore", invalid="ignore"):
            pair, word = np.log2(seen.pair / seen.context), np.log2(seen.word / kept_tokens)
        grid = pd.DataFrame({"context": context_class(seen.context)})
        for name, logs in (("pair", pair), ("word", word)):
            grid[name] = np.where(np.isfinite(logs), np.rint(np.nan_to_num(logs) * STEPS), NEVER).astype(int)
        return grid.groupby(["context", "pair", "word"]).size().reset_index(name="n")

    held = gathered.filter(F.col("fold") == HELD_OUT)
    answers = totals.filter("kept is not null")
    grid = (held.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInPandas(estimates, "context int, pair int, word int, n long")
            .groupBy("context", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    weights = np.full((CLASSES, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5  # nothing is known to follow an unseen word
    start = weights.copy()
    context, n = grid["context"].to_numpy(int), grid["n"].to_numpy(float)
    f = np.stack([*(np.where(grid[c] == NEVER, 0, 2.0 ** (grid[c] / STEPS)) for c in ("pair", "word")),
                  np.full(len(grid), 1 / (types + 1))], 1).astype(float)
    for _ in range(100):
        share = weights[context] * f
        share *= (n / share.sum(1))[:, None]
        gained = np.stack([np.bincount(context, s, CLASSES) for s in share.T], 1) + start
        weights = gained / gained.sum(1, keepdims=True)
    return weights


def interpolated_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Log-probabilities of each whole text of ``docs`` (doc_id, text) under models of its corpus.

    ``training`` says which rows the counts are taken from; null means no. Returns
    doc_id, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 by add-one word frequencies) and ``score`` (log10 by the
    interpolated model).

    A null text is empty and consists of its end alone. Rows with a null doc_id
    and repeated rows are scored like the rest; other columns are ignored. Without
    training rows every token gets its uniform share.
    """
    gathered = blocks(docs, training)
    size = gathered.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    totals = corpus_totals(gathered, 1 + size // BUCKET_BYTES)
    sums = (totals.filter("order = 1").groupBy("bucket")
            .agg(*(F.first(c).alias(c) for c in ("types", "tokens", "kept_tokens")))
            .agg(F.sum("types"), F.sum("tokens"), F.sum("kept_tokens")).first())
    types, n, kept = (int(s or 0) for s in sums)
    weights = fit_mixture(gathered, totals, types, max(kept, 1))

    def score(asked: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        row = asked.iloc[0]
        found = tokens(texts_of(row["texts"], row["sizes"]))
        seen = counted(found, answered, "totals")
        trust = weights[context_class(seen.context)]
        likely = (trust[:, 0] * seen.pair / np.maximum(seen.context, 1) + trust[:, 1] * seen.word / max(n, 1)
                  + trust[:, 2] / (types + 1))
        firsts = np.cumsum(found.sizes) - found.sizes
        return pd.DataFrame({
            "doc_id": pd.array(list(row["doc_ids"]), "Int64") if len(row["doc_ids"]) else [],
            "n_tokens": found.sizes, "n_known": np.add.reduceat((seen.word > 0).astype(int), firsts), "train_tokens": n,
            "base_score": np.add.reduceat(np.log10((seen.word + 1) / (n + types + 1)), firsts),
            "score": np.add.reduceat(np.log10(likely), firsts)})

    return (gathered.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
