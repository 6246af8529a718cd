"""Byte-pair encoding and decoding with DuckDB inside Spark tasks.

A rank file lists a vocabulary of byte strings in merge order. In each task a
DuckDB query holds one row per distinct word, joins its neighbouring tokens with
the table of merges, and contracts each word's leftmost pair of lowest rank until
no pair is left. Decoding joins ids with the vocabulary and puts the pieces
together in order.
"""

from __future__ import annotations

import base64
import functools
import itertools
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .wordcodes import chunks
from .wordpieces import MEMORY_BYTES, PieceMemory

# How texts are split before merging: contractions, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# While words are merged, a token is written as one character, so a word is a short text. These start at U+E000.
FIRST_SIGN = 0xE000

# Each round contracts every word's leftmost pair of lowest rank; only a word's last text is kept.
ENCODE_WORDS = f"""
    WITH RECURSIVE parts(word, tokens) USING KEY (word) AS (
        SELECT word, tokens FROM letters
        UNION
        SELECT word, left(tokens, (hit & 4294967295) - 1) || chr((hit >> 32)::INTEGER + {FIRST_SIGN}) || substring(tokens, (hit & 4294967295) + 2)
        FROM parts JOIN (
            SELECT word, min((merged::BIGINT << 32) | pos) AS hit
            FROM (SELECT word, unnest(signs[:-2]) AS sign, unnest(signs[2:]) AS follower, unnest(range(1, len(signs))) AS pos
                  FROM (SELECT word, string_split(tokens, '') AS signs FROM parts))
            JOIN merges ON pair = sign || follower GROUP BY word) USING (word))
    SELECT tokens FROM parts ORDER BY word
"""

# The same for one very long word, with a row per token: each round contracts every separate
# occurrence of the lowest pair.
CONTRACT_LONG = """
    CREATE OR REPLACE TEMP TABLE parts AS
    WITH paired AS (SELECT pos, id, lead(id) OVER (ORDER BY pos) AS follower, lag(id) OVER (ORDER BY pos) AS leader FROM parts),
    lowest AS (SELECT first, second, merged FROM merges
               WHERE (first, second) IN (SELECT DISTINCT (id, follower) FROM paired) ORDER BY merged LIMIT 1),
    runs AS (SELECT *, max(CASE WHEN id IS DISTINCT FROM leader THEN pos END) OVER (ORDER BY pos) AS run FROM paired),
    hits AS (SELECT runs.*, lowest.merged,
                    id = first AND follower = second AND (row_number() OVER (PARTITION BY run ORDER BY pos) % 2 = 1 OR first <> second) AS hit
             FROM runs LEFT JOIN lowest ON true)
    SELECT pos, CASE WHEN hit THEN merged ELSE id END AS id
    FROM (SELECT *, lag(hit) OVER (ORDER BY pos) AS absorbed FROM hits) WHERE absorbed IS NOT TRUE
"""

DECODE = "SELECT piece FROM tokens LEFT JOIN vocabulary USING (id) ORDER BY pos"

LONG_WORD = 400
WORDS_PER_QUERY = 20_000
TOKENS_PER_QUERY = 500_000
# Encoders run beside decoders, so their words may take half of what other encoders give them.
WORD_MEMORY_BYTES = MEMORY_BYTES // 2


def read_ranks(rank_path: str) -> dict[bytes, int]:
    with open(rank_path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class TokenTables:
    """Tables of a private in-memory database."""

    def __init__(self):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})

    def _table(self, name: str, **columns) -> None:
        given = pa.table(columns)
        self.db.register("given", given)
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")


class BytePairs(TokenTables):
    """Encodes with the merges of a rank file."""

    def __init__(self, rank_path: str, pattern: str = SPLIT):
        super().__init__()
        self.ranks = ranks = read_ranks(rank_path)
        self.split = regex.compile(pattern).findall
        self.letter = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.signs = "".join(chr(FIRST_SIGN + i) for i in self.letter.tolist())
        self.memory = PieceMemory(self._encode_words, WORD_MEMORY_BYTES)
        merges = np.fromiter((part for b, rank in ranks.items() for i in range(1, len(b)) if b[:i] in ranks and b[i:] in ranks
                              for part in (ranks[b[:i]], ranks[b[i:]], rank)), np.int32)
        first, second, merged = merges.reshape(-1, 3).T
        pairs = (merges.reshape(-1, 3)[:, :2] + FIRST_SIGN).astype("<u4").tobytes().decode("utf-32-le")
        self._table("merges", first=first, second=second, merged=merged, pair=[pairs[i:i + 2] for i in range(0, len(pairs), 2)])

    def merge(self, words: list[bytes]) -> Iterator[bytes]:
        """Packed ids of each word."""
        self._table("letters", word=np.arange(len(words), dtype=np.int32),
                    tokens=[w.decode("latin-1").translate(self.signs) for w in words])
        merged = self.db.sql(ENCODE_WORDS).to_arrow_table()["tokens"].to_pylist()
        packed = (np.frombuffer("".join(merged).encode("utf-32-le"), "<i4") - FIRST_SIGN).tobytes()
        ends = [*itertools.accumulate(map(len, merged), initial=0)]
        return (packed[4 * a:4 * b] for a, b in itertools.pairwise(ends))

    def merge_long(self, word: bytes) -> bytes:
        """Packed ids of one very long word."""
        octets = np.frombuffer(word, np.uint8)
        self._table("parts", pos=np.arange(len(octets)), id=self.letter[octets])
        count, before = len(octets), None
        while count != before:
            self.db.execute(CONTRACT_LONG)
            before, count = count, self.db.sql("SELECT count(*) FROM parts").fetchall()[0][0]
        return self.db.sql("SELECT id FROM parts ORDER BY pos").to_arrow_table()["id"].to_numpy().astype("<i4").tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), WORDS_PER_QUERY):
            octets = [w.encode("utf-8", "replace") for w in words[at:at + WORDS_PER_QUERY]]
            short = [b for b in octets if b not in self.ranks and len(b) <= LONG_WORD]
            merged = dict(zip(short, self.merge(short))) if short else {}
            for b in octets:
                yield self.ranks[b].to_bytes(4, "little") if b in self.ranks else merged[b] if b in merged else self.merge_long(b)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; a null text has none."""
        return [np.frombuffer(ids, "<i4") for ids in self.memory.packed([self.split(t or "") for t in texts])]


class Vocabulary(TokenTables):
    """Decodes with the byte strings of a rank file."""

    def __init__(self, rank_path: str):
        super().__init__()
        ranks = read_ranks(rank_path)
        self._table("vocabulary", id=np.array(list(ranks.values()), np.int32), piece=pa.array(list(ranks), pa.binary()))

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each sequence of ids stands for."""
        ends = np.cumsum([0, *map(len, ids)])
        if not ends[-1]:
            return [b""] * len(ids)
        self._table("tokens", pos=np.arange(ends[-1], dtype=np.int32), id=np.concatenate(ids))
        pieces = self.db.sql(DECODE).to_arrow_table()["piece"].combine_chunks()
        # The pieces lie in one buffer, one after the other.
        _, offsets, content = pieces.buffers()
        cuts = np.frombuffer(offsets, np.int32)[pieces.offset + ends].tolist()
        return [content[a:b].to_pybytes() for a, b in itertools.pairwise(cuts)]


@functools.lru_cache(maxsize=1)
def byte_pairs(rank_path: str, pattern: str) -> BytePairs:
    """One encoder per worker process and rank file."""
    return BytePairs(rank_path, pattern)


@functools.lru_cache(maxsize=1)
def vocabulary(rank_path: str) -> Vocabulary:
    """One decoder per worker process and rank file."""
    return Vocabulary(rank_path)


def portions(sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to about ``most``; a larger item stands alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def encode_texts(docs: DataFrame, rank_path: str, pattern: str = SPLIT) -> DataFrame:
    """doc_id and ``ids`` (array of int) of each whole text of ``docs`` (doc_id, text).

    Every match of ``pattern`` is encoded by itself; there are no special tokens. A
    null or empty text has no ids. Null doc_ids and repeated rows are kept; other
    columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(rank_path, pattern)
        for batch in chunks(batches, "text"):
            texts = batch["text"].to_pylist()
            for part in portions([len(t or "") for t in texts], 4 * TOKENS_PER_QUERY):
                ids = pairs.encode(texts[part])
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].cast(pa.int64())[part], pa.ListArray.from_arrays(offsets, np.concatenate(ids))],
                    names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_path: str, pattern: str = SPLIT) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``content``, the bytes its ids stand for.

    Null or empty ids give no bytes. Ids outside the vocabulary stand for nothing. However texts
    were split, their ids decode alike, so ``pattern`` changes nothing.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(rank_path)
        for batch in batches:
            lists = batch["ids"].fill_null([])
            sizes = lists.value_lengths().to_pylist()
            for part in portions(sizes, TOKENS_PER_QUERY):
                mine = lists[part]
                offsets = mine.offsets.to_numpy()
                ids = np.split(mine.values.to_numpy(zero_copy_only=False), offsets)[1:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part], batch["ids"][part], pa.array(known.decode(ids), pa.binary())],
                    names=["doc_id", "ids", "content"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, content binary")
