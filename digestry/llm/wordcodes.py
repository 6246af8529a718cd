"""Numbering words inside a task, and a filter of fixed size for what the corpus shares.

Counting or matching word sequences would send every sequence of every text through
the cluster. Tasks first drop those whose parts are known to be missing on the other
side. That is looked up in a ``BitFilter``: it never misses a member, has one size
for any input, and what it lets through by mistake is sorted out by exact joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seed with which Spark's xxhash64 hashes.
SEED = 42
# Text that a task turns into words at a time; a longer text makes a chunk of its own.
CHUNK_BYTES = 4 << 20


class Numbers(dict):
    """Numbers words in order of first appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def numbered(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Each word's number, and the 64-bit codes and the words that the numbers stand for."""
    known = Numbers()
    numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    return numbers, np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in known), np.uint64, len(known)), list(known)


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """The code of every ``length`` consecutive words, from the codes of the words."""
    n = max(len(codes) - length + 1, 0)
    found = codes[:n].copy()
    for i in range(1, length):
        found ^= codes[i:i + n] << np.uint64(i)
    return found


def phrase_code(words: list[Column]) -> Column:
    """``sequence_codes`` of one phrase, as a column expression."""
    code = F.xxhash64(words[0])
    for i, word in enumerate(words[1:], 1):
        code = code.bitwiseXOR(F.shiftleft(F.xxhash64(word), i))
    return code


def chunks(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices that hold about CHUNK_BYTES of the column ``text``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy().astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


class BitFilter:
    """A set of 64-bit codes in 4 MB: ``has`` is true for all members and few others.

    The more members, the more others pass; nothing is ever missed.
    """

    BITS = 1 << 25

    def __init__(self, codes: DataFrame):
        """``codes`` has one column of longs. Spark sets the bits; only the 4 MB travel."""
        place = F.col(codes.columns[0]).bitwiseAND(F.lit(self.BITS - 1)) + 1
        parts = (codes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
        size = self.BITS // 8 // 4096
        held = {row["part"]: bytes(row["bits"]) for row in parts}
        self.bits = b"".join(held.get(i + 1, bytes(4096)) for i in range(size))

    def has(self, codes: np.ndarray) -> np.ndarray:
        place = codes & np.uint64(self.BITS - 1)
        held = np.frombuffer(self.bits, np.uint8)[place >> np.uint64(3)]
        return (held >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
