"""Whole texts to token ids with a tokenizer file, one encoding per distinct word.

Tokenizers of the byte-level and word-end kinds never join a word to the white
space that follows it. A text may therefore be cut before every run of white
space without changing its ids, and each distinct piece has to be encoded only
once per batch of texts.

Many tokenizers fold case and drop white space themselves. For texts in Latin-1, where
folding is the same everywhere, this is done before the pieces are looked up: more of
them are equal then, and the tokenizer can skip its own, slower way.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np

# White space as Unicode defines it: what Python's \s matches, without U+001C to U+001F.
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
WORDS = re.compile(r"[\S\x1c-\x1f]+")
LATIN_SIGNS = "".join(chr(c) for c in range(33, 256) if not chr(c).isspace())
# Bytes that a worker's recent pieces may take; those it met before them may take as much again.
MEMORY_BYTES = 90_000_000
# What a remembered piece takes besides its text and ids.
ENTRY_BYTES = 180
# New words that are encoded as one text.
JOINED_WORDS = 1000


class PieceMemory:
    """Remembers the ids of distinct pieces of text, packed as little-endian 32-bit integers.

    Pieces live in two generations: when the recent one is full it becomes the
    earlier one, whose pieces are kept only if they are met again. So common words
    stay, rare ones go, and the memory never exceeds its bound.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most: int = MEMORY_BYTES):
        self.encode, self.most = encode, most
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.held = 0

    def packed(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are given in pieces."""
        fresh = set().union(*texts).difference(self.known)
        if fresh:
            met = [p for p in fresh if p in self.earlier]
            self._keep(met, map(self.earlier.__getitem__, met))
            fresh = list(fresh.difference(met))
            self._keep(fresh, self.encode(fresh))
        ids = [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]
        if self.held > self.most:
            self.earlier, self.known, self.held = self.known, {}, 0
        return ids

    def _keep(self, pieces: list[str], ids: Iterable[bytes]) -> None:
        for piece, packed in zip(pieces, ids):
            self.known[piece] = packed
            self.held += ENTRY_BYTES + len(piece) + len(packed)


def is_latin(text: str) -> bool:
    try:
        return text.encode("latin-1") is not None
    except UnicodeEncodeError:
        return False


def is_folded(text: str) -> bool:
    return is_latin(text) and text == text.lower()


class WordEncoder:
    """Encodes whole texts to packed ids with a tokenizer file."""

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.unfolding = Tokenizer.from_file(tokenizer_path), Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = self.unfolding.encode_special_tokens = True
        normalizer = self.tokenizer.normalizer
        self.folds = (normalizer is not None and normalizer.normalize_str(LATIN_SIGNS) == LATIN_SIGNS.lower()
                      and not self.tokenizer.encode(" \t\n", add_special_tokens=False).ids)
        if self.folds:
            self.unfolding.normalizer = None
        self.token_bytes = self._token_bytes()
        self.memory = PieceMemory(self._encode_pieces if self.token_bytes is None else self._encode_joined)

    def _token_bytes(self) -> np.ndarray | None:
        """Bytes of text that each id stands for, if the tokenizer writes every byte as one character."""
        from tokenizers.pre_tokenizers import ByteLevel

        split = self.tokenizer.pre_tokenizer
        vocabulary = self.tokenizer.get_vocab()
        if (self.tokenizer.normalizer is not None or not isinstance(split, ByteLevel) or split.add_prefix_space
                or not vocabulary.keys() >= set(ByteLevel.alphabet())):
            return None
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [*map(len, vocabulary)]
        return sizes

    def _encode_joined(self, pieces: list[str]) -> Iterator[bytes]:
        """Encodes words that follow white space as one text, and finds each one's ids by the bytes they cover."""
        found = {}
        words = [p for p in pieces if p[0] in " \n" and not p[-1].isspace()]
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at:at + JOINED_WORDS]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, "<u4")
            covered = np.cumsum(self.token_bytes[ids])
            ends = np.cumsum([len(p.encode()) for p in part])
            last = np.searchsorted(covered, ends)
            if covered[-1] == ends[-1] and (covered[last] == ends).all():
                packed, cuts = ids.tobytes(), [0, *(4 * last + 4).tolist()]
                found.update(zip(part, (packed[a:b] for a, b in zip(cuts, cuts[1:]))))
        others = [p for p in pieces if p not in found]
        found.update(zip(others, self._encode_pieces(others)))
        return map(found.__getitem__, pieces)

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        tokenizer = self.unfolding if self.folds and is_folded("".join(pieces)) else self.tokenizer
        for at in range(0, len(pieces), 20_000):
            for found in tokenizer.encode_batch_fast(pieces[at:at + 20_000], add_special_tokens=False):
                ids = found.ids
                yield struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text; a null text has none."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text. New words of all ``texts`` are encoded together."""
        return self.memory.packed([WORDS.findall(t.lower()) if self.folds and is_latin(t) else PIECES.findall(t)
                                   for t in (t or "" for t in texts)])


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder per worker process and tokenizer file."""
    return WordEncoder(tokenizer_path)
