"""Token files, packing and byte pairs against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import io
import os
import random

import numpy as np
import pytest
import tiktoken
import zstandard
from tokenizers import Tokenizer

from digestry.llm import byte_pairs, packing, token_files, wordpieces

# Made-up texts, odd ones among them.
TEXTS = {
    1: "The quick brown fox doesn't jump; it's 3.14 o'clock!!", 2: None, 3: "", 4: "  two  spaces\n\n\tand a tab\r\n",
    5: "naïve café Ünïcode 漢字漢字 🙂🙂", 6: "a" * 3000, 7: "x\x1cy \x85z <|endoftext|>", 8: "word " * 4000,
    9: "The quick brown fox doesn't jump; it's 3.14 o'clock!!", -5: "\n", 10: "ab" * 700 + "é" * 500,
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, t) for k, t in TEXTS.items()], "doc_id long, text string, start string").repartition(3)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(name: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in TEXTS.items()}


def test_token_files_hold_whole_documents_in_order(spark, docs):
    manifest = token_files.write_token_files(docs, tokenizer_path("word_bpe_49k.json"), 1)
    rows = {r["doc_id"]: r for r in token_files.read_token_files(manifest).collect()}
    start = 0
    for doc_id, ids in sorted(expected_ids("word_bpe_49k.json").items()):
        assert np.frombuffer(rows[doc_id]["ids"], "<u4").tolist() == ids
        assert (rows[doc_id]["start"], rows[doc_id]["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, docs):
    manifest = token_files.write_token_files(docs.limit(0), tokenizer_path("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(manifest).count() == 0


class Counting(io.BytesIO):
    """A file that counts the bytes read from it."""

    taken = 0

    def read(self, size=-1):
        self.taken += size
        return super().read(size)


@pytest.fixture
def file_of_numbers():
    out = io.BytesIO()
    documents = [(i if i != 7 else None, np.random.default_rng(i).integers(0, 60_000, 5000).astype("<u4")) for i in range(200)]
    token_files.write_token_file(out, ((i, ids.tobytes()) for i, ids in documents), 2)
    return documents, out.getvalue()


def test_one_document_needs_few_frames(file_of_numbers):
    documents, content = file_of_numbers
    source = Counting(content)
    (found,) = token_files.TokenFile(source, len(content)).documents({150})
    assert found[0] == 150 and (found[2] == documents[150][1]).all()
    assert source.taken < len(content) / 4


def test_null_ids_and_foreign_readers(file_of_numbers):
    documents, content = file_of_numbers
    assert [d[0] for d in token_files.TokenFile(io.BytesIO(content), len(content)).documents()][7] is None
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()
    assert whole == np.concatenate([ids for _, ids in documents]).astype("<u2").tobytes()


def test_damaged_frame_is_noticed(file_of_numbers):
    _, content = file_of_numbers
    damaged = content[:5000] + bytes([content[5000] ^ 1]) + content[5001:]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.TokenFile(io.BytesIO(damaged), len(damaged)).documents())


def test_packing_loses_no_id_and_leaves_no_gap(spark, docs):
    pieces = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), 1, length=64).collect()
    wanted = expected_ids("byte_bpe_50k.json")
    rebuilt = {k: [] for k in TEXTS}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(rebuilt[p["doc_id"]]) and p["doc_tokens"] == len(wanted[p["doc_id"]])
        rebuilt[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
        assert p["begins"] == (p["start"] == 0) and p["ends"] == (p["start"] + p["length"] == p["doc_tokens"])
    assert rebuilt == wanted
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n == 64 for s, n in filled.items() if s != max(filled)) and sorted(filled) == list(range(len(filled)))
    assert packing.pack_documents(docs.limit(0), tokenizer_path("byte_bpe_50k.json"), 1).count() == 0


def test_byte_pairs_encode_like_tiktoken_and_decode_exactly(spark, docs):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == reference.encode_ordinary(text)
        assert bytes(row["content"]) == text.encode()
    assert byte_pairs.encode_texts(docs.limit(0), path).count() == 0


def test_new_words_are_encoded_together(monkeypatch):
    encoder = wordpieces.WordEncoder(tokenizer_path("byte_bpe_50k.json"))
    alone, each = [], encoder._encode_pieces
    monkeypatch.setattr(encoder, "_encode_pieces", lambda pieces: alone.extend(pieces) or each(pieces))
    found = encoder.encode_all(list(TEXTS.values()))
    assert [[*np.frombuffer(ids, "<u4"), 1] for ids in found] == list(expected_ids("byte_bpe_50k.json").values())
    assert not {" quick", " brown", " 3.14", " 漢字漢字", " word"} & {*alone}


def test_a_decoder_keeps_no_words_and_an_encoder_few(monkeypatch):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    monkeypatch.setattr(byte_pairs, "WORD_MEMORY_BYTES", 2000)
    encoder, decoder = byte_pairs.BytePairs(path), byte_pairs.Vocabulary(path)
    for text in TEXTS.values():
        assert decoder.decode(encoder.encode([text])) == [(text or "").encode()]
        assert encoder.memory.held <= 2000
    assert not hasattr(decoder, "memory")


def test_merging_holds_no_earlier_rounds():
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    encoder = byte_pairs.BytePairs(path)
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    encoder.db.execute("SET temp_directory = ''")
    encoder.db.execute("SET memory_limit = '60MB'")
    # Made-up words: long ones take hundreds of rounds, and short ones repeat pairs that overlap.
    letters = random.Random(1)
    words = ["".join(letters.choices(signs, k=size)) for signs, size, count in [("etaoinshr", 390, 60), ("xyx", 30, 300), ("-=", 30, 300)]
             for _ in range(count)]
    assert [ids.tolist() for ids in encoder.encode(words)] == [reference.encode_ordinary(w) for w in words]


def test_unknown_ids_stand_for_nothing():
    decoder = byte_pairs.Vocabulary(tokenizer_path("byte_bpe_50k.tiktoken"))
    found = decoder.decode([np.array(ids, np.int32) for ids in ([], [64, 99999, 65], [99999], [66], [])])
    assert found == [b"", b"ab", b"", b"c", b""]
