"""Token-id files: independent zstandard frames with a trailing seek table.

One file holds the ids of consecutive documents as little-endian unsigned
integers, cut into frames of equal size that decompress independently. Two
skippable frames follow: the document index (ids and first positions), and the
seek table of the zstandard seekable format with each frame's compressed size,
content size and checksum. Any zstandard tool can decompress a whole file; a
reader that wants a few documents fetches and checks only their frames.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import scratch_path, stored
from .wordpieces import word_encoder

FRAME_BYTES = 1 << 17
# Numbers of the zstandard seekable format: skippable frames, and the last four bytes of a file.
INDEX_MAGIC, SEEK_TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
CHECKSUM_FLAG = 0x80

MANIFEST = "part int, path string, n_docs long, n_tokens long, n_bytes long"


def checksum(content: bytes) -> int:
    """A frame's checksum: the low 32 bits of XXH64 over its content."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def write_token_file(out, documents: Iterable[tuple[int | None, bytes]], width: int) -> tuple[int, int, int]:
    """Write (doc_id, ids as packed 32-bit integers) pairs; ``width`` is the stored bytes per id.

    Gives the number of documents, ids and bytes written.
    """
    zstd = zstandard.ZstdCompressor(level=3)
    frames, waiting, held = [], [], 0
    doc_ids, ends, n_tokens = [], [], 0

    def flush(content: bytes) -> None:
        packed = zstd.compress(content)
        out.write(packed)
        frames.append((len(packed), len(content), checksum(content)))

    for doc_id, ids in documents:
        n_tokens += len(ids) // 4
        doc_ids.append(doc_id)
        ends.append(n_tokens)
        waiting.append(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
        held += len(waiting[-1])
        if held >= FRAME_BYTES:
            content = b"".join(waiting)
            whole = held - held % FRAME_BYTES
            for at in range(0, whole, FRAME_BYTES):
                flush(content[at:at + FRAME_BYTES])
            waiting, held = [content[whole:]], held - whole
    if held:
        flush(b"".join(waiting))

    index = zstd.compress(pack_index(doc_ids, ends, width))
    out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
    frames.append((len(index) + 8, 0, checksum(b"")))
    table = b"".join(struct.pack("<III", *f) for f in frames)
    table += struct.pack("<IBI", len(frames), CHECKSUM_FLAG, SEEKABLE_MAGIC)
    out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table)) + table)
    return len(doc_ids), n_tokens, sum(f[0] for f in frames) + len(table) + 8


def pack_index(doc_ids: list[int | None], ends: list[int], width: int) -> bytes:
    """The document index: count and id width, then ids, which of them are null, and end positions."""
    n = len(doc_ids)
    return (struct.pack("<QQ", n, width) + np.array([d or 0 for d in doc_ids], "<i8").tobytes()
            + np.array([d is None for d in doc_ids], "u1").tobytes() + np.array(ends, "<i8").tobytes())


class TokenFile:
    """Random access to one token-id file: ``source`` needs seek() and read()."""

    def __init__(self, source, size: int):
        self.source = source
        n_frames, flag, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE_MAGIC or flag != CHECKSUM_FLAG:
            raise ValueError("not a token-id file: its seek table is missing")
        table = np.frombuffer(self._at(size - 9 - 12 * n_frames, 12 * n_frames), "<u4").reshape(-1, 3).astype("i8")
        self.sizes, self.sums = table[:, 0], table[:, 2]
        self.starts = np.cumsum(self.sizes) - self.sizes
        packed = self._at(int(self.starts[-1]) + 8, int(self.sizes[-1]) - 8)
        index = zstandard.ZstdDecompressor().decompress(packed)
        n, self.width = struct.unpack_from("<QQ", index)
        self.doc_ids = np.frombuffer(index, "<i8", n, 16)
        self.is_null = np.frombuffer(index, "u1", n, 16 + 8 * n).astype(bool)
        self.ends = np.frombuffer(index, "<i8", n, 16 + 9 * n)

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def _frame(self, i: int) -> bytes:
        content = zstandard.ZstdDecompressor().decompress(self._at(int(self.starts[i]), int(self.sizes[i])))
        if checksum(content) != self.sums[i]:
            raise ValueError(f"frame {i} fails its checksum")
        return content

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(doc_id, first position in the file, ids) of all or the ``wanted`` documents.

        Only frames that hold such a document are read, each once.
        """
        at, content = -1, b""
        for i, end in enumerate(self.ends):
            doc_id = None if self.is_null[i] else int(self.doc_ids[i])
            if wanted is not None and doc_id not in wanted:
                continue
            start = int(self.ends[i - 1]) if i else 0
            low, high = start * self.width, int(end) * self.width
            parts = []
            for frame in range(low // FRAME_BYTES, -(-high // FRAME_BYTES)):
                if frame != at:
                    at, content = frame, self._frame(frame)
                first = frame * FRAME_BYTES
                parts.append(content[max(low - first, 0):high - first])
            yield doc_id, start, np.frombuffer(b"".join(parts), f"<u{self.width}").astype("<u4")


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) and write token-id files in doc_id order.

    Documents are range-partitioned by doc_id; each task encodes and writes one
    file under a name of its own, so a repeated task leaves at most an unused
    file, never a damaged one. Returns the manifest of the files in use, with
    ``first_token``: the number of ids in all files before it.

    A null text is empty; each document ends with ``end_id``. A null doc_id sorts
    first, repeated rows stay repeated, other columns are ignored, and an empty
    table gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = struct.pack("<I", end_id)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        rows = ((d.as_py(), encoder.encode(t.as_py()) + end) for b in batches for d, t in zip(b["doc_id"], b["text"]))
        first = next(rows, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.ids.zst"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            n_docs, n_tokens, n_bytes = write_token_file(out, chain([first], rows), width)
        yield pa.RecordBatch.from_pylist([{
            "part": part, "path": f"{folder}/{name}", "n_docs": n_docs, "n_tokens": n_tokens, "n_bytes": n_bytes}],
            schema=pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()),
                              ("n_tokens", pa.int64()), ("n_bytes", pa.int64())]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    # One row per file, so this window is small however large the texts are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files in ``manifest``: doc_id, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            store, path = pyarrow.fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as source:
                rows, held = [], 0
                for doc_id, start, ids in TokenFile(source, source.size()).documents():
                    rows.append((doc_id, row["first_token"] + start, len(ids), ids.tobytes()))
                    held += 4 * len(ids)
                    if held > 8_000_000:
                        yield as_batch(rows)
                        rows, held = [], 0
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                          names=["doc_id", "start", "n_tokens", "ids"])

    # One task per file: the manifest's rows are tiny, the files are not.
    files = manifest.repartition(max(1, manifest.count()))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
