"""Fixity audit of web archives: find what differs between two copies by comparing hash trees.

Each archive file is a tree: records are hashed, the records that begin within
one range of offsets make a leaf, and every inner node hashes its children in
order. Files hang under groups, and the groups under one root. Two copies are
equal if their roots are; otherwise only the branches that differ are followed,
so the records read in the end are few however large the archive is.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import scratch_path, stored

# Bytes of an archive file that one leaf covers.
LEAF_BYTES = 1 << 16
# Compressed bytes read at a time, and bytes of records that leave a task together.
PIECE_BYTES, BATCH_BYTES = 1 << 14, 16 << 20
# Bits of children per node; LEVELS of nodes above the leaves reach over files of LEAF_BYTES * 256^3 bytes, 1 TB.
FAN_BITS, LEVELS = 8, 3
# Levels of groups of files, the root included: files are dealt to 256^2 groups.
GROUP_LEVELS = 3
ROOT = LEVELS + GROUP_LEVELS


def warc_records(files: DataFrame) -> DataFrame:
    """``file``, ``offset`` and ``record`` (its bytes) of every record in archive files.

    ``files`` has path and content, as Spark's binaryFile source gives them. Files may
    be plain or compressed record by record; offsets are those in the file as it is.
    A damaged end is returned as one record, so that an audit still covers it.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in (r for b in batches for r in zip(b["path"], b["content"])):
            rows, held = [], 0
            for at, record in split_records(content or b""):
                rows.append((path, at, record))
                held += len(record)
                if held > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=["file", "offset", "record"])
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=["file", "offset", "record"])

    return files.select("path", "content").mapInPandas(parse, "file string, offset long, record binary")


def split_records(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of each record of an archive file."""
    at = 0
    while at < len(content):
        if content[at:at + 2] == b"\x1f\x8b":
            member, parts, end = zlib.decompressobj(wbits=31), [], at
            try:
                # In pieces, as whatever follows the record in a piece is copied.
                while end < len(content) and not member.eof:
                    parts.append(member.decompress(content[end:end + PIECE_BYTES]))
                    end = min(end + PIECE_BYTES, len(content))
                record, size = b"".join(parts), end - len(member.unused_data) - at
            except zlib.error:
                record, size = content[at:], len(content) - at
        else:
            head = content.find(b"\r\n\r\n", at)
            fields = dict(line.lower().split(b":", 1) for line in content[at:head].split(b"\r\n") if b":" in line)
            length = fields.get(b"content-length", b"").strip()
            size = head + 8 + int(length) - at if head >= 0 and length.isdigit() else len(content) - at
            record = content[at:at + size]
        yield at, record
        at += size


def archive_files(pages: DataFrame, pages_per_file: int = 500, compressed: bool = True) -> DataFrame:
    """``pages`` (page_id, url, html) as archive files: path and content.

    Pages go to files by ranges of page_id, in order. A null html is an empty body,
    a null url an empty address, and pages with a null page_id go to files of their own.
    Where ids repeat or are null, more than ``pages_per_file`` pages can fall into one
    range. They are dealt to several files of about that many by a hash of their
    content, so that no task has to hold them all.
    """

    def write(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        records = []
        for row in group.sort_values(["page_id", "url", "html"]).itertuples():
            body = (row.html or "").encode("utf-8", "replace")
            head = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: {row.url or ''}\r\n"
                    f"Content-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
            record = head.encode("utf-8", "replace") + body + b"\r\n\r\n"
            records += [gzip.compress(record, mtime=0) if compressed else record] * row.copies
        return pd.DataFrame({"path": [key[0]], "content": [b"".join(records)]})

    part = F.when(F.col("page_id").isNull(), "pages-null.warc").otherwise(
        F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / pages_per_file)))
    pages = pages.select("page_id", "url", "html", part.alias("path"))
    dealt = pages.withColumn("copies", F.lit(1).cast("long"))
    crowded = stored(pages.groupBy("path").agg(F.ceil(F.count(F.lit(1)) / pages_per_file).alias("parts"))
                     .filter("parts > 1"), "crowded-ranges")
    if not crowded.isEmpty():
        dealt = dealt.join(crowded, "path", "left_anti").unionByName(split_ranges(pages.join(crowded, "path"), pages_per_file))
    return dealt.groupBy("path").applyInPandas(write, "path string, content binary")


def split_ranges(pages: DataFrame, pages_per_file: int) -> DataFrame:
    """``pages`` (page_id, url, html, path, parts) dealt to ``parts`` files per path.

    Equal pages become rows with a number of ``copies``, a tenth of a file at most, so
    copies of one page are dealt to several files too.
    """
    most = max(1, pages_per_file // 10)
    content = ["path", "parts", "page_id", "url", "html"]
    lots = (pages.groupBy(*content).agg(F.count(F.lit(1)).alias("n"))
            .select(*content, "n", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / most))).alias("lot")))
    file = F.pmod(F.xxhash64("page_id", "url", "html", "lot"), F.col("parts"))
    return lots.select("page_id", "url", "html",
                       F.concat(F.substring_index("path", ".", 1), F.format_string("-%06d.warc", file)).alias("path"),
                       F.least(F.lit(most), F.col("n") - F.col("lot") * most).alias("copies"))


def hash_tree(records: DataFrame) -> DataFrame:
    """All nodes of the tree over ``records`` (file, offset, record), one level after the other.

    Rows are ``level`` (-1 for records, 0 for leaves, ROOT for the root), ``file``,
    ``node``, ``hash`` and ``size`` (bytes). Null records hash like empty ones;
    repeated rows count as often as they occur; rows without file or offset sort
    first. An empty archive has no nodes.
    """
    spark, folder = records.sparkSession, scratch_path(records.sparkSession, "hash-tree")
    level = stored(records.select(
        F.coalesce("file", F.lit("")).alias("file"), F.coalesce("offset", F.lit(-1)).cast("long").alias("node"),
        F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"),
        F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("size")), "records", f"{folder}/level=-1")
    for height in range(ROOT + 1):
        file, node = parent(height)
        level = stored(
            level.select(file.alias("up"), node.cast("long").alias("above"), F.struct("file", "node", "hash").alias("child"), "size")
            .groupBy("up", "above").agg(F.sort_array(F.collect_list("child")).alias("below"), F.sum("size").alias("size"))
            .select(F.col("up").alias("file"), F.col("above").alias("node"),
                    F.sha2(F.to_json("below"), 256).alias("hash"), "size"), "nodes", f"{folder}/level={height}")
    return spark.read.schema("file string, node long, hash string, size long, level int").parquet(folder)


def parent(height: int) -> tuple[Column, Column]:
    """File and node, at ``height``, of the node above a row one level below."""
    node = F.col("node")
    if height == 0:
        return F.col("file"), F.floor(node / LEAF_BYTES)
    if height <= LEVELS:
        return F.col("file"), F.shiftright(node, FAN_BITS)
    if height == LEVELS + 1:
        return F.lit(""), F.pmod(F.xxhash64("file"), F.lit(1 << (FAN_BITS * (GROUP_LEVELS - 1))))
    return F.lit(""), F.shiftright(node, FAN_BITS)


def differing_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """The records that two trees of ``hash_tree`` do not share.

    Returns ``file``, ``offset``, ``finding`` (``altered``, ``missing`` from the right
    or ``added`` there), and both hashes and sizes. Starts at the roots and reads, level by
    level, only the children of nodes that differ.
    """
    key, found = ["file", "node"], None
    for height in range(ROOT, -2, -1):
        sides = []
        for tree in (left, right):
            level = tree.filter(F.col("level") == height)
            if found is not None:
                file, node = parent(height + 1)
                level = (level.withColumn("up", file).withColumn("above", node)
                         .join(found.select(F.col("file").alias("up"), F.col("node").alias("above")), ["up", "above"], "left_semi"))
            sides.append(level.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("hash", "size"))).alias("held")))
        a, b = sides
        found = stored(a.withColumnRenamed("held", "mine").join(b.withColumnRenamed("held", "other"), key, "full")
                       .filter(~F.col("mine").eqNullSafe(F.col("other"))), "differing-nodes")
        if height > -1 and found.isEmpty():
            break
    finding = F.when(F.col("other").isNull(), "missing").when(F.col("mine").isNull(), "added").otherwise("altered")
    return found.select(
        "file", F.col("node").alias("offset"), finding.alias("finding"),
        *(F.try_element_at(F.col(side), F.lit(1))[part].alias(f"{name}_{part}")
          for side, name in (("mine", "left"), ("other", "right")) for part in ("hash", "size")))
