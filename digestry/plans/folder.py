"""Digests from a folder of workbooks: request books and address maps, nothing else.

Decoded workbooks are kept in a store. A run lists the folder, decodes only files that
are new or have changed, and takes everything else from the store.
"""

from __future__ import annotations

import re
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_MAPPING_PREFIX, DEFAULT_RUN_TS
from ..operators import items as item_ops
from ..operators.mapping import build_mapping, unmapped_report
from ..operators.ordering import global_rank
from ..session import reliable_checkpoint
from ..sinks.outbox import write_report
from ..sinks.versions import read_written
from ..sources.tables import DIRECTORY_ENTRIES, Tables
from ..sources.xlsx import DECODED_SCHEMA, decode_files, relative_path, split_decoded, workbook_files
from .digest import MESSAGE_COLUMNS, build_messages, write_messages
from .resolution import resolve_items, stored_indexes, unmapped
from .workbooks import land_items, scan_mapping_sheets, validate_manifest

FILE = "workbook string, size_bytes long, modified_at timestamp"


def folder_verdicts(listing: DataFrame, sheets: DataFrame) -> DataFrame:
    """(path, verdict) of every listed file, by the rules for requested workbooks."""
    requested = listing.select(F.lit("folder").alias("run_id"), "path")
    return validate_manifest(requested, listing, sheets).select("path", "verdict")


def folder_lines(verdicts: DataFrame, sheets: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The request lines and the address mapping that the usable workbooks hold.

    Address maps are the files under DEFAULT_MAPPING_PREFIX; their rows count in the order of
    the files' names.
    """
    usable = verdicts.filter("verdict = 'ok'").select(F.col("path").alias("workbook"))
    maps = F.col("workbook").startswith(DEFAULT_MAPPING_PREFIX)
    books, addresses = ([table.join(usable.filter(kind), "workbook", "left_semi") for table in (sheets, cells)]
                        for kind in (~maps, maps))
    rows = scan_mapping_sheets(*addresses).withColumn("_place", F.struct("workbook", "row_idx"))
    return land_items(*books), build_mapping(global_rank(rows, "_place", "pos"))


def folder_digest_run(spark: SparkSession, base_dir: str, run_id: str = "folder", mode: str = "preview",
                      use_directory: bool = True, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One digest per requester of all listed workbooks, addressed by the address maps among them.

    The address book is asked last, unless ``use_directory`` is false.
    """
    t = Tables(spark, base_dir)
    verdicts = reliable_checkpoint(folder_verdicts(t.file_listing, t.workbook_sheets))
    lines, mapping = folder_lines(verdicts, t.workbook_sheets, t.sheet_cells)
    directory = t.directory_entries if use_directory else t.directory_entries.limit(0)
    msgs = build_messages(reliable_checkpoint(item_ops.digest_items(lines)), mapping, directory, run_ts)
    return msgs.select(F.lit(run_id).alias("run_id"), F.lit(mode).alias("mode"), *MESSAGE_COLUMNS)


# ---------------------------------------------------------------- the store of decoded workbooks


def decode_changed(spark: SparkSession, folder: str, store: str) -> tuple[DataFrame, int]:
    """Decode the workbooks of ``folder`` that ``store`` lacks in their present state.

    Returns the listing of all files (path, size_bytes, modified_at) and how many were decoded.
    Files are compared by size and time, and only those to decode are read. The decoded rows
    are written before the list of their files, so a run that broke off is made up for by the next.
    """
    listing = reliable_checkpoint(workbook_files(spark, folder, "*").select(
        "path", relative_path("path", folder).alias("workbook"), F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at")))
    state = ["workbook", "size_bytes", "modified_at"]
    known = _latest_files(spark, store)
    changed = reliable_checkpoint(listing.filter(F.lower("workbook").endswith(".xlsx")).join(known, state, "left_anti"))
    # Spark lists every file it reads on the driver anyway. Names may hold characters of path patterns.
    paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", row["path"]) for row in changed.select("path").toLocalIterator()]
    if paths:
        load = time.time_ns()
        decode_files(workbook_files(spark, paths, "*"), folder).write.parquet(f"{store}/decoded/load={load}")
        changed.select(*state).write.parquet(f"{store}/files/load={load}")
    return listing.select(F.col("workbook").alias("path"), "size_bytes", "modified_at"), len(paths)


def _latest_files(spark: SparkSession, store: str) -> DataFrame:
    """The state in which each workbook was last decoded, with the ``load`` that did it."""
    files = read_written(spark, f"{store}/files", f"{FILE}, load long")
    return (files.groupBy("workbook").agg(F.max(F.struct("load", "size_bytes", "modified_at")).alias("_last"))
            .select("workbook", "_last.*"))


def decoded_workbooks(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """(sheets, cells) of all workbooks in ``store``, each as last decoded."""
    decoded = read_written(spark, f"{store}/decoded", f"{DECODED_SCHEMA}, load long")
    return split_decoded(decoded.join(_latest_files(spark, store).select("workbook", "load"), ["workbook", "load"], "left_semi"))


def run_folder_digest(spark: SparkSession, folder: str, out_dir: str, run_id: str, mode: str = "preview",
                      directory: DataFrame | None = None, run_ts: datetime | None = None) -> dict:
    """From a folder of workbooks to the outbox, in one run.

    Writes a verdict for every file, the unreadable sheets, the messages that have an address
    (a rerun of ``run_id`` and ``mode`` replaces them), the requesters without one and the
    unmapped-user report. ``directory`` is an address book to ask last. Fails if no item is left.
    """
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    listing, decoded = decode_changed(spark, folder, f"{out_dir.rstrip('/')}/workbooks")
    sheets, cells = decoded_workbooks(spark, f"{out_dir.rstrip('/')}/workbooks")
    verdicts = reliable_checkpoint(folder_verdicts(listing, sheets))
    write_report(verdicts, out_dir, "workbook_verdicts", run_ts, mode)
    write_report(sheets.filter("read_error is not null"), out_dir, "unreadable_sheets", run_ts, mode)
    lines, mapping = folder_lines(verdicts, sheets, cells)
    lines, mapping = reliable_checkpoint(lines), reliable_checkpoint(mapping)
    items = item_ops.digest_items(lines)
    item_ops.ensure_not_empty(items, lines)
    directory = spark.createDataFrame([], DIRECTORY_ENTRIES) if directory is None else directory
    # These runs take their mapping from the workbooks, so they keep indexes of their own.
    indexes = stored_indexes(mapping, directory, f"{out_dir.rstrip('/')}/workbooks")
    resolved = reliable_checkpoint(resolve_items(items, mapping, directory, indexes))
    write_messages(items, resolved, out_dir, run_id, mode, run_ts)
    no_address = resolved.filter("email is null").select(F.col("name").alias("requester"))
    total, found = resolved.agg(F.count(F.lit(1)), F.count("email")).first()
    return {"run_id": run_id, "mode": mode, "decoded_files": decoded, "total": total, "resolved": found, "unresolved": total - found,
            "no_address": write_report(no_address, out_dir, "no_address", run_ts, mode),
            "unmapped_report": write_report(unmapped_report(unmapped(resolved), mode, run_ts), out_dir, "unmapped_users", run_ts, mode)}
