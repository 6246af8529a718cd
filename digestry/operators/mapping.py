"""Address-mapping upkeep: build, audit, upsert and bootstrap the id -> address table.

The mapping is a table ``(user_key, email, pos)``: ``pos`` is the load order
of a key's first row, which the partial tier uses to pick the earliest entry.
Row order in the source files is carried by an explicit order column, never by
the physical order of a DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (
    BOOTSTRAP_FAILED, BOOTSTRAP_METHOD_FAILED, BOOTSTRAP_METHOD_OK, BOOTSTRAP_RESOLVED,
    TEMPLATE_INSTRUCTIONS, TEMPLATE_STATUS, UNMAPPED_ACTION, UNMAPPED_STATUS,
)
from ..functions.fmt import content_stamp, percentage
from ..functions.text import normalize_key, strip_ws
from .ordering import global_rank


def valid_mapping_rows(user_map: DataFrame) -> DataFrame:
    """Mapping-file rows that can become entries: (pos, username, user_key, email_clean).

    Id and address present, address holds '@', trimmed id not empty, and the
    upper-cased untrimmed id is not the header echo 'ENG'.
    """
    ok = (F.col("username").isNotNull() & F.col("email").isNotNull()
          & F.col("email").contains("@")
          & (strip_ws("username") != "")
          & (F.upper("username") != "ENG"))
    return user_map.filter(ok).select(
        "pos", "username", normalize_key("username").alias("user_key"),
        strip_ws("email").alias("email_clean"))


def build_mapping(user_map: DataFrame) -> DataFrame:
    """One entry per normalised id: last address wins, first position kept."""
    return (valid_mapping_rows(user_map)
            .groupBy("user_key")
            .agg(F.max_by("email_clean", "pos").alias("email"), F.min("pos").alias("pos")))


def mapping_conflicts(user_map: DataFrame) -> DataFrame:
    """Ids that valid rows map to two or more distinct addresses."""
    return (valid_mapping_rows(user_map)
            .groupBy("user_key")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("email_clean").alias("n_emails"),
                 F.min_by("email_clean", "pos").alias("first_email"),
                 F.max_by("email_clean", "pos").alias("kept_email"))
            .filter(F.col("n_emails") >= 2))


def valid_overrides(overrides: DataFrame) -> DataFrame:
    """Filled-in override rows that name a user and give an address: (row_no, user_key, email).

    A filled-in form of unmapped users has no row numbers; its rows count in the order of their names.
    """
    if "row_no" not in overrides.columns:
        overrides = global_rank(overrides, "username", "row_no")
    ok = (F.col("username").isNotNull() & (strip_ws("username") != "")
          & F.col("email").isNotNull() & strip_ws("email").contains("@"))
    return overrides.filter(ok).select(
        "row_no", normalize_key("username").alias("user_key"), strip_ws("email").alias("email"))


def upsert_mappings(mapping: DataFrame, overrides: DataFrame) -> DataFrame:
    """Merge overrides into a mapping (user_key, email, pos).

    Existing keys keep their position and take the latest override's address;
    new keys are placed after every existing position, in order of their first
    override. Idempotent: applying the same overrides again changes nothing.
    """
    per_key = (valid_overrides(overrides).groupBy("user_key")
               .agg(F.max_by("email", "row_no").alias("o_email"),
                    F.min("row_no").alias("first_row")))
    merged = mapping.join(per_key, "user_key", "full_outer")
    # Scalar subqueries: the current end of the mapping and the first new override.
    end_pos = mapping.select(F.coalesce(F.max("pos"), F.lit(0))).scalar()
    new_keys = per_key.join(mapping.select("user_key"), "user_key", "left_anti")
    first_new = new_keys.select(F.min("first_row")).scalar()
    pos = F.coalesce(F.col("pos"), end_pos + F.lit(1) + F.col("first_row") - first_new)
    return merged.select("user_key", F.coalesce("o_email", "email").alias("email"),
                         pos.cast("long").alias("pos"))


def refresh_mapping(mapping: DataFrame, overrides: DataFrame, detailed: DataFrame) -> DataFrame:
    """The mapping for the next runs: (user_key, email, pos, source), with ``pos`` from 1 without gaps.

    Entries of ``mapping`` come first, with ``overrides`` merged in, then the users that only
    ``detailed`` (a bootstrap result) has found, in the order of their names. ``source`` says
    where an address is from: ``file``, ``manual`` or ``directory``.
    """
    corrected = valid_overrides(overrides).select("user_key").distinct().withColumn("_manual", F.lit(True))
    merged = upsert_mappings(mapping, overrides).join(corrected, "user_key", "left")
    # Users that differ in case alone share a key; the first of them by name stands for it.
    found = (detailed.filter(F.col("Status") == BOOTSTRAP_RESOLVED).groupBy(F.upper("Username").alias("user_key"))
             .agg(F.min(F.struct("Username", "Email")).alias("_first")).filter(F.col("user_key") != "ENG")
             .join(merged, "user_key", "left_anti"))
    entries = merged.select(
        "user_key", "email", F.when(F.col("_manual"), F.lit("manual")).otherwise(F.lit("file")).alias("source"),
        F.struct(F.lit(0).alias("late"), "pos", F.lit("").alias("name")).alias("_place"))
    added = found.select(
        "user_key", strip_ws("_first.Email").alias("email"), F.lit("directory").alias("source"),
        F.struct(F.lit(1).alias("late"), F.lit(0).cast("long").alias("pos"), F.col("_first.Username").alias("name")).alias("_place"))
    return global_rank(entries.unionByName(added), "_place", "pos").select("user_key", "email", "pos", "source")


def duplicate_aliases(directory: DataFrame) -> DataFrame:
    """Alias keys (upper-cased, trimmed) held by two or more address-book entries."""
    key = F.upper(strip_ws("alias"))
    return (directory.select(key.alias("alias_key"), "pos")
            .filter(F.col("alias_key").isNotNull() & (F.col("alias_key") != ""))
            .groupBy("alias_key")
            .agg(F.count(F.lit(1)).alias("n_entries"), F.sort_array(F.collect_list("pos")).alias("positions"))
            .filter(F.col("n_entries") >= 2))


def unique_alias_addresses(directory: DataFrame) -> DataFrame:
    """Alias keys held by exactly one entry, with that entry's deliverable address.

    The address is the entry's address, or its smtp when the address is a
    legacy '/o=...' path; it must hold '@' to count.
    """
    key = F.upper(strip_ws("alias"))
    address = F.when(F.col("address").startswith("/"), F.col("smtp")).otherwise(F.col("address"))
    return (directory.select(key.alias("alias_key"), address.alias("address"))
            .filter(F.col("alias_key").isNotNull())
            .groupBy("alias_key")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("address").alias("address"))
            .filter((F.col("_n") == 1) & F.col("address").contains("@"))
            .select("alias_key", "address"))


def bootstrap_users(lines: DataFrame) -> DataFrame:
    """Every distinct trimmed requester over all lines (case kept)."""
    return (lines.select(strip_ws("requester").alias("user"))
            .filter(F.col("user").isNotNull() & (F.col("user") != ""))
            .distinct())


def mapping_bootstrap(lines: DataFrame, directory: DataFrame, run_ts: datetime) -> DataFrame:
    """Detailed bootstrap mapping: each user matched to a unique alias, or flagged.

    The directory is pre-aggregated per alias before the join, so repeated
    aliases never multiply rows. Columns: Username, Email, Status, Method, Timestamp.
    """
    users = bootstrap_users(lines).withColumn("alias_key", F.upper("user"))
    joined = users.join(unique_alias_addresses(directory), "alias_key", "left")
    hit = F.col("address").isNotNull()
    return joined.select(
        F.col("user").alias("Username"),
        F.when(hit, F.col("address")).otherwise(F.lit("")).alias("Email"),
        F.when(hit, F.lit(BOOTSTRAP_RESOLVED)).otherwise(F.lit(BOOTSTRAP_FAILED)).alias("Status"),
        F.when(hit, F.lit(BOOTSTRAP_METHOD_OK)).otherwise(F.lit(BOOTSTRAP_METHOD_FAILED)).alias("Method"),
        F.lit(content_stamp(run_ts)).alias("Timestamp"),
    )


def mapping_simple(detailed: DataFrame) -> DataFrame:
    """Two-column mapping (Eng, Email) of the bootstrap's hits."""
    return detailed.filter(F.col("Status") == BOOTSTRAP_RESOLVED).select(
        F.col("Username").alias("Eng"), "Email")


def bootstrap_stats(detailed: DataFrame) -> DataFrame:
    """Resolved and failed counts of a bootstrap, with the success percentage."""
    resolved = F.count_if(F.col("Status") == BOOTSTRAP_RESOLVED)
    failed = F.count_if(F.col("Status") == BOOTSTRAP_FAILED)
    return detailed.agg(resolved.alias("resolved"), failed.alias("failed")).select(
        "resolved", "failed", (F.col("resolved") + F.col("failed")).alias("total"),
        percentage(F.col("resolved"), F.col("resolved") + F.col("failed")).alias("success_percentage"))


def unmapped_report(unmapped: DataFrame, mode: str, run_ts: datetime) -> DataFrame:
    """Run report of requesters the mapping could not place."""
    return unmapped.select(
        F.col("username").alias("Username"), F.lit(UNMAPPED_STATUS).alias("Status"),
        F.lit(mode).alias("Mode"), F.lit(content_stamp(run_ts)).alias("Timestamp"),
        F.lit(UNMAPPED_ACTION).alias("Recommended_Action"))


def unmapped_template(unmapped: DataFrame) -> DataFrame:
    """Fill-in form of unmapped requesters; filled rows feed ``upsert_mappings``."""
    return unmapped.select(
        F.col("username").alias("Username"), F.lit("").alias("Email"), F.lit("").alias("Full_Name"),
        F.lit(TEMPLATE_STATUS).alias("Status"), F.lit(TEMPLATE_INSTRUCTIONS).alias("Instructions"))

