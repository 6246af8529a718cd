"""Queries that build, audit, upsert and bootstrap the address mapping."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_RUN_TS
from ..functions.fmt import content_stamp
from ..operators import items as item_ops
from ..operators import mapping as ops
from ..operators.ordering import global_rank
from ..session import reliable_checkpoint
from ..sinks.outbox import write_report
from ..sinks.versions import newest_version, write_version
from ..sources.tables import Tables
from .resolution import resolve_items, stored_indexes, unmapped
from .resolution import UNMAPPED_USERS_SQL
from .sql import MAPPING, norm, round1, trim


def filter_mapping_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapping-file rows that can become entries, with key and cleaned address."""
    return ops.valid_mapping_rows(Tables(spark, base_dir).user_map)


_VALID_ROWS = f"""
SELECT pos, username, {norm('username')} AS user_key, {trim('email')} AS email_clean
FROM user_map
WHERE username IS NOT NULL AND email IS NOT NULL AND contains(email, '@')
  AND {trim('username')} <> '' AND upper(username) <> 'ENG'
"""

FILTER_MAPPING_ROWS_SQL = _VALID_ROWS


def build_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """One entry per normalised id: last address wins, first position kept."""
    return ops.build_mapping(Tables(spark, base_dir).user_map)


BUILD_MAPPING_SQL = f"SELECT user_key, email, pos FROM ({MAPPING})"


def mapping_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids mapped to more than one address across the mapping files."""
    return ops.mapping_conflicts(Tables(spark, base_dir).user_map)


MAPPING_CONFLICTS_SQL = f"""
SELECT user_key, count(*) AS n_rows, count(DISTINCT email_clean) AS n_emails,
       arg_min(email_clean, pos) AS first_email, arg_max(email_clean, pos) AS kept_email
FROM ({_VALID_ROWS}) GROUP BY user_key HAVING count(DISTINCT email_clean) >= 2
"""


def upsert_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mapping after merging the filled-in manual overrides."""
    t = Tables(spark, base_dir)
    return ops.upsert_mappings(ops.build_mapping(t.user_map), t.manual_overrides)


UPSERT_MAPPINGS_SQL = f"""
WITH m AS ({MAPPING}),
o AS (SELECT {norm('username')} AS user_key, arg_max({trim('email')}, row_no) AS o_email,
             min(row_no) AS first_row
      FROM manual_overrides
      WHERE username IS NOT NULL AND {trim('username')} <> '' AND email IS NOT NULL
        AND contains({trim('email')}, '@')
      GROUP BY 1),
n AS (SELECT min(first_row) AS first_new FROM o WHERE user_key NOT IN (SELECT user_key FROM m))
SELECT coalesce(m.user_key, o.user_key) AS user_key, coalesce(o.o_email, m.email) AS email,
       CAST(coalesce(m.pos, (SELECT coalesce(max(pos), 0) FROM m) + 1 + o.first_row - (SELECT first_new FROM n))
            AS BIGINT) AS pos
FROM m FULL OUTER JOIN o ON m.user_key = o.user_key
"""


def mapping_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mapping brought up to date from mapping files, manual corrections and the address book."""
    t = Tables(spark, base_dir)
    detailed = ops.mapping_bootstrap(t.request_lines, t.directory_entries, DEFAULT_RUN_TS)
    return ops.refresh_mapping(ops.build_mapping(t.user_map), t.manual_overrides, detailed)


def mapping_refresh_sql() -> str:
    return f"""
WITH u AS ({UPSERT_MAPPINGS_SQL}),
o AS (SELECT DISTINCT {norm('username')} AS user_key FROM manual_overrides
      WHERE username IS NOT NULL AND {trim('username')} <> '' AND email IS NOT NULL AND contains({trim('email')}, '@')),
d AS (SELECT upper(Username) AS user_key, min(Username COLLATE "binary") AS name, arg_min({trim('Email')}, Username) AS email
      FROM ({MAPPING_BOOTSTRAP_SQL}) WHERE Status = 'RESOLVED' GROUP BY 1),
a AS (SELECT user_key, email, 0 AS late, pos, '' AS name,
             CASE WHEN user_key IN (SELECT user_key FROM o) THEN 'manual' ELSE 'file' END AS source FROM u
      UNION ALL
      SELECT user_key, email, 1, 0, name, 'directory' FROM d
      WHERE user_key <> 'ENG' AND user_key NOT IN (SELECT user_key FROM u))
SELECT user_key, email, row_number() OVER (ORDER BY late, pos, name COLLATE "binary") AS pos, source FROM a
"""


def duplicate_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address-book aliases held by more than one entry."""
    return ops.duplicate_aliases(Tables(spark, base_dir).directory_entries)


DUPLICATE_ALIASES_SQL = f"""
SELECT upper({trim('alias')}) AS alias_key, count(*) AS n_entries, list(pos ORDER BY pos) AS positions
FROM directory_entries WHERE alias IS NOT NULL AND {trim('alias')} <> ''
GROUP BY 1 HAVING count(*) >= 2
"""


def mapping_bootstrap(spark: SparkSession, base_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Detailed mapping of every requester ever seen, by unique alias match."""
    t = Tables(spark, base_dir)
    return ops.mapping_bootstrap(t.request_lines, t.directory_entries, run_ts)


def _bootstrap_sql(run_ts: datetime) -> str:
    return f"""
WITH users AS (SELECT DISTINCT {trim('requester')} AS u FROM request_lines
               WHERE requester IS NOT NULL AND {trim('requester')} <> ''),
d AS (SELECT upper({trim('alias')}) AS k, count(*) AS n,
             any_value(CASE WHEN starts_with(address, '/') THEN smtp ELSE address END) AS a
      FROM directory_entries WHERE alias IS NOT NULL GROUP BY 1),
j AS (SELECT u, CASE WHEN d.n = 1 AND contains(d.a, '@') THEN d.a END AS a
      FROM users LEFT JOIN d ON d.k = upper(users.u))
SELECT u AS Username, coalesce(a, '') AS Email,
       CASE WHEN a IS NOT NULL THEN 'RESOLVED' ELSE 'NEEDS_MANUAL_INPUT' END AS Status,
       CASE WHEN a IS NOT NULL THEN 'Outlook Auto-Complete' ELSE 'Auto-Complete Failed' END AS Method,
       '{content_stamp(run_ts)}' AS Timestamp
FROM j
"""


MAPPING_BOOTSTRAP_SQL = _bootstrap_sql(DEFAULT_RUN_TS)


def mapping_simple(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-column mapping of the bootstrap's hits."""
    return ops.mapping_simple(mapping_bootstrap(spark, base_dir))


MAPPING_SIMPLE_SQL = f"""
SELECT Username AS Eng, Email FROM ({MAPPING_BOOTSTRAP_SQL}) WHERE Status = 'RESOLVED'
"""


def bootstrap_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users resolved and failed by the bootstrap, with the success percentage."""
    return ops.bootstrap_stats(mapping_bootstrap(spark, base_dir))


BOOTSTRAP_STATS_SQL = f"""
SELECT count(*) FILTER (WHERE Status = 'RESOLVED') AS resolved,
       count(*) FILTER (WHERE Status = 'NEEDS_MANUAL_INPUT') AS failed,
       count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE {round1("100.0 * count(*) FILTER (WHERE Status = 'RESOLVED') / count(*)")} END
         AS success_percentage
FROM ({MAPPING_BOOTSTRAP_SQL})
"""


def _unmapped_of(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    items = item_ops.digest_items(t.request_lines)
    return unmapped(resolve_items(items, ops.build_mapping(t.user_map), t.directory_entries))


def unmapped_report(spark: SparkSession, base_dir: str, mode: str = "preview",
                    run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The run's unmapped requesters with the recommended action."""
    return ops.unmapped_report(_unmapped_of(spark, base_dir), mode, run_ts)


UNMAPPED_REPORT_SQL = f"""
SELECT username AS Username, 'Email Not Found' AS Status, 'preview' AS Mode,
       '{content_stamp(DEFAULT_RUN_TS)}' AS Timestamp,
       'Add to email mapping file or verify username' AS Recommended_Action
FROM ({UNMAPPED_USERS_SQL})
"""


def unmapped_template(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmapped requesters as a fill-in form for manual overrides."""
    return ops.unmapped_template(_unmapped_of(spark, base_dir))


UNMAPPED_TEMPLATE_SQL = f"""
SELECT username AS Username, '' AS Email, '' AS Full_Name, 'NEEDS_EMAIL' AS Status,
       'Please fill in Email column manually' AS Instructions
FROM ({UNMAPPED_USERS_SQL})
"""


MAPPING_REFRESH_SQL = mapping_refresh_sql()


# ---------------------------------------------------------------- the mapping that runs use


def mapping_folder(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/mapping"


def current_mapping(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest mapping version under ``out_dir``, or one built from the mapping files if there is none."""
    kept = newest_version(spark, mapping_folder(out_dir)) if out_dir else None
    return ops.build_mapping(Tables(spark, base_dir).user_map) if kept is None else kept


def all_corrections(spark: SparkSession, base_dir: str, out_dir: str, overrides: DataFrame | None) -> DataFrame:
    """Manual corrections so far, oldest first: the table's, those of earlier runs, then ``overrides``.

    Corrections given to a run are kept beside the mapping, so that later runs don't forget them.
    """
    kept = newest_version(spark, f"{mapping_folder(out_dir)}/corrections")
    table = ops.valid_overrides(Tables(spark, base_dir).manual_overrides).withColumn("given", F.lit(0).cast("long"))
    if overrides is not None:
        last = 0 if kept is None else kept.agg(F.coalesce(F.max("given"), F.lit(0))).first()[0]
        fresh = ops.valid_overrides(overrides).withColumn("given", F.lit(last + 1).cast("long"))
        write_version(fresh if kept is None else kept.unionByName(fresh), f"{mapping_folder(out_dir)}/corrections")
        kept = newest_version(spark, f"{mapping_folder(out_dir)}/corrections")
    rows = table if kept is None else table.unionByName(kept)
    order = F.struct("given", "row_no")
    return global_rank(rows.select(F.col("user_key").alias("username"), "email", order.alias("order")), "order", "row_no")


def run_mapping_refresh(spark: SparkSession, base_dir: str, out_dir: str, overrides: DataFrame | None = None,
                        run_ts: datetime | None = None, use_directory: bool = True) -> dict:
    """Write a new version of the mapping, which the runs that write to ``out_dir`` then use.

    ``overrides`` are corrections by hand, such as the filled-in form of an earlier refresh. Writes the
    report of the requesters that are still missing and the form for them, and returns how
    many entries each source gave.
    """
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    t = Tables(spark, base_dir)
    detailed = ops.mapping_bootstrap(t.request_lines, t.directory_entries if use_directory else t.directory_entries.limit(0), run_ts)
    corrections = reliable_checkpoint(all_corrections(spark, base_dir, out_dir, overrides))
    path = write_version(ops.refresh_mapping(ops.build_mapping(t.user_map), corrections, detailed), mapping_folder(out_dir))
    mapping = current_mapping(spark, base_dir, out_dir)
    indexes = stored_indexes(mapping, t.directory_entries, out_dir)
    items = item_ops.digest_items(t.request_lines)
    missing = reliable_checkpoint(unmapped(resolve_items(items, mapping, t.directory_entries, indexes)))
    return {"mapping": path, "sources": {r["source"]: r["count"] for r in mapping.groupBy("source").count().collect()},
            "unmapped_report": write_report(ops.unmapped_report(missing, "refresh", run_ts), out_dir, "unmapped_users", run_ts, "refresh"),
            "template": write_report(ops.unmapped_template(missing), out_dir, "unmapped_template", run_ts)}
