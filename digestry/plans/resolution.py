"""Queries that resolve requesters to addresses and report on the outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fmt import percentage
from ..functions.text import is_address, strip_ws
from ..operators import items as item_ops
from ..operators import resolution as res
from ..operators.mapping import build_mapping
from ..session import reliable_checkpoint
from ..sinks.substring_index import refreshed_index
from ..sources.tables import Tables
from .sql import CASCADE, ITEMS, MAPPING, norm, round1, trim


def all_names(lines: DataFrame) -> DataFrame:
    """Distinct non-null requester spellings as ``name``."""
    return lines.select(F.col("requester").alias("name")).filter(F.col("name").isNotNull()).distinct()


def item_names(items: DataFrame) -> DataFrame:
    """Distinct raw requesters of digest items as ``name``."""
    return items.select(F.col("requester").alias("name")).distinct()


def resolve_items(items: DataFrame, mapping: DataFrame, directory: DataFrame,
                  indexes: res.SubstringIndexes | None = None) -> DataFrame:
    """Cascade resolution of the requesters of ``items``: (name, method, email, matched_key)."""
    return res.resolve_cascade(item_names(items), mapping, directory, indexes)


def stored_indexes(mapping: DataFrame, directory: DataFrame, out_dir: str) -> res.SubstringIndexes:
    """The substring indexes that runs with this ``out_dir`` share, brought up to date with ``mapping`` and ``directory``."""
    folder = f"{out_dir.rstrip('/')}/substrings"
    return res.SubstringIndexes(refreshed_index(res.key_texts(mapping), f"{folder}/keys"),
                                refreshed_index(res.display_texts(directory), f"{folder}/display_names"))


def unmapped(resolved: DataFrame) -> DataFrame:
    """Names the mapping could not place (directory hits included): (username, found_in_directory)."""
    return resolved.filter(F.col("method").isin(res.DIRECTORY, res.UNRESOLVED)).select(
        F.col("name").alias("username"), (F.col("method") == res.DIRECTORY).alias("found_in_directory"))


def resolve_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct requester spelling looked up by exact normalised key."""
    t = Tables(spark, base_dir)
    return res.resolve_exact(all_names(t.request_lines), build_mapping(t.user_map))


RESOLVE_EXACT_SQL = f"""
WITH mapping AS ({MAPPING})
SELECT n.name, m.user_key AS matched_key, m.email
FROM (SELECT DISTINCT requester AS name FROM request_lines WHERE requester IS NOT NULL) n
LEFT JOIN mapping m ON m.user_key = {norm('n.name')}
"""


def _exact_misses(names: DataFrame, mapping: DataFrame) -> DataFrame:
    """Those of ``names`` that are neither blank nor addresses and miss the exact lookup."""
    looked_up = names.filter((strip_ws("name") != "") & ~is_address("name"))
    exact = res.resolve_exact(looked_up, mapping)
    return exact.filter(F.col("email").isNull()).select("name")


def resolve_partial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest mapping entry containing, or contained in, each exact-miss name."""
    t = Tables(spark, base_dir)
    mapping = reliable_checkpoint(build_mapping(t.user_map))
    misses = reliable_checkpoint(_exact_misses(all_names(t.request_lines), mapping))
    return res.resolve_partial(misses, mapping)


RESOLVE_PARTIAL_SQL = f"""
WITH mapping AS ({MAPPING}),
looked AS (
  SELECT name, {norm('name')} AS nkey FROM (SELECT DISTINCT requester AS name FROM request_lines) n
  WHERE name IS NOT NULL AND {trim('name')} <> '' AND NOT (contains(name, '@') AND contains(name, '.'))
    AND {norm('name')} NOT IN (SELECT user_key FROM mapping)
)
SELECT l.name, arg_min(m.user_key, m.pos) AS matched_key, min(m.pos) AS matched_pos,
       arg_min(m.email, m.pos) AS email, count(*) AS candidates
FROM looked l JOIN mapping m ON contains(m.user_key, l.nkey) OR contains(l.nkey, m.user_key)
GROUP BY l.name
"""


def resolve_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """First address-book entry whose display name contains each remaining name."""
    t = Tables(spark, base_dir)
    mapping = reliable_checkpoint(build_mapping(t.user_map))
    misses = reliable_checkpoint(_exact_misses(all_names(t.request_lines), mapping))
    partial = res.resolve_partial(misses, mapping)
    remaining = reliable_checkpoint(misses.join(partial.select("name"), "name", "left_anti"))
    return res.resolve_directory(remaining, t.directory_entries)


RESOLVE_DIRECTORY_SQL = f"""
WITH c AS ({CASCADE})
SELECT c.name, min(d.pos) AS entry_pos, arg_min_null(d.smtp, d.pos) AS email
FROM c JOIN directory_entries d ON contains(lower(d.display_name), lower(c.name))
WHERE c.method IN ('directory', 'unresolved') AND {trim('c.name')} <> ''
  AND NOT (contains(c.name, '@') AND contains(c.name, '.'))
GROUP BY c.name
"""


def resolve_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct requester spelling resolved through the four tiers."""
    t = Tables(spark, base_dir)
    return res.resolve_cascade(all_names(t.request_lines), build_mapping(t.user_map), t.directory_entries)


RESOLVE_CASCADE_SQL = f"SELECT name, method, email, matched_key FROM ({CASCADE})"


def _items_resolved(t: Tables) -> tuple[DataFrame, DataFrame]:
    items = item_ops.digest_items(t.request_lines)
    return items, resolve_items(items, build_mapping(t.user_map), t.directory_entries)


def unmapped_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest requesters the mapping could not place, even if the directory did."""
    _, resolved = _items_resolved(Tables(spark, base_dir))
    return unmapped(resolved)


_ITEM_CASCADE = f"""
  SELECT c.* FROM ({CASCADE}) c WHERE c.name IN (SELECT requester FROM ({ITEMS}))
"""

UNMAPPED_USERS_SQL = f"""
SELECT name AS username, method = 'directory' AS found_in_directory
FROM ({_ITEM_CASCADE}) WHERE method IN ('directory', 'unresolved')
"""


def resolve_cc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each option row's CC list resolved to addresses, misses dropped, order kept."""
    t = Tables(spark, base_dir)
    options = t.message_options
    mapping = build_mapping(t.user_map)
    elements = res.resolve_lists(options, "cc", ["opt_id"], mapping, t.directory_entries)
    kept = (elements.filter(F.col("email").isNotNull())
            .groupBy("opt_id")
            .agg(F.expr("listagg(email, '; ') WITHIN GROUP (ORDER BY pos)").alias("cc"),
                 F.count(F.lit(1)).cast("int").alias("n_resolved")))
    return (options.select("opt_id", "requester", F.size("cc").cast("int").alias("n_given"))
            .join(kept, "opt_id", "left")
            .select("opt_id", "requester", "cc", "n_given",
                    F.coalesce("n_resolved", F.lit(0)).alias("n_resolved")))


RESOLVE_CC_SQL = f"""
WITH c AS (
  WITH names AS (SELECT DISTINCT e AS name FROM (SELECT unnest(cc) AS e FROM message_options) WHERE e IS NOT NULL),
  mapping AS ({MAPPING}),
  looked AS (SELECT name, {norm('name')} AS nkey FROM names
             WHERE {trim('name')} <> '' AND NOT (contains(name, '@') AND contains(name, '.'))),
  exact AS (SELECT l.name, m.email FROM looked l JOIN mapping m ON m.user_key = l.nkey),
  partial AS (SELECT l.name, arg_min(m.email, m.pos) AS email FROM looked l JOIN mapping m
              ON contains(m.user_key, l.nkey) OR contains(l.nkey, m.user_key)
              WHERE l.name NOT IN (SELECT name FROM exact) GROUP BY l.name),
  dir AS (SELECT l.name, arg_min_null(d.smtp, d.pos) AS email FROM looked l JOIN directory_entries d
          ON contains(lower(d.display_name), lower(l.name))
          WHERE l.name NOT IN (SELECT name FROM exact) AND l.name NOT IN (SELECT name FROM partial)
          GROUP BY l.name)
  SELECT n.name, CASE WHEN {trim('n.name')} = '' THEN NULL
                      WHEN contains(n.name, '@') AND contains(n.name, '.') THEN n.name
                      ELSE coalesce(e.email, p.email, d.email) END AS email
  FROM names n LEFT JOIN exact e USING (name) LEFT JOIN partial p USING (name) LEFT JOIN dir d USING (name)
),
el AS (SELECT opt_id, unnest(cc) AS e, generate_subscripts(cc, 1) AS i FROM message_options)
SELECT o.opt_id, o.requester,
       (SELECT string_agg(c.email, '; ' ORDER BY el.i) FROM el JOIN c ON c.name = el.e
        WHERE el.opt_id = o.opt_id AND c.email IS NOT NULL) AS cc,
       CAST(len(o.cc) AS INTEGER) AS n_given,
       CAST((SELECT count(*) FROM el JOIN c ON c.name = el.e
             WHERE el.opt_id = o.opt_id AND c.email IS NOT NULL) AS INTEGER) AS n_resolved
FROM message_options o
"""


def resolve_attachments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each option row's attachment paths that exist in storage, in list order."""
    t = Tables(spark, base_dir)
    return existing_attachments(t.message_options, t.file_listing)


def existing_attachments(options: DataFrame, listing: DataFrame) -> DataFrame:
    """(opt_id, requester, attachments, missing): the listed paths kept in order.

    Elements are exploded and semi-joined to the file listing, then gathered
    back per option row in list order.
    """
    elements = options.select("opt_id", F.posexplode("attachments").alias("pos", "path"))
    found = elements.join(listing.select("path").distinct(), "path", "left_semi")
    kept = (found.groupBy("opt_id")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "path"))).alias("_k")))
    attachments = F.coalesce(F.transform("_k", lambda x: x["path"]), F.array().cast("array<string>"))
    return (options.join(kept, "opt_id", "left")
            .select("opt_id", "requester", attachments.alias("attachments"),
                    (F.size("attachments") - F.size(attachments)).cast("int").alias("missing")))


RESOLVE_ATTACHMENTS_SQL = """
SELECT o.opt_id, o.requester,
       coalesce((SELECT list(x ORDER BY i) FROM (SELECT unnest(o.attachments) AS x,
                 generate_subscripts(o.attachments, 1) AS i) WHERE x IN (SELECT path FROM file_listing)),
                []::VARCHAR[]) AS attachments,
       CAST(len(o.attachments) - (SELECT count(*) FROM (SELECT unnest(o.attachments) AS x)
            WHERE x IN (SELECT path FROM file_listing)) AS INTEGER) AS missing
FROM message_options o
"""


def partial_match_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest requesters addressed through a partial match, with candidates and items."""
    t = Tables(spark, base_dir)
    items = item_ops.digest_items(t.request_lines)
    mapping = reliable_checkpoint(build_mapping(t.user_map))
    counts = reliable_checkpoint(
        items.groupBy(F.col("requester").alias("name")).agg(F.count(F.lit(1)).alias("item_count")))
    # A name that misses the exact lookup and fits an entry partly is addressed that way.
    misses = reliable_checkpoint(_exact_misses(counts.select("name"), mapping))
    detail = res.resolve_partial(misses, mapping)
    return (detail.join(counts, "name")
            .select(F.col("name").alias("requester"), "matched_key", "email", "candidates", "item_count"))


PARTIAL_MATCH_AUDIT_SQL = f"""
WITH p AS ({RESOLVE_PARTIAL_SQL}),
c AS ({_ITEM_CASCADE}),
i AS (SELECT requester, count(*) AS item_count FROM ({ITEMS}) GROUP BY requester)
SELECT c.name AS requester, p.matched_key, p.email, p.candidates, i.item_count
FROM c JOIN p USING (name) JOIN i ON i.requester = c.name WHERE c.method = 'partial'
"""


def resolution_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages in total, resolved and unresolved."""
    _, resolved = _items_resolved(Tables(spark, base_dir))
    found = F.count_if(F.col("email").isNotNull())
    return resolved.agg(F.count(F.lit(1)).alias("total"), found.alias("resolved")).select(
        "total", "resolved", (F.col("total") - F.col("resolved")).alias("unresolved"))


RESOLUTION_COUNTS_SQL = f"""
SELECT count(*) AS total, count(email) AS resolved, count(*) - count(email) AS unresolved
FROM ({_ITEM_CASCADE})
"""


def resolution_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups by answering tier: mapping, address book, none."""
    _, resolved = _items_resolved(Tables(spark, base_dir))
    m = F.col("method")
    return resolved.agg(
        F.count_if(m.isin(res.EXACT, res.PARTIAL)).alias("mapped"),
        F.count_if(m == res.DIRECTORY).alias("outlook_resolved"),
        F.count_if(m == res.UNRESOLVED).alias("failed"))


RESOLUTION_STATS_SQL = f"""
SELECT count(*) FILTER (WHERE method IN ('exact', 'partial')) AS mapped,
       count(*) FILTER (WHERE method = 'directory') AS outlook_resolved,
       count(*) FILTER (WHERE method = 'unresolved') AS failed
FROM ({_ITEM_CASCADE})
"""


def mapping_stats_of(mapping: DataFrame, resolved: DataFrame) -> DataFrame:
    """One-row mapping report: size, unmapped users, coverage, resolved share, first keys.

    The resolution is aggregated once; the mapping size and its first five
    keys (a take-ordered of five rows) are scalar subqueries.
    """
    m_size = mapping.select(F.count(F.lit(1))).scalar()
    first_keys = mapping.orderBy("pos").limit(5).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "user_key"))), lambda x: x["user_key"])
        .alias("k")).select(F.coalesce("k", F.array().cast("array<string>"))).scalar()
    counts = resolved.agg(
        F.count_if(F.col("method").isin(res.DIRECTORY, res.UNRESOLVED)).alias("unmapped_count"),
        F.count(F.lit(1)).alias("_all"), F.count("email").alias("_found"))
    u = F.col("unmapped_count")
    coverage = F.when(u == 0, F.lit(0.0)).otherwise(percentage(m_size, m_size + u))
    return counts.select(
        m_size.alias("total_mappings"), "unmapped_count", coverage.alias("coverage_percentage"),
        percentage(F.col("_found"), F.col("_all")).alias("resolved_percentage"),
        first_keys.alias("sample_keys"))


def mapping_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapping size, unmapped users, coverage, true resolved share, first five keys."""
    t = Tables(spark, base_dir)
    items = item_ops.digest_items(t.request_lines)
    mapping = build_mapping(t.user_map)
    return mapping_stats_of(mapping, resolve_items(items, mapping, t.directory_entries))


MAPPING_STATS_SQL = f"""
WITH m AS ({MAPPING}), c AS ({_ITEM_CASCADE}),
s AS (SELECT (SELECT count(*) FROM m) AS mm,
             (SELECT count(*) FROM c WHERE method IN ('directory', 'unresolved')) AS uu)
SELECT mm AS total_mappings, uu AS unmapped_count,
       CASE WHEN uu = 0 THEN 0.0 ELSE {round1('100.0 * mm / (mm + uu)')} END AS coverage_percentage,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE {round1('100.0 * count(email) / count(*)')} END FROM c)
         AS resolved_percentage,
       (SELECT coalesce(list(user_key ORDER BY pos), []::VARCHAR[])
        FROM (SELECT user_key, pos FROM m ORDER BY pos LIMIT 5)) AS sample_keys
FROM s
"""


def processing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of a run's input and mapping coverage."""
    t = Tables(spark, base_dir)
    lines = t.request_lines
    items = item_ops.digest_items(lines)
    mapping = build_mapping(t.user_map)
    stats = mapping_stats_of(mapping, resolve_items(items, mapping, t.directory_entries))
    status = F.col("status")
    kept = status.isin("On order", "Received")
    usable = kept & F.col("requester").isNotNull() & (strip_ws("requester") != "")
    line_stats = lines.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(kept).alias("filtered_rows"),
        F.count_if(status == "On order").alias("on_order"), F.count_if(status == "Received").alias("received"),
        F.count_distinct(F.when(usable, F.col("requester"))).alias("requesters"))
    # One scalar subquery carries all mapping figures, so the resolution runs once.
    m = stats.select(F.struct("total_mappings", "unmapped_count", "coverage_percentage")).scalar()
    return line_stats.select(
        "total_rows", "filtered_rows", "on_order", "received", "requesters",
        m["total_mappings"].alias("total_mappings"), m["unmapped_count"].alias("unmapped_count"),
        m["coverage_percentage"].alias("coverage_percentage"))


PROCESSING_SUMMARY_SQL = f"""
WITH st AS ({MAPPING_STATS_SQL})
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE status IN ('On order', 'Received')) AS filtered_rows,
       count(*) FILTER (WHERE status = 'On order') AS on_order,
       count(*) FILTER (WHERE status = 'Received') AS received,
       count(DISTINCT requester) FILTER (WHERE status IN ('On order', 'Received')
             AND requester IS NOT NULL AND {trim('requester')} <> '') AS requesters,
       (SELECT total_mappings FROM st) AS total_mappings,
       (SELECT unmapped_count FROM st) AS unmapped_count,
       (SELECT coverage_percentage FROM st) AS coverage_percentage
FROM request_lines
"""


def sendable_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each digest's address and whether it can be delivered."""
    _, resolved = _items_resolved(Tables(spark, base_dir))
    return resolved.select(F.col("name").alias("requester"), F.col("email").alias("to_address"),
                           F.col("email").isNotNull().alias("sendable"))


SENDABLE_MESSAGES_SQL = f"""
SELECT name AS requester, email AS to_address, email IS NOT NULL AS sendable FROM ({_ITEM_CASCADE})
"""


def head_with_remainder(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """First n requesters and first n unmapped users by name, with how many remain."""
    t = Tables(spark, base_dir)
    names = reliable_checkpoint(item_names(item_ops.digest_items(t.request_lines)))
    resolved = res.resolve_cascade(names, build_mapping(t.user_map), t.directory_entries)
    # Each listing is read twice, for its size and its head; the tiers run once.
    missing = reliable_checkpoint(unmapped(resolved).select("username"))
    listings = [("requesters", names.select(F.col("name").alias("entry"))),
                ("unmapped", missing.select(F.col("username").alias("entry")))]
    out = None
    for label, df in listings:
        size = df.select(F.count(F.lit(1))).scalar()
        head = df.orderBy("entry").limit(n)
        part = head.select(
            F.lit(label).alias("listing"),
            F.row_number().over(Window.orderBy("entry")).cast("int").alias("position"),
            "entry", F.greatest(size - F.lit(n), F.lit(0)).cast("long").alias("remaining"))
        out = part if out is None else out.unionByName(part)
    return out


HEAD_WITH_REMAINDER_SQL = f"""
WITH c AS ({_ITEM_CASCADE}),
r AS (SELECT name AS entry FROM c),
u AS (SELECT name AS entry FROM c WHERE method IN ('directory', 'unresolved'))
SELECT * FROM (
  SELECT 'requesters' AS listing,
         CAST(row_number() OVER (ORDER BY entry COLLATE "binary") AS INTEGER) AS position, entry,
         CAST(greatest((SELECT count(*) FROM r) - 10, 0) AS BIGINT) AS remaining
  FROM r ORDER BY entry COLLATE "binary" LIMIT 10)
UNION ALL
SELECT * FROM (
  SELECT 'unmapped', CAST(row_number() OVER (ORDER BY entry COLLATE "binary") AS INTEGER), entry,
         CAST(greatest((SELECT count(*) FROM u) - 10, 0) AS BIGINT)
  FROM u ORDER BY entry COLLATE "binary" LIMIT 10)
"""
