"""Digest runs: render, resolve and deliver one status digest per requester.

A message has a head (address, counts, subject) and a body. ``message_heads`` needs no more
than counts and the resolved requesters; ``page_parts`` renders the items and adds the body
in numbered parts, so a requester with very many items never fills one task. The ``run_*``
jobs write such messages to the outbox, and the run reports. ``build_messages`` puts
whole bodies into one column, for the queries that return them so.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import (
    DEFAULT_RUN_TS, DEMO_REQUESTERS, LIVE_CONFIRMATION, MAX_TESTERS, ON_ORDER, PREVIEW_CHARS, RECEIVED, TARGET_STATUSES,
    DigestText,
)
from ..functions.text import html_escape, truncate_preview
from ..operators import items as item_ops
from ..operators import resolution as res
from ..operators.mapping import unmapped_report
from ..operators.render import digest_page, digest_parts, digest_subject, page_parts, page_top, render_digest, render_item_table
from ..session import reliable_checkpoint
from ..sinks.outbox import OUTBOX_COLUMNS, write_outbox, write_report
from ..sources.tables import Tables, table_path
from .mapping import current_mapping, run_mapping_refresh
from .resolution import existing_attachments, item_names, stored_indexes, unmapped

MESSAGE_COLUMNS = ("requester", "to_address", "email_found", "item_count", "on_order", "received",
                   "subject", "body")


def build_messages(items: DataFrame, mapping: DataFrame, directory: DataFrame,
                   run_ts: datetime = DEFAULT_RUN_TS, targets: Sequence[str] = TARGET_STATUSES,
                   text: DigestText = DigestText(), resolved: DataFrame | None = None,
                   group: Sequence[str] = ("requester",)) -> DataFrame:
    """One message per raw requester of ``items`` (per ``group``, which ends with
    requester): address, counts, subject, HTML body."""
    if resolved is None:
        resolved = res.resolve_cascade(item_names(items), mapping, directory)
    heads = message_heads(items, resolved, group)
    return whole_messages(items, heads, run_ts, targets, text, group).select(
        *group, "to_address", "email_found", F.col("total").alias("item_count"), "on_order", "received", "subject", "body")


def whole_messages(items: DataFrame, heads: DataFrame, run_ts: datetime, targets: Sequence[str] = TARGET_STATUSES,
                   text: DigestText = DigestText(), group: Sequence[str] = ("requester",)) -> DataFrame:
    """``heads`` with the HTML ``body`` of each."""
    parts = digest_parts(items, targets, group, heads=heads)
    return parts.select(*heads.columns, digest_page(run_ts, text).alias("body"))


def _run_inputs(spark: SparkSession, base_dir: str, out_dir: str | None = None, targets: Sequence[str] = TARGET_STATUSES):
    t = Tables(spark, base_dir)
    # The declared schema would fill an absent column with nulls: look at the files' own.
    item_ops.require_columns(spark.read.parquet(table_path(base_dir, "request_lines")), "status", "requester")
    lines = t.request_lines
    # The mapping feeds every resolution of the run (requesters, CC lists): build it once.
    return t, item_ops.digest_items(lines, targets), reliable_checkpoint(current_mapping(spark, base_dir, out_dir))


def message_heads(items: DataFrame, resolved: DataFrame, group: Sequence[str] = ("requester",)) -> DataFrame:
    """All but the bodies: each requester's address, counts (on_order, received, total) and subject."""
    addresses = resolved.select(F.col("name").alias("requester"), F.col("email").alias("to_address"))
    return item_ops.requester_counts(items, group).join(addresses, "requester", "left").select(
        *group, "to_address", F.col("to_address").isNotNull().alias("email_found"), "on_order", "received", "total",
        digest_subject(F.col("total")).alias("subject"))


def request_digest_run(spark: SparkSession, base_dir: str, run_id: str = "adhoc", mode: str = "preview",
                       run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The messages of a digest run over the landed request lines, each in parts of 1000 items."""
    t, items, mapping = _run_inputs(spark, base_dir)
    heads = message_heads(items, res.resolve_cascade(item_names(items), mapping, t.directory_entries))
    return page_parts(items, heads, run_ts).select(
        F.lit(run_id).alias("run_id"), F.lit(mode).alias("mode"), "requester", "part_no", "to_address", "email_found",
        F.col("total").alias("item_count"), "on_order", "received", "subject", "body_part")


def preview_run(spark: SparkSession, base_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Dry run: each message with a shortened body and its resolution.

    The top of a page is longer than a preview and needs only counts, so no item is rendered.
    """
    t, items, mapping = _run_inputs(spark, base_dir)
    heads = message_heads(items, res.resolve_cascade(item_names(items), mapping, t.directory_entries))
    return heads.select(
        "requester", "to_address", "email_found", F.col("total").alias("item_count"), "subject",
        truncate_preview(page_top(), PREVIEW_CHARS).alias("body_preview"))


def check_testers(testers: Sequence[str]) -> list[str]:
    testers = list(testers)
    if not 1 <= len(testers) <= MAX_TESTERS:
        raise ValueError(f"a demo needs 1 to {MAX_TESTERS} test addresses, got {len(testers)}")
    bad = [a for a in testers if "@" not in a]
    if bad:
        raise ValueError(f"test addresses without '@': {bad}")
    return testers


def first_requesters(items: DataFrame) -> DataFrame:
    """The items of the requesters a demo shows, chosen before anything is rendered."""
    first = items.select("requester").distinct().orderBy("requester").limit(DEMO_REQUESTERS)
    return items.join(F.broadcast(first), "requester", "left_semi")


def demo_messages(msgs: DataFrame, testers: Sequence[str], run_id: str) -> DataFrame:
    """The first five messages by requester, redirected to each test address with a banner.

    A distributed take-ordered picks the five; test addresses are expanded
    from a literal array, and are never resolved themselves.
    """
    testers = check_testers(testers)
    first = msgs.orderBy("requester").limit(DEMO_REQUESTERS)
    fanned = first.withColumn("tester", F.explode(F.array(*[F.lit(a) for a in testers])))
    original = F.coalesce(F.col("to_address"), F.lit("Email not found"))
    banner = F.concat(
        F.lit('<div class="demo-banner" style="border:2px dashed #b36b00;padding:8px;margin-bottom:12px">'
              "<strong>DEMO MESSAGE</strong> &mdash; this digest would go to "),
        html_escape(F.col("requester")), F.lit(" at "), html_escape(original),
        F.lit(" ("), F.col("item_count").cast("string"), F.lit(" items); shown to "),
        html_escape(F.col("tester")), F.lit(" instead.</div>\n"))
    return fanned.select(
        F.lit(run_id).alias("run_id"), F.lit("demo").alias("mode"), "requester",
        F.col("tester").alias("to_address"), original.alias("original_address"), "item_count",
        F.format_string("[DEMO] ERF Status for %s - %d Items", F.col("requester"), F.col("item_count"))
        .alias("subject"),
        F.concat(banner, F.col("body")).alias("body"))


def demo_run(spark: SparkSession, base_dir: str, run_id: str = "adhoc",
             testers: Sequence[str] = ("digest.tester@example.com",),
             run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Demo run: first five requesters' digests redirected to test addresses."""
    t, items, mapping = _run_inputs(spark, base_dir)
    items = first_requesters(items)
    return demo_messages(build_messages(items, mapping, t.directory_entries, run_ts), testers, run_id)


def latest_options(options: DataFrame) -> DataFrame:
    """Per exact requester spelling, its latest option row (updated_at, then opt_id)."""
    return (options.groupBy("requester")
            .agg(F.max_by(F.struct("opt_id", "cc", "attachments"), F.struct("updated_at", "opt_id")).alias("_o"))
            .select("requester", "_o.opt_id", "_o.cc", "_o.attachments"))


def live_extras(options: DataFrame, listing: DataFrame, mapping: DataFrame, directory: DataFrame,
                indexes: res.SubstringIndexes | None = None) -> DataFrame:
    """The CC line and the attachments of each requester that has options: (requester, cc, attachments)."""
    chosen = latest_options(options)
    cc_elems = res.resolve_lists(chosen, "cc", ["opt_id"], mapping, directory, indexes)
    cc = (cc_elems.filter(F.col("email").isNotNull()).groupBy("opt_id")
          .agg(F.expr("listagg(email, '; ') WITHIN GROUP (ORDER BY pos)").alias("cc")))
    files = existing_attachments(chosen, listing).select("opt_id", "attachments")
    return (chosen.select("requester", "opt_id").join(cc, "opt_id", "left").join(files, "opt_id", "left")
            .select("requester", "cc", "attachments"))


def with_extras(messages: DataFrame, extras: DataFrame, sender_name: str) -> DataFrame:
    """``messages`` with CC, attachments and sender, for the outbox."""
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return (messages.join(extras.hint("shuffle_hash"), "requester", "left")
            .withColumn("attachments", F.coalesce("attachments", empty)).withColumn("sender_name", F.lit(sender_name)))


def live_dispatch_run(spark: SparkSession, base_dir: str, run_id: str = "adhoc",
                      sender_name: str = "Request Desk", run_ts: datetime = DEFAULT_RUN_TS,
                      confirm: str = LIVE_CONFIRMATION) -> DataFrame:
    """The records a live run writes: one per resolved requester, with CC and attachments.

    Any other ``confirm`` than the typed confirmation gives no records.
    """
    t, items, mapping = _run_inputs(spark, base_dir)
    heads = message_heads(items, res.resolve_cascade(item_names(items), mapping, t.directory_entries)).filter("email_found")
    extras = live_extras(t.message_options, t.file_listing, mapping, t.directory_entries)
    records = whole_messages(items, with_extras(heads, extras, sender_name), run_ts).select(
        F.lit(run_id).alias("run_id"), F.lit("live").alias("mode"), "requester", "to_address", "cc", "attachments",
        "sender_name", "subject", "body")
    return records if confirm == LIVE_CONFIRMATION else records.limit(0)


def changed_requesters(items: DataFrame, since: datetime | None) -> DataFrame:
    """Requesters with an item loaded after ``since`` (all of them when None), with new_items."""
    new = F.lit(True) if since is None else F.col("loaded_at") > F.lit(since)
    return (items.groupBy("requester").agg(F.count_if(new).alias("new_items"))
            .filter(F.col("new_items") > 0))


def changed_requesters_digest(spark: SparkSession, base_dir: str, since: datetime | None = None,
                              run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Digests rebuilt only for requesters with lines loaded after ``since``.

    Each rebuilt digest still covers all of the requester's items. Only its counts
    are returned, so one aggregate is enough and nothing is rendered.
    """
    t, items, mapping = _run_inputs(spark, base_dir)
    new = F.lit(True) if since is None else F.col("loaded_at") > F.lit(since)
    counts = items.groupBy("requester").agg(
        F.count(F.lit(1)).alias("item_count"), F.count_if(F.col("status") == ON_ORDER).alias("on_order"),
        F.count_if(F.col("status") == RECEIVED).alias("received"), F.count_if(new).alias("new_items"),
    ).filter("new_items > 0")
    resolved = res.resolve_cascade(counts.select(F.col("requester").alias("name")), mapping, t.directory_entries)
    addresses = resolved.select(F.col("name").alias("requester"), F.col("email").alias("to_address"))
    return counts.join(addresses, "requester", "left").select(
        "requester", "to_address", F.col("to_address").isNotNull().alias("email_found"), "item_count", "on_order",
        "received", "new_items", digest_subject(F.col("item_count")).alias("subject"))


def display_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every digest item's display columns under their labels, nulls as 'N/A'."""
    from ..operators.render import display_projection as project

    return project(item_ops.digest_items(Tables(spark, base_dir).request_lines))


def _display_projection_sql() -> str:
    from ..config import DISPLAY_COLUMNS
    from .sql import ITEMS

    cols = ", ".join(f"coalesce({c}, 'N/A') AS \"{label}\"" for c, label, _ in DISPLAY_COLUMNS)
    return f"SELECT requester, workbook, row_idx, {cols} FROM ({ITEMS})"


DISPLAY_PROJECTION_SQL = _display_projection_sql()


def render_item_table_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requester's items as one HTML table with colours and a legend."""
    items = item_ops.digest_items(Tables(spark, base_dir).request_lines)
    return render_item_table(items)


def render_digest_query(spark: SparkSession, base_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Each requester's subject and plain digest body."""
    items = item_ops.digest_items(Tables(spark, base_dir).request_lines)
    return render_digest(digest_parts(items), run_ts)


def body_to_html_query(spark: SparkSession, base_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Each requester's digest body as a styled HTML page."""
    parts = digest_parts(item_ops.digest_items(Tables(spark, base_dir).request_lines))
    return parts.select("requester", digest_subject(F.col("total")).alias("subject"), digest_page(run_ts).alias("html"))


# ---------------------------------------------------------------- jobs with outputs


def _resolved_once(items: DataFrame, mapping: DataFrame, directory: DataFrame, indexes: res.SubstringIndexes) -> DataFrame:
    """Cascade result shared by the messages and the unmapped report, checkpointed."""
    return reliable_checkpoint(res.resolve_cascade(item_names(items), mapping, directory, indexes))


def write_messages(items: DataFrame, resolved: DataFrame, out_dir: str, run_id: str, mode: str, run_ts: datetime,
                   text: DigestText = DigestText(), extras: DataFrame | None = None, sender_name: str | None = None) -> None:
    """Render the digests of all requesters with an address and make them the outbox of (run_id, mode).

    CC and attachments are joined to the heads, so that no join but the last carries a body.
    """
    heads = message_heads(items, resolved).filter("email_found")
    if extras is None:
        extras = items.sparkSession.createDataFrame([], "requester string, cc string, attachments array<string>")
    heads = with_extras(heads, extras, sender_name or text.team_name)
    write_outbox(page_parts(items, heads, run_ts, text).select(*OUTBOX_COLUMNS), out_dir, run_id, mode)


def run_preview(spark: SparkSession, base_dir: str, limit: int = 20) -> dict:
    """Dry run: prints the first ``limit`` messages and every requester without an
    address; returns how many messages there are, resolved and unresolved."""
    previews = reliable_checkpoint(preview_run(spark, base_dir))
    previews.show(limit, truncate=60)
    for row in previews.filter(~F.col("email_found")).select("requester").orderBy("requester").toLocalIterator():
        print(f"no address: {row.requester}")
    total, resolved = previews.agg(F.count(F.lit(1)), F.count_if("email_found")).first()
    return {"total": total, "resolved": resolved, "unresolved": total - resolved}


def run_request_digest(spark: SparkSession, base_dir: str, out_dir: str, run_id: str, mode: str = "preview",
                       run_ts: datetime | None = None, text: DigestText = DigestText()) -> dict:
    """Digest run over landed lines: writes the outbox partition (run_id, mode)
    with the messages that have an address, and the unmapped-user report.

    Fails when the status or requester column is missing or no line survives
    the filters. Rerunning the same run_id and mode replaces its partition.
    """
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    t, items, mapping = _run_inputs(spark, base_dir, out_dir)
    item_ops.ensure_not_empty(items, t.request_lines)
    indexes = stored_indexes(mapping, t.directory_entries, out_dir)
    resolved = _resolved_once(items, mapping, t.directory_entries, indexes)
    write_messages(items, resolved, out_dir, run_id, mode, run_ts, text)
    report = write_report(unmapped_report(unmapped(resolved), mode, run_ts), out_dir, "unmapped_users", run_ts, mode)
    return {"run_id": run_id, "mode": mode, "unmapped_report": report}


def run_demo(spark: SparkSession, base_dir: str, out_dir: str, run_id: str, testers: Sequence[str],
             run_ts: datetime | None = None) -> dict:
    """Demo run: writes outbox partition (run_id, 'demo') and the unmapped report."""
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    testers = check_testers(testers)
    t, items, mapping = _run_inputs(spark, base_dir, out_dir)
    item_ops.ensure_not_empty(items, t.request_lines)
    indexes = stored_indexes(mapping, t.directory_entries, out_dir)
    resolved = _resolved_once(items, mapping, t.directory_entries, indexes)
    msgs = build_messages(first_requesters(items), mapping, t.directory_entries, run_ts, resolved=resolved)
    demo = demo_messages(msgs, testers, run_id)
    write_outbox(demo.select("run_id", "mode", "requester", "to_address",
                             F.lit(None).cast("string").alias("cc"),
                             F.array().cast("array<string>").alias("attachments"),
                             F.lit(DigestText().team_name).alias("sender_name"), "subject", "body"), out_dir, run_id, "demo")
    report = write_report(unmapped_report(unmapped(resolved), "demo", run_ts), out_dir, "unmapped_users", run_ts,
                          "demo")
    return {"run_id": run_id, "mode": "demo", "unmapped_report": report}


def run_live_dispatch(spark: SparkSession, base_dir: str, out_dir: str, run_id: str, sender_name: str,
                      confirm: str | None, run_ts: datetime | None = None) -> dict:
    """Live run: refuses without the typed confirmation; writes the live outbox
    partition, the unmapped report and the list of requesters without an address."""
    if confirm != LIVE_CONFIRMATION:
        raise PermissionError(f"a live run needs confirm={LIVE_CONFIRMATION!r}")
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    t, items, mapping = _run_inputs(spark, base_dir, out_dir)
    item_ops.ensure_not_empty(items, t.request_lines)
    indexes = stored_indexes(mapping, t.directory_entries, out_dir)
    resolved = _resolved_once(items, mapping, t.directory_entries, indexes)
    extras = live_extras(t.message_options, t.file_listing, mapping, t.directory_entries, indexes)
    write_messages(items, resolved, out_dir, run_id, "live", run_ts, extras=extras, sender_name=sender_name)
    report = write_report(unmapped_report(unmapped(resolved), "live", run_ts), out_dir, "unmapped_users", run_ts,
                          "live")
    no_address = resolved.filter(F.col("email").isNull()).select(F.col("name").alias("requester"))
    skipped = write_report(no_address, out_dir, "no_address", run_ts, "live")
    return {"run_id": run_id, "mode": "live", "unmapped_report": report, "no_address": skipped}


def run_changed_refresh(spark: SparkSession, base_dir: str, out_dir: str, run_id: str,
                        run_ts: datetime | None = None) -> dict:
    """Scheduled refresh: rebuild digests of requesters with lines loaded since the
    previous refresh's high-water mark, write their outbox rows, record the new mark."""
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    marks_path = f"{out_dir.rstrip('/')}/refresh_marks"
    since = None
    try:
        since = spark.read.parquet(marks_path).agg(F.max("high_water")).first()[0]
    except Exception as exc:  # first refresh: no marks yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    t, items, mapping = _run_inputs(spark, base_dir, out_dir)
    # The mark is set first: lines that land from now on belong to the next refresh.
    high = t.request_lines.agg(F.max("loaded_at")).first()[0]
    # A line without a load time changes nothing, but a digest covers it like any other.
    items = items.filter(F.col("loaded_at").isNull() | (F.col("loaded_at") <= F.lit(high).cast("timestamp_ntz")))
    changed = reliable_checkpoint(changed_requesters(items, since))
    their_items = items.join(changed.select("requester"), "requester", "left_semi")
    resolved = _resolved_once(their_items, mapping, t.directory_entries, stored_indexes(mapping, t.directory_entries, out_dir))
    write_messages(their_items, resolved, out_dir, run_id, "refresh", run_ts)
    spark.createDataFrame([(high, run_id)], "high_water timestamp_ntz, run_id string").write.mode("append").parquet(marks_path)
    return {"run_id": run_id, "since": since}


def run_mapping_bootstrap(spark: SparkSession, base_dir: str, out_dir: str, run_ts: datetime | None = None) -> dict:
    """Bootstrap: write the detailed mapping (matched users first), the simple
    mapping when anyone matched, and report the success statistics."""
    from ..operators.mapping import bootstrap_stats, mapping_bootstrap, mapping_simple

    run_ts = run_ts or datetime.now().replace(microsecond=0)
    t = Tables(spark, base_dir)
    detailed = reliable_checkpoint(mapping_bootstrap(t.request_lines, t.directory_entries, run_ts))
    ordered = detailed.orderBy(F.col("Status") != "RESOLVED", "Username")
    write_report(ordered, out_dir, "email_mapping_detailed", run_ts)
    write_report(mapping_simple(detailed), out_dir, "email_mapping_simple", run_ts)
    stats = bootstrap_stats(detailed).first().asDict()
    return stats


def write_unmapped_outputs(spark: SparkSession, base_dir: str, out_dir: str, mode: str,
                           run_ts: datetime | None = None) -> dict:
    """Write the run report and the fill-in template of unmapped requesters (if any)."""
    from ..operators.mapping import unmapped_template

    run_ts = run_ts or datetime.now().replace(microsecond=0)
    t, items, mapping = _run_inputs(spark, base_dir, out_dir)
    indexes = stored_indexes(mapping, t.directory_entries, out_dir)
    resolved = _resolved_once(items, mapping, t.directory_entries, indexes)
    un = unmapped(resolved)
    return {"report": write_report(unmapped_report(un, mode, run_ts), out_dir, "unmapped_users", run_ts, mode),
            "template": write_report(unmapped_template(un), out_dir, "unmapped_template", run_ts)}


def run_mapping_upsert(spark: SparkSession, base_dir: str, out_dir: str, overrides: DataFrame | None = None,
                       run_ts: datetime | None = None) -> dict:
    """Write a new version of the mapping with the overrides merged in, and the
    unmapped users recomputed against it; the address book is left out."""
    return run_mapping_refresh(spark, base_dir, out_dir, overrides, run_ts, use_directory=False)


# ---------------------------------------------------------------- reference SQL

def _messages_sql() -> str:
    from .sql import CASCADE, ITEMS
    return f"""
WITH i AS ({ITEMS}), c AS ({CASCADE}),
g AS (SELECT requester, count(*) AS item_count, count(*) FILTER (WHERE status = 'On order') AS on_order,
             count(*) FILTER (WHERE status = 'Received') AS received,
             count(*) FILTER (WHERE loaded_at > TIMESTAMP '0001-01-01') AS new_items
      FROM i GROUP BY requester)
SELECT g.requester, c.email AS to_address, c.email IS NOT NULL AS email_found, g.item_count, g.on_order,
       g.received, g.new_items, 'ERF Status Update - ' || g.item_count || ' Items' AS subject
FROM g JOIN c ON c.name = g.requester
"""


# Every column of a digest message except the free-form body; with no
# earlier refresh every requester counts as changed and all items are new.
DIGEST_MESSAGE_FIELDS_SQL = _messages_sql()

CHANGED_REQUESTERS_DIGEST_SQL = DIGEST_MESSAGE_FIELDS_SQL
