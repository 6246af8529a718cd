"""Digest runs: fixed columns against SQL, and the structure of rendered bodies."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from digestry.config import LIVE_CONFIRMATION
from digestry.operators.items import digest_items, requester_counts
from digestry.plans import digest, resolution
from digestry.plans.sql import ITEMS
from digestry.sinks.outbox import write_outbox
from digestry.sources.tables import SCHEMAS, read_table

from .compare import assert_same, duck_rows, spark_rows

FIELDS = ["requester", "to_address", "email_found", "item_count", "on_order", "received", "subject"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_message_fields_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    msgs = digest.request_digest_run(spark, base)
    _, expected = duck_rows(base, f"SELECT {', '.join(FIELDS)} FROM ({digest.DIGEST_MESSAGE_FIELDS_SQL})")
    assert spark_rows(msgs.filter("part_no = 1").select(*FIELDS))[1] == expected
    # Every part repeats the message's values, and parts are numbered without gaps.
    assert spark_rows(msgs.select(*FIELDS).distinct())[1] == expected
    parts = msgs.groupBy("requester", "item_count").agg(F.count("part_no").alias("n"), F.max("part_no").alias("last")).collect()
    assert all(p.n == p.last == -(-p.item_count // 1000) for p in parts)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_display_projection_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(digest.display_projection(spark, base), base, digest.DISPLAY_PROJECTION_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_changed_requesters_without_earlier_run(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(digest.changed_requesters_digest(spark, base), base, digest.CHANGED_REQUESTERS_DIGEST_SQL)


def test_changed_requesters_since_cutoff(spark, small_dir):
    cut = datetime(2025, 6, 1)
    got = {r.requester: r for r in digest.changed_requesters_digest(spark, small_dir, since=cut).collect()}
    _, rows = duck_rows(small_dir, f"""
        SELECT requester, count(*) AS n, count(*) FILTER (WHERE loaded_at > TIMESTAMP '2025-06-01') AS new
        FROM ({ITEMS}) GROUP BY requester""")
    expected = {r[0]: r for r in rows if r[2] > 0}
    assert set(got) == set(expected)
    for name, (_, n, new) in expected.items():
        assert got[name].item_count == n and got[name].new_items == new


def whole_bodies(parts) -> dict[str, str]:
    """The body of each message from its parts."""
    joined = {}
    for row in sorted(parts.collect(), key=lambda r: r.part_no):
        joined[row.requester] = joined.get(row.requester, "") + row.body_part
    return joined


def test_bodies_list_every_item_in_order(spark, small_dir):
    run = digest.request_digest_run(spark, small_dir)
    bodies, msgs = whole_bodies(run), run.filter("part_no = 1").collect()
    assert msgs
    for m in msgs:
        body = bodies[m.requester]
        rows = body[body.index("<tbody>"):body.index("</tbody>")]
        assert rows.count("<tr style=\"background-color:#") == m.item_count
        assert f"Items On Order: {m.on_order}" in body and f"Total Items: {m.item_count}" in body
        assert body.rstrip().endswith("</footer>")
        for tag in ("table", "ul", "aside", "footer", "style", "p"):
            assert len(re.findall(f"<{tag}[ >]", body)) == body.count(f"</{tag}>")


def test_row_colours_alternate_for_other_statuses(spark, small_dir):
    from digestry.plans.lines import row_colour

    df = row_colour(spark, small_dir, targets=("On order", "Received", "Cancelled"))
    rows = df.filter(F.col("colour").isin("#f9f9f9", "#ffffff")).collect()
    assert rows and all((r.colour == "#f9f9f9") == (r.idx % 2 == 0) for r in rows)


def test_preview_cuts_bodies(spark, small_dir):
    full = whole_bodies(digest.request_digest_run(spark, small_dir))
    previews = digest.preview_run(spark, small_dir).collect()
    assert len({r.body_preview for r in previews}) == len(previews) == len(full)
    for r in previews:
        body = full[r.requester]
        assert r.body_preview == (body[:300] + "..." if len(body) > 300 else body)


def test_demo_fans_out_first_five(spark, small_dir):
    testers = ["t1@example.com", "t2@example.com"]
    demo = digest.demo_run(spark, small_dir, run_id="d1", testers=testers).collect()
    names = sorted({r.requester for r in demo})
    all_names = sorted(whole_bodies(digest.request_digest_run(spark, small_dir)))
    assert names == all_names[:5] and len(demo) == 10
    for r in demo:
        assert r.to_address in testers and r.mode == "demo"
        assert r.subject == f"[DEMO] ERF Status for {r.requester} - {r.item_count} Items"
    with pytest.raises(ValueError):
        digest.demo_run(spark, small_dir, testers=["no-at-sign"])


def test_live_records_use_cc_and_attachment_rules(spark, small_dir):
    live = {r.requester: r for r in digest.live_dispatch_run(spark, small_dir, run_id="L").collect()}
    sendable = {r.requester for r in resolution.sendable_messages(spark, small_dir).collect() if r.sendable}
    assert set(live) == sendable
    cc = {r.opt_id: r for r in resolution.resolve_cc(spark, small_dir).collect()}
    att = {r.opt_id: r for r in resolution.resolve_attachments(spark, small_dir).collect()}
    opts = digest.latest_options(read_table(spark, small_dir, "message_options")).collect()
    for o in opts:
        if o.requester in live:
            assert live[o.requester].cc == cc[o.opt_id].cc
            assert list(live[o.requester].attachments) == list(att[o.opt_id].attachments)


def test_live_run_needs_confirmation(spark, small_dir, scratch):
    with pytest.raises(PermissionError):
        digest.run_live_dispatch(spark, small_dir, scratch + "/out-live", "L1", "Desk", confirm="yes")


def test_outbox_rerun_replaces_partition(spark, small_dir, scratch):
    out = scratch + "/out-runs"
    ts = datetime(2026, 1, 2, 3, 4, 5)
    digest.run_request_digest(spark, small_dir, out, "R1", "preview", ts)
    digest.run_request_digest(spark, small_dir, out, "R1", "preview", ts)
    digest.run_request_digest(spark, small_dir, out, "R2", "preview", ts)
    res = digest.run_live_dispatch(spark, small_dir, out, "R1", "Desk", LIVE_CONFIRMATION, ts)
    box = spark.read.parquet(out + "/outbox")
    n = digest.request_digest_run(spark, small_dir).filter("email_found").count()
    assert box.filter("run_id = 'R1' AND mode = 'preview'").count() == n
    assert box.filter("run_id = 'R2' AND mode = 'preview'").count() == n
    assert box.filter("run_id = 'R1' AND mode = 'live'").count() == n
    assert res["unmapped_report"].endswith("unmapped_users_live_20260102_030405")


def test_empty_rerun_leaves_no_message(spark, scratch):
    out = scratch + "/out-empty"
    box = spark.createDataFrame([("R/1", "live", "ABC"), ("R/1", "live", "DEF")], "run_id string, mode string, requester string")
    write_outbox(box, out, "R/1", "live")
    write_outbox(box, out, "R2", "live")
    write_outbox(box.limit(0), out, "R/1", "live")
    assert [r.run_id for r in spark.read.parquet(out + "/outbox").collect()] == ["R2", "R2"]


def test_absent_column_and_missing_confirmation(spark, small_dir, scratch):
    read_table(spark, small_dir, "request_lines").drop("status").write.parquet(scratch + "/no-status/request_lines.parquet")
    with pytest.raises(ValueError, match="status"):
        digest.request_digest_run(spark, scratch + "/no-status")
    assert digest.live_dispatch_run(spark, small_dir, confirm="yes").isEmpty()


def test_lines_that_land_during_a_refresh_come_next(spark, scratch):
    rows = [("wb1", i, "s", "ABC", "On order", datetime(2026, 1, day)) for i, day in enumerate((1, 2, 3))]
    schema = "workbook string, row_idx bigint, sheet_name string, requester string, status string, loaded_at timestamp_ntz"
    base = scratch + "/refresh"
    for name, columns in SCHEMAS.items():
        if name != "request_lines":
            spark.createDataFrame([], columns).write.parquet(f"{base}/{name}.parquet")
    spark.createDataFrame(rows[:2], schema).write.parquet(f"{base}/request_lines.parquet")
    digest.run_changed_refresh(spark, base, base + "/out", "F1")
    spark.createDataFrame(rows[2:], schema).write.mode("append").parquet(f"{base}/request_lines.parquet")
    assert digest.run_changed_refresh(spark, base, base + "/out", "F2")["since"] == datetime(2026, 1, 2)
    assert digest.run_changed_refresh(spark, base, base + "/out", "F3")["since"] == datetime(2026, 1, 3)


def test_refresh_covers_lines_without_load_time(spark, scratch):
    who = "someone@example.com"
    rows = [("wb1", i, "s", who, "On order", at) for i, at in enumerate((datetime(2026, 1, 1), None, None))]
    schema = "workbook string, row_idx bigint, sheet_name string, requester string, status string, loaded_at timestamp_ntz"
    base = scratch + "/refresh-null"
    for name, columns in SCHEMAS.items():
        if name != "request_lines":
            spark.createDataFrame([], columns).write.parquet(f"{base}/{name}.parquet")
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/request_lines.parquet")
    digest.run_changed_refresh(spark, base, base + "/out", "F1")
    wanted = digest.changed_requesters_digest(spark, base).select("requester", "item_count", "subject").collect()
    assert [(r.requester, r.item_count) for r in wanted] == [(who, 3)]
    assert [r.subject for r in spark.read.parquet(base + "/out/outbox").collect()] == [wanted[0].subject]


def test_no_join_carries_a_body(spark, small_dir):
    plan = digest.live_dispatch_run(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Join" not in plan[:plan.index("Aggregate")]
