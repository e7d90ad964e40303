"""Job-level checks that have no SQL statement: schemas, estimates, round trips."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardtier.jobs import accounts as acc_jobs
from cardtier.jobs import mail as mail_jobs
from cardtier.jobs import triage as tri_jobs
from cardtier.operators import triage as tri
from cardtier.sources.tables import SchemaMismatch, read_table
from test_history import simulate


def test_schema_mismatch_fails(spark, scratch):
    pq.write_table(pa.table({"account_id": pa.array([1], pa.int64()), "code_id": pa.array(["x"])}),
                   f"{scratch}/accounts.parquet")
    with pytest.raises(SchemaMismatch, match="code_id is string.*missing column status_id"):
        read_table(spark, scratch, "accounts")


def test_approx_daily_senders_within_five_percent(spark, sf001):
    approx = {r["day"]: r["senders"] for r in tri_jobs.approx_daily_unique_senders(spark, sf001).collect()}
    m = tri.prepare_messages(spark.read.parquet(f"{sf001}/messages.parquet"))
    exact = {r["day"]: r["n"] for r in m.where(F.col("is_inbound") & F.col("sender_raw").isNotNull())
             .groupBy(F.to_date("received_at").alias("day")).agg(F.countDistinct("sender_email").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_report_csv_export_equals_extract(spark, sf001):
    back = sorted(map(tuple, mail_jobs.export_report_csv(spark, sf001).collect()))
    extract = sorted(map(tuple, acc_jobs.tier_extract(spark, sf001).select("tier", "email").collect()))
    assert back == extract


def test_sync_over_whole_mailbox_equals_one_sequential_run(spark, sf001):
    import datetime as dt
    table = pq.read_table(f"{sf001}/report_mail.parquet").to_pylist()
    # Every message pending before one cutoff: the simulation makes a single run.
    one_night = dt.datetime(2026, 11, 30, 0, 0)
    rows = [(r["seq"], one_night, r["content"]) for r in table]
    tier_rows = [tuple(r.values()) for r in pq.read_table(f"{sf001}/tiers.parquet").to_pylist()]
    want = {(t, e) for (_, t), (_, _, emails) in simulate(rows, tier_rows).items() for e in emails}
    got = {(r["tier"], r["email"]) for r in mail_jobs.sync_lists(spark, sf001).collect()}
    assert got == want
    metrics = {r["tier"]: r for r in mail_jobs.sync_run_metrics(spark, sf001).collect()}
    assert {t: m["published"] for t, m in metrics.items()} == {
        t: sum(1 for tt, _ in want if tt == t) for t in metrics}


def test_reconcile_is_symmetric_difference(spark, sf001):
    direct = {(r["email"], r["tier"]) for r in acc_jobs.build_lists_direct(spark, sf001).collect()}
    mailed = {(r["email"], r["tier"]) for r in mail_jobs.sync_lists(spark, sf001).collect()}
    d, m = dict(direct), dict(mailed)
    want = {(e, d.get(e), m.get(e)) for e in set(d) | set(m) if d.get(e) != m.get(e)}
    got = {tuple(r) for r in mail_jobs.reconcile_routes(spark, sf001).collect()}
    assert got == want


def test_work_folders_live_below_the_checkpoint_folder(spark):
    from cardtier.session import new_work_dir, work_root
    root = spark.sparkContext.getCheckpointDir()
    assert work_root(spark) == root
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a.startswith(root.rstrip("/") + "/") and a != b


def test_review_table_keeps_earlier_rows_once(spark, sf0001, scratch):
    first = tri_jobs.quarantine_queue(spark, sf0001, f"{scratch}/queue").count()
    assert tri_jobs.quarantine_queue(spark, sf0001, f"{scratch}/queue").count() == first > 0
