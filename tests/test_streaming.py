"""Streaming jobs: equal to batch, exactly once across restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardtier.jobs import accounts as acc_jobs
from cardtier.jobs import mail as mail_jobs
from cardtier.jobs import triage as tri_jobs
from cardtier.operators import publish as pub
from cardtier.plans.sync import CONSUMED
from cardtier.sources.tables import MESSAGES, REPORT_MAIL
from cardtier.streaming import batches
from cardtier.streaming import jobs as S
from test_mail import csv_part, message, tiers


def bag(df):
    return sorted(map(str, df.collect()))


def land(table, folder, name, rows=None):
    """Write (a slice of) a parquet table into a landing folder."""
    t = pq.read_table(table)
    if rows is not None:
        t = t.slice(*rows)
    pq.write_table(t, f"{folder}/{name}")


def test_stream_triage_equals_batch(spark, sf0001):
    assert bag(S.stream_triage(spark, sf0001)) == bag(tri_jobs.triage_messages(spark, sf0001))


def test_stream_sync_equals_batch_sync(spark, sf0001):
    assert bag(S.stream_sync(spark, sf0001)) == bag(mail_jobs.sync_lists(spark, sf0001))


def test_restart_neither_loses_nor_repeats(spark, sf0001, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    import os
    os.makedirs(landing)
    src = f"{sf0001}/messages.parquet"
    n = pq.ParquetFile(src).metadata.num_rows
    lists_root = f"{scratch}/lists"
    pub.publish_snapshot(spark, lists_root, pub.version_name(0), {"lists": acc_jobs.build_lists_direct(spark, sf0001)})
    t = spark.read.parquet(f"{sf0001}/tiers.parquet")
    land(src, landing, "part-0.parquet", (0, n // 2))
    S.triage_stream(batches.stream_table(spark, landing, MESSAGES), lists_root, t, out, ck)
    land(src, landing, "part-1.parquet", (n // 2, n - n // 2))
    S.triage_stream(batches.stream_table(spark, landing, MESSAGES), lists_root, t, out, ck)
    S.triage_stream(batches.stream_table(spark, landing, MESSAGES), lists_root, t, out, ck)
    got = batches.read_all_batches(spark, out, "rows", S.TRIAGED)
    assert got.count() == n
    assert bag(got) == bag(tri_jobs.triage_messages(spark, sf0001))


def test_dedup_across_batches_keeps_first_landing(spark, sf0001, scratch):
    import os
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(landing)
    src = f"{sf0001}/messages.parquet"
    n = pq.ParquetFile(src).metadata.num_rows
    land(src, landing, "a.parquet", (0, n // 2))
    S.dedup_stream(batches.stream_table(spark, landing, MESSAGES), out, ck)
    land(src, landing, "b.parquet", (n // 2, n - n // 2))
    S.dedup_stream(batches.stream_table(spark, landing, MESSAGES), out, ck)
    got = batches.read_all_batches(spark, out, "rows", MESSAGES)
    whole = spark.read.parquet(src)
    assert got.count() == got.select("message_id").distinct().count() == whole.select("message_id").distinct().count()
    earliest = whole.groupBy("message_id").agg(F.min("ingested_at").alias("ingested_at"))
    assert got.join(earliest, ["message_id", "ingested_at"], "left_anti").count() == 0


def test_sync_recovers_from_a_failed_batch(spark, scratch):
    import datetime as dt
    import os

    import pyarrow as pa
    landing, root, ck = f"{scratch}/in", f"{scratch}/lists", f"{scratch}/ck"
    os.makedirs(landing)

    def arrive(seq, subject, csv):
        pq.write_table(pa.table({
            "seq": [seq], "received_at": pa.array([dt.datetime(2026, 12, seq, 23)], pa.timestamp("us", "UTC")),
            "content": [message(subject, [csv_part(csv)])]}), f"{landing}/m{seq}.parquet")

    def sync():
        S.sync_stream(batches.stream_table(spark, landing, REPORT_MAIL), tiers(spark), root, ck)

    # Made-up reports; the second holds an invalid UTF-8 byte.
    arrive(1, "Digital Export", b"d@x.org\r\n")
    arrive(2, "Full Export", b"bad\xff@x.org\r\n")
    with pytest.raises(Exception, match="invalid UTF-8"):
        sync()
    assert pub.complete_versions(spark, root) == []
    sync()  # a restart without new mail publishes nothing and does not block the stream
    assert pub.complete_versions(spark, root) == []
    arrive(3, "Full Export", b"good@x.org\r\n")
    sync()
    assert {(r.tier, r.email) for r in pub.read_lists(spark, root).collect()} == {("full", "good@x.org"), ("digital", "d@x.org")}
    consumed = pub.read_part(spark, pub.newest_attempt(spark, root), "consumed", CONSUMED)
    assert sorted(r.seq for r in consumed.collect()) == [1, 2, 3]


def test_new_snapshot_applies_from_the_next_batch(spark, scratch):
    import os
    landing, out, ck, lists_root = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", f"{scratch}/lists"
    os.makedirs(landing)
    from test_triage import CASES, TIER_SCHEMA, TIERS, messages
    t = spark.createDataFrame(TIERS, TIER_SCHEMA)
    one = [c for c in CASES if c[0] == 6]          # inbound, unlisted sender, suspicious
    v0 = spark.createDataFrame([("limited", 2, "l@x.org")], "tier string, priority int, email string")
    pub.publish_snapshot(spark, lists_root, pub.version_name(0), {"lists": v0})
    messages(spark, one).write.parquet(f"{landing}/b0")

    def stream():
        return batches.stream_table(spark, f"{landing}/*", MESSAGES)

    S.triage_stream(stream(), lists_root, t, out, ck)
    v1 = spark.createDataFrame([("full", 0, "nobody@x.org")], "tier string, priority int, email string")
    pub.publish_snapshot(spark, lists_root, pub.version_name(1), {"lists": v1})
    messages(spark, one).write.parquet(f"{landing}/b1")
    S.triage_stream(stream(), lists_root, t, out, ck)
    tiers_seen = [r["tier"] for r in batches.read_all_batches(spark, out, "rows", S.TRIAGED).collect()]
    assert sorted(tiers_seen, key=str) == sorted(["full", None], key=str)


def test_markers_are_opened_once(spark, scratch):
    from pathlib import Path
    lists = spark.createDataFrame([("full", 0, "a@x.org")], pub.LISTS)
    log = pub.SnapshotLog(spark, scratch)
    assert log.newest() is None
    first = pub.publish_snapshot(spark, scratch, pub.version_name(0), {"lists": lists})
    assert log.newest() == first
    # Were the first marker opened again, its new text would end the look-up or change the result.
    marker = next(Path(scratch, f"v={pub.version_name(0)}", "_complete").glob("part-*"))
    marker.write_text(marker.read_text().replace("attempt=", "changed="))
    second = pub.publish_snapshot(spark, scratch, pub.version_name(1), {"lists": lists}, log.done())
    assert list(log.done().items()) == [(pub.version_name(0), first), (pub.version_name(1), second)]
