"""Streaming forms of triage and sync, with ``(spark, tables_dir)`` jobs.

Each job drains the table as a stream (``availableNow``) into outputs kept
below the session's checkpoint folder and returns what was written, read
back.  The same functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtier.config import STAFF_DOMAIN
from cardtier.functions.time import utc_date
from cardtier.jobs import accounts as account_jobs
from cardtier.operators import publish as pub
from cardtier.operators import triage as tri
from cardtier.plans import sync as sync_plan
from cardtier.session import new_work_dir, table_path
from cardtier.sources.tables import MESSAGES, REPORT_MAIL, Tables
from cardtier.streaming import batches
from cardtier.streaming import bursts as brs
from cardtier.streaming.dedup import dedup_batch

TRIAGED = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("is_inbound", T.BooleanType()),
    T.StructField("sender_email", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("banner_title", T.StringType()),
    T.StructField("banner_body", T.StringType()),
    T.StructField("flagged_rules", T.ArrayType(T.StringType())),
    T.StructField("classification", T.StringType()),
])

COUNTS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("tier", T.StringType()),
    T.StructField("classification", T.StringType()),
    T.StructField("messages", T.LongType()),
])


# ---- library functions -------------------------------------------------------

def triage_stream(messages: DataFrame, lists_root: str, tiers: DataFrame, out_root: str,
                  checkpoint: str, available_now: bool = True):
    """Label each micro-batch against the newest complete list snapshot.

    The snapshot is looked up at the start of every batch, so a newly
    published list takes effect between batches.
    """
    spark = messages.sparkSession
    published, out = pub.SnapshotLog(spark, lists_root), pub.SnapshotLog(spark, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lists = pub.read_part(spark, published.newest(), "lists", pub.LISTS)
        batches.append_batch(out, batch_id, {"rows": tri.triage(batch, lists, tiers, lists_resolved=True)})

    return batches.run(messages, handle, checkpoint, available_now)


def triage_counts_stream(messages: DataFrame, lists_root: str, tiers: DataFrame, out_root: str,
                         checkpoint: str, available_now: bool = True):
    """Running totals per (UTC day, tier, classification).

    Version n of ``out_root`` holds the totals after batch n: the previous
    totals plus this batch's counts (a day-sized table), so a late row
    updates the count of its own day.
    """
    spark = messages.sparkSession
    published, out = pub.SnapshotLog(spark, lists_root), pub.SnapshotLog(spark, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lists = pub.read_part(spark, published.newest(), "lists", pub.LISTS)
        labelled = tri.triage(batch, lists, tiers, lists_resolved=True)
        counts = labelled.groupBy(utc_date("received_at").alias("day"), "tier", "classification") \
                         .agg(F.count(F.lit(1)).alias("messages"))
        before = pub.read_part(spark, out.newest(), "totals", COUNTS)
        totals = before.unionByName(counts).groupBy("day", "tier", "classification") \
                       .agg(F.sum("messages").cast("long").alias("messages"))
        batches.append_batch(out, batch_id, {"totals": totals})

    return batches.run(messages, handle, checkpoint, available_now)


def dedup_stream(messages: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    """Write each message id once, as first landed, across batches and restarts."""
    out = pub.SnapshotLog(messages.sparkSession, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dedup_batch(batch, batch_id, out, MESSAGES)

    return batches.run(messages, handle, checkpoint, available_now)


class SyncRunFailed(RuntimeError):
    """A chosen report is not valid UTF-8; the batch publishes nothing."""


def _waiting_mail(spark: SparkSession, waiting: dict[str, str], published: dict[str, str],
                  version: str) -> DataFrame | None:
    """Mail of the batches that failed since the newest published lists and before ``version``."""
    newest = max(published, default="")
    attempts = [a for v, a in waiting.items() if newest < v < version]
    return spark.read.schema(REPORT_MAIL).parquet(*[f"{a}/mail" for a in attempts]) if attempts else None


def sync_stream(mail: DataFrame, tiers: DataFrame, lists_root: str, checkpoint: str,
                domain: str = STAFF_DOMAIN, available_now: bool = True, on_missing: str = "empty"):
    """Sync each micro-batch of newly landed report mail into snapshot ``batch_id``.

    The checkpoint records which messages were consumed, instead of deleting
    mail.  A failing batch sets its mail aside and raises.  On restart it is
    tried once more; if it fails again the stream goes on, and the next batch
    takes the mail set aside together with its own.
    """
    spark = mail.sparkSession
    published = pub.SnapshotLog(spark, lists_root)
    set_aside = pub.SnapshotLog(spark, f"{lists_root.rstrip('/')}/waiting")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        version = pub.version_name(batch_id)
        done, failed = published.done(), set_aside.done()
        waiting = _waiting_mail(spark, failed, done, version)
        pending = batch if waiting is None else batch.unionByName(waiting)
        attempt = sync_plan.run_sync(spark, pending, tiers, lists_root, version, domain, on_missing, done)
        if attempt is None and version not in failed:
            pub.publish_snapshot(spark, set_aside.root, version, {"mail": batch}, failed)
            raise SyncRunFailed(f"batch {batch_id}: the run failed (invalid UTF-8 in a chosen report, "
                                f"or a missing report under on_missing='fail')")

    return batches.run(mail, handle, checkpoint, available_now)


# ---- jobs over a tables folder ---------------------------------------------------

def _messages_stream(spark: SparkSession, base: str) -> DataFrame:
    return batches.stream_table_at(spark, table_path(base, "messages"), MESSAGES)


def _direct_lists_root(spark: SparkSession, base: str) -> str:
    """Publish the lists built from the account tables as the stream's snapshot."""
    root = new_work_dir(spark, "direct-lists")
    pub.publish_snapshot(spark, root, pub.version_name(0),
                         {"lists": account_jobs.build_lists_direct(spark, base)})
    return root


def stream_triage(spark: SparkSession, base: str) -> DataFrame:
    """Triage the messages table as a stream; return the output table."""
    out = new_work_dir(spark, "stream-triage")
    triage_stream(_messages_stream(spark, base), _direct_lists_root(spark, base),
                  Tables(spark, base).tiers, out, out + "-checkpoint")
    return batches.read_all_batches(spark, out, "rows", TRIAGED)


def stream_triage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Triage the messages as a stream; return the running totals per day, tier and class."""
    out = new_work_dir(spark, "stream-counts")
    triage_counts_stream(_messages_stream(spark, base), _direct_lists_root(spark, base),
                         Tables(spark, base).tiers, out, out + "-checkpoint")
    return batches.read_newest_batch(spark, out, "totals", COUNTS)


def stream_dedup_messages(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicate the messages as a stream; return each id's first landing."""
    out = new_work_dir(spark, "stream-dedup")
    dedup_stream(_messages_stream(spark, base), out, out + "-checkpoint")
    rows = batches.read_all_batches(spark, out, "rows", MESSAGES)
    return rows.select("message_id", "received_at", "ingested_at", "verdict", "subject")


def stream_misused_accounts(spark: SparkSession, base: str, gap_seconds: int = 3_600) -> DataFrame:
    """Bursts of malicious mail from listed senders, found as the messages stream in."""
    out = new_work_dir(spark, "stream-suspects")
    brs.suspect_stream(_messages_stream(spark, base), _direct_lists_root(spark, base),
                       Tables(spark, base).tiers, out, out + "-checkpoint")
    return brs.bursts(batches.read_all_batches(spark, out, "rows", brs.SUSPECT), gap_seconds)


def stream_sync(spark: SparkSession, base: str) -> DataFrame:
    """Sync the report mailbox as a stream; return the newest published lists."""
    root = new_work_dir(spark, "stream-sync")
    mail = batches.stream_table_at(spark, table_path(base, "report_mail"), REPORT_MAIL)
    sync_stream(mail, Tables(spark, base).tiers, root, root + "-checkpoint")
    return pub.read_lists(spark, root)
