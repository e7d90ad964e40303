"""Jobs over the mail to classify: ``(spark, tables_dir) -> DataFrame``.

All of them start from the same plan: the lists built from the account
tables, and one salted left join of the messages to them.  Reports are
aggregations over the labelled rows; each aggregates map-side first, so a
sender or domain holding a large share of the mail reduces to one row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardtier.config import LATE_AFTER_SECONDS
from cardtier.functions.addresses import email_domain
from cardtier.functions.time import utc_date, utc_hour
from cardtier.jobs import accounts as account_jobs
from cardtier.operators import publish as pub
from cardtier.operators import triage as tri
from cardtier.operators.joins import HOT_KEY_ROWS
from cardtier.plans import history
from cardtier.session import new_work_dir
from cardtier.sources.mail import read_report_mail
from cardtier.sources.tables import Tables


def triage_frame(spark: SparkSession, base: str, keep: list[str] | None = None,
                 hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Triage of the folder's messages against the lists built from its account tables."""
    t = Tables(spark, base)
    lists = account_jobs.build_lists_direct(spark, base)
    return tri.triage(t.messages, lists, t.tiers, lists_resolved=True, keep=keep, hot_rows=hot_rows)


def triage_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message row with its sender's tier, banner, flags and classification."""
    return triage_frame(spark, base)


# Each lower tier's rule demands that the sender be in no higher list.  Resolving priority on the lists gives exactly
# that, so the rules read the same labelled rows as triage_messages.

def rule_full(spark: SparkSession, base: str) -> DataFrame:
    """Whether the full tier's detection rule fires, per message row."""
    return tri.rule_fired(triage_frame(spark, base), "full")


def rule_digital(spark: SparkSession, base: str) -> DataFrame:
    """Whether the digital tier's rule fires: in digital, not in full."""
    return tri.rule_fired(triage_frame(spark, base), "digital")


def rule_limited(spark: SparkSession, base: str) -> DataFrame:
    """Whether the limited tier's rule fires: in limited, in neither higher list."""
    return tri.rule_fired(triage_frame(spark, base), "limited")


def attach_banner(spark: SparkSession, base: str) -> DataFrame:
    """The firing tier rule's name, banner title and body per message row."""
    return tri.attach_banner(triage_frame(spark, base))


def auto_benign(spark: SparkSession, base: str) -> DataFrame:
    """Whether the patron automation classifies the message row Benign."""
    return tri.auto_benign(triage_frame(spark, base))


def auto_malicious(spark: SparkSession, base: str) -> DataFrame:
    """Whether the quarantine automation classifies the message row Malicious."""
    return tri.auto_malicious(triage_frame(spark, base))


def any_flagged_rule(spark: SparkSession, base: str) -> DataFrame:
    """Whether a rule already flagged on arrival is one of the tier rules."""
    t = Tables(spark, base)
    return tri.flagged_on_arrival(t.messages, t.tiers)


def inbound_only(spark: SparkSession, base: str) -> DataFrame:
    """Inbound message rows with the sender address as stored."""
    return tri.inbound_only(Tables(spark, base).messages)


def sender_in_list(spark: SparkSession, base: str) -> DataFrame:
    """One row per message row and per tier set holding its sender, any direction."""
    t = Tables(spark, base)
    return tri.sender_in_list(t.messages, account_jobs.distinct_addresses(spark, base))


def sender_not_in_list(spark: SparkSession, base: str) -> DataFrame:
    """Inbound message rows whose sender is in no list: what the quarantine rule can act on."""
    t = Tables(spark, base)
    return tri.sender_not_in_list(t.messages, account_jobs.build_lists_direct(spark, base))


def benign_override_audit(spark: SparkSession, base: str) -> DataFrame:
    """Inbound mail the model called malicious but the patron automation cleared."""
    tr = triage_frame(spark, base)
    return (tr.where((F.col("classification") == "Benign") & (F.col("verdict") == "malicious"))
            .select("message_id", "received_at", "sender_email", "tier", "verdict"))


def case_mismatch_senders(spark: SparkSession, base: str) -> DataFrame:
    """Listed inbound senders an exact, case-sensitive list match would miss.

    Lists hold normalised addresses and normalisation is idempotent, so the
    raw value is itself listed exactly when it equals its normal form; no
    second join is needed.
    """
    tr = triage_frame(spark, base, keep=["sender_raw"])
    return (tr.where(F.col("is_inbound") & F.col("tier").isNotNull()
                     & ~F.col("sender_raw").eqNullSafe(F.col("sender_email")))
            .select("message_id", "sender_raw", "sender_email", "tier"))


def _with_tier(spark: SparkSession, base: str, senders: DataFrame) -> DataFrame:
    """Add the ``tier`` of each row's sender; ``senders`` is aggregated, so no sender is hot."""
    lists = account_jobs.build_lists_direct(spark, base)
    return senders.join(lists.select(F.col("email").alias("sender_email"), "tier"), "sender_email", "left")


def hourly_inbound_volume(spark: SparkSession, base: str) -> DataFrame:
    """Inbound mail per UTC hour: total, from listed senders, classified Malicious."""
    t = Tables(spark, base)
    suspect = (F.col("verdict") == "malicious") & ~tri.any_flagged(F.col("incoming_rules"), tri.rule_names(t.tiers))
    senders = (tri.prepare_messages(t.messages).where("is_inbound")
               .groupBy(utc_hour("received_at").alias("hour"), "sender_email")
               .agg(F.count(F.lit(1)).alias("messages"), F.count_if(suspect).alias("suspect")))
    listed = F.col("tier").isNotNull()
    return _with_tier(spark, base, senders).groupBy("hour").agg(
        F.sum("messages").alias("inbound"),
        F.sum(F.when(listed, F.col("messages")).otherwise(0)).alias("listed"),
        F.sum(F.when(listed, 0).otherwise(F.col("suspect"))).alias("malicious"))


def _inbound_senders(spark: SparkSession, base: str) -> GroupedData:
    """Inbound messages with a sender, grouped by it."""
    messages = tri.prepare_messages(Tables(spark, base).messages)
    return messages.where(F.col("is_inbound") & F.col("sender_email").isNotNull()).groupBy("sender_email")


def sender_domain_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per sender domain: inbound volume, listed share and model-malicious count."""
    senders = _inbound_senders(spark, base).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("verdict") == "malicious").alias("malicious_verdicts"))
    out = _with_tier(spark, base, senders).groupBy(email_domain("sender_email").alias("domain")).agg(
        F.sum("messages").alias("messages"),
        F.sum(F.when(F.col("tier").isNotNull(), F.col("messages")).otherwise(0)).alias("listed"),
        F.sum("malicious_verdicts").alias("malicious_verdicts"))
    return out.withColumn("listed_share", F.col("listed") / F.col("messages"))


def listed_sender_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per listed sender: distinct messages and first / last receipt."""
    tr = tri.first_landing(triage_frame(spark, base, keep=["ingested_at"])
                           .where(F.col("is_inbound") & F.col("tier").isNotNull())
                           .select("message_id", "ingested_at", "received_at", "sender_email", "tier"))
    return tr.groupBy("sender_email", "tier").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def top_senders(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest inbound senders (a top-k report: the limit is the feature)."""
    counts = _inbound_senders(spark, base).agg(F.count(F.lit(1)).alias("messages"))
    top = _with_tier(spark, base, counts.orderBy(F.desc("messages"), F.asc("sender_email")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("sender_email")))
    return top.select(rank.cast("int").alias("rank"), "sender_email", "messages", "tier")


def approx_daily_unique_senders(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct inbound senders per UTC day."""
    m = tri.prepare_messages(Tables(spark, base).messages)
    m = m.where(F.col("is_inbound") & F.col("sender_raw").isNotNull())
    return m.groupBy(utc_date("received_at").alias("day")).agg(
        F.approx_count_distinct("sender_email", rsd).cast("double").alias("senders"))


def late_messages(spark: SparkSession, base: str, lag_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Messages that landed more than ``lag_seconds`` after they were received."""
    m = Tables(spark, base).messages
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("received_at")
    return (m.where(lag_us > F.lit(lag_seconds * 1_000_000))
            .select("message_id", "received_at", "ingested_at",
                    F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds")))


def quarantine_rows(triaged: DataFrame) -> DataFrame:
    """Malicious rows, one per message id, with the incoming rule names."""
    malicious = triaged.where(F.col("classification") == "Malicious").select(
        "message_id", "ingested_at", "received_at", "sender_email", "verdict", "incoming_rules")
    return (tri.first_landing(malicious)
            .select("message_id", "received_at", "sender_email", "verdict",
                    F.col("incoming_rules").alias("flagged_rules")))


def append_new(df: DataFrame, path: str, key: str) -> None:
    """Append rows whose ``key`` is not yet in the table at ``path``."""
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(path).select(key)
        df = df.join(existing, key, "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    df.write.mode("append").parquet(path)


def quarantine_queue(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Quarantined messages appended to the review table at ``path`` without duplicates.

    Without a path, the table is a new one.
    """
    tr = triage_frame(spark, base, keep=["incoming_rules", "ingested_at"])
    path = path or new_work_dir(spark, "quarantine-queue")
    append_new(quarantine_rows(tr), path, "message_id")
    return spark.read.parquet(path)


def append_review_run(rows: DataFrame, root: str, run_date: str) -> None:
    """Add a day's quarantined messages to the lasting review table under ``root``.

    ``rows`` are the day's malicious message rows.  Only ids that no earlier run
    added are written, as the table's version ``run_date``.  A version is written
    once, so running a date again adds nothing and earlier rows never change.
    """
    spark = rows.sparkSession
    done = pub.complete_versions(spark, root)
    fresh = quarantine_rows(rows)
    if done:
        known = spark.read.parquet(*[f"{attempt}/rows" for _, attempt in done]).select("message_id")
        fresh = fresh.join(known, "message_id", "left_anti")
    pub.publish_snapshot(spark, root, run_date, {"rows": fresh.withColumn("run_date", F.lit(run_date).cast("date"))}, dict(done))


def quarantine_review_runs(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The review table after one run for each date on which messages landed.

    Without a ``root``, the table is a new one.
    """
    root = root or new_work_dir(spark, "quarantine-reviews")
    held = new_work_dir(spark, "quarantined")
    malicious = triage_frame(spark, base, keep=["incoming_rules", "ingested_at"]).where("classification = 'Malicious'")
    malicious.withColumn("landed", utc_date("ingested_at").cast("string")).write.partitionBy("landed").parquet(held)
    schema = malicious.schema.add("landed", "string")
    rows = spark.read.schema(schema).parquet(held)
    for day in sorted(r["landed"] for r in rows.select("landed").distinct().collect()):  # as many as there are dates
        append_review_run(rows.where(F.col("landed") == day), root, day)
    attempts = [f"{attempt}/rows" for _, attempt in pub.complete_versions(spark, root)]
    if not attempts:
        return quarantine_rows(rows).withColumn("run_date", F.lit(None).cast("date"))
    return spark.read.parquet(*attempts)


def _as_received(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    replay = history.replay(read_report_mail(spark, base), t.tiers)
    return tri.triage_as_received(t.messages, replay.periods(), replay.nights, t.tiers)


def triage_as_received(spark: SparkSession, base: str) -> DataFrame:
    """Every message row as triaged by the lists in force when it was received: the banner that staff saw."""
    return _as_received(spark, base).drop("ingested_at")


def quarantine_release(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined mail whose sender the lists of the time lacked, though it is a listed patron: to be released."""
    return tri.quarantine_release(_as_received(spark, base), account_jobs.build_lists_direct(spark, base))
