"""The nightly sync: report mail -> cleaned tier sets -> disjoint lists.

Plan per run:

1. Parse the header block of each pending message (``mapInArrow``) and
   route by subject; mail consumed by earlier runs is left out first.
2. Choose each tier's latest match: an aggregation on ``(tier, seq)`` only.
3. Fetch the chosen messages with a ``seq IN (...)`` filter (at most one
   per tier) that reaches the parquet scan, and decode only those
   attachments.
4. Clean the CSV values with column expressions, de-duplicate, resolve
   priority with one aggregation keyed by address.
5. Publish lists, metrics, cleaned sets and consumed messages as one
   snapshot, unless a chosen attachment is not valid UTF-8, in which case
   the run fails and publishes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtier.config import STAFF_DOMAIN
from cardtier.operators import publish as pub
from cardtier.operators import reports as rep
from cardtier.operators.lists import resolve_priority
from cardtier.session import work_root
from cardtier.sources import mail as mail_src
from cardtier.sources.landed_csv import read_landed_csv

METRICS = T.StructType([
    T.StructField("tier", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reports_found", T.LongType()),
    T.StructField("attachment_name", T.StringType()),
    T.StructField("attachment_bytes", T.LongType()),
    T.StructField("staff_filtered", T.LongType()),
    T.StructField("cleaned", T.LongType()),
    T.StructField("published", T.LongType()),
])

CONSUMED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])


@dataclass
class SyncRun:
    """Lazy results of one sync run over a set of pending messages."""

    routed: DataFrame      # seq, received_at, subject, ..., tier, priority
    chosen: DataFrame      # tier, seq, received_at, matched (every configured tier)
    parts: DataFrame       # first CSV part facts of the chosen messages
    values: DataFrame      # tier, priority, seq, record_no, value, email, keep, staff
    cleaned: DataFrame     # tier, priority, email (distinct, before priority)
    lists: DataFrame       # tier, priority, email (disjoint)
    metrics: DataFrame     # one row per configured tier
    consumed: DataFrame    # seq, received_at of every matched message
    status: DataFrame      # tier, status

    def failed(self) -> bool:
        """True when a chosen attachment is not valid UTF-8 (checks <= one row per tier)."""
        bad = self.parts.where(F.col("has_csv") & ~F.col("valid_utf8"))
        return bad.limit(1).count() > 0


def fetch_messages(mail: DataFrame, seqs: list[int]) -> DataFrame:
    """The raw messages with the given ``seq`` values.

    ``seqs`` is bounded (one chosen report per tier, or per night and tier),
    so it becomes an ``IN`` filter that reaches the parquet scan: row groups
    whose ``seq`` range holds none of them are skipped, and the large
    ``content`` column is read only where needed.
    """
    return mail.where(F.col("seq").isin(seqs)) if seqs else mail.where(F.lit(False))


def plan_sync(mail: DataFrame, tiers: DataFrame, domain: str = STAFF_DOMAIN,
              already_consumed: DataFrame | None = None,
              previous_cleaned: DataFrame | None = None,
              trusted: Column | None = None) -> SyncRun:
    """Build the lazy plan of one run over ``mail`` (``seq, received_at, content``).

    ``previous_cleaned`` (``tier, priority, email``), when given, stands in
    for every tier whose status is not ``ok``: the keep-previous policy.
    ``trusted`` is an optional predicate over the envelope columns
    (``subject, from_address, date_header, ...``); messages failing it are
    neither chosen nor consumed, so only trusted senders can replace a list.
    """
    tier_rows = rep.tier_settings(tiers)
    config = tiers.select("tier", "priority")
    # Matched messages are few; checkpointing them keeps later actions from
    # parsing every header again.
    work_root(mail.sparkSession)
    env = mail_src.envelopes(mail, already_consumed)
    if trusted is not None:
        env = env.where(F.coalesce(trusted, F.lit(False)))
    routed = rep.route_by_subject(env, tier_rows).checkpoint(eager=True)
    latest = rep.latest_per_tier(routed)
    chosen = (config.join(latest, "tier", "left")
              .select("tier", "priority", "seq", "received_at",
                      F.coalesce("matched", F.lit(0)).cast("long").alias("matched")))
    chosen_mail = fetch_messages(mail, [r["seq"] for r in latest.select("seq").distinct().collect()])
    parts = mail_src.csv_parts(chosen_mail).checkpoint(eager=True)
    tier_of_seq = F.broadcast(chosen.where(F.col("seq").isNotNull()).select("seq", "tier", "priority"))
    values = rep.clean_values(mail_src.csv_records(chosen_mail).join(tier_of_seq, "seq"), domain)
    cleaned = values.where("keep").select("tier", "priority", "email").distinct()
    facts = chosen.join(parts, "seq", "left")
    status = facts.select("tier", rep.report_status(F.col("seq"), F.col("has_csv"), F.col("chars")).alias("status"))
    if previous_cleaned is not None:
        unusable = F.broadcast(status.where(F.col("status") != "ok").select("tier"))
        kept = previous_cleaned.select("tier", "priority", "email").join(unusable, "tier", "left_semi")
        cleaned = cleaned.unionByName(kept)
    lists = resolve_priority(cleaned.select("priority", "email"), tiers)

    staff = values.groupBy("tier").agg(F.count_if("staff").alias("staff_filtered"))
    n_clean = cleaned.groupBy("tier").agg(F.count(F.lit(1)).alias("cleaned"))
    n_pub = lists.groupBy("tier").agg(F.count(F.lit(1)).alias("published"))
    zero = F.lit(0).cast("long")
    metrics = (facts.join(status, "tier").join(staff, "tier", "left").join(n_clean, "tier", "left")
               .join(n_pub, "tier", "left")
               .select("tier", "status",
                       F.col("matched").alias("reports_found"),
                       F.col("filename").alias("attachment_name"),
                       F.col("payload_bytes").alias("attachment_bytes"),
                       F.coalesce("staff_filtered", zero).alias("staff_filtered"),
                       F.coalesce("cleaned", zero).alias("cleaned"),
                       F.coalesce("published", zero).alias("published")))
    consumed = routed.select("seq", "received_at").distinct()
    return SyncRun(routed, chosen, parts, values, cleaned, lists, metrics, consumed, status)


def consumed_so_far(spark: SparkSession, root: str, done: dict[str, str] | None = None) -> DataFrame | None:
    """Messages consumed by every complete snapshot under ``root`` (None before the first)."""
    done = dict(pub.complete_versions(spark, root)) if done is None else done
    attempts = list(done.values())
    if not attempts:
        return None
    return spark.read.schema(CONSUMED).parquet(*[f"{a}/consumed" for a in attempts])


ON_MISSING = ("empty", "keep", "fail")


def run_sync(spark: SparkSession, mail: DataFrame, tiers: DataFrame, root: str, version: str,
             domain: str = STAFF_DOMAIN, on_missing: str = "empty", done: dict[str, str] | None = None) -> str | None:
    """Run one sync and publish it as snapshot ``version`` under ``root``.

    Mail consumed by earlier snapshots under ``root`` is left out, as if it
    had been deleted after those runs.  A tier without a usable report (no
    message, no CSV, empty CSV) is published empty (``on_missing="empty"``),
    keeps its cleaned set from the newest snapshot (``"keep"``), or fails
    the run (``"fail"``).  Returns the snapshot attempt folder, or None when
    the run failed (then nothing is written and the previous snapshot stays
    the newest).  A version that is already complete is returned as it is.
    ``done`` may pass the complete versions when the caller has just read them.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    done = dict(pub.complete_versions(spark, root)) if done is None else done
    if version in done:
        return done[version]
    previous = None
    if on_missing == "keep" and done:
        previous = pub.read_part(spark, done[max(done)], "cleaned", pub.LISTS)
    run = plan_sync(mail, tiers, domain, consumed_so_far(spark, root, done), previous)
    if run.failed():
        return None
    if on_missing == "fail" and run.status.where(F.col("status") != "ok").limit(1).count() > 0:
        return None
    # Lists and metrics both read the decoded CSV values: keep them for the
    # run so attachments are parsed once.  Lost blocks are recomputed.
    run.values.persist()
    try:
        return pub.publish_snapshot(spark, root, version, {
            "lists": run.lists,
            "metrics": run.metrics.select([F.col(f.name).cast(f.dataType) for f in METRICS.fields]),
            "consumed": run.consumed,
            "cleaned": run.cleaned,
        }, done)
    finally:
        run.values.unpersist()


def sync_landed(spark: SparkSession, folder: str, tiers: DataFrame, root: str, version: str,
                domain: str = STAFF_DOMAIN) -> str:
    """Publish the lists of report files that landed in ``folder`` as snapshot ``version``.

    For reports too large for one mail message.  A tier's files are those below
    ``tier=<name>``; its set is their union, empty without a file.  A file that is
    not valid UTF-8 fails the whole run, and nothing is published.
    """
    values = read_landed_csv(spark, folder)
    named = values.select(F.regexp_extract("file", "/tier=([^/]*)/", 1).alias("tier"), "value")
    cleaned = (rep.clean_values(named, domain).where("keep").join(tiers.select("tier", "priority"), "tier")
               .select("tier", "priority", "email").distinct())
    return pub.publish_snapshot(spark, root, version, {
        "lists": resolve_priority(cleaned.select("priority", "email"), tiers), "cleaned": cleaned})


@dataclass
class RunRecord:
    """What one run left behind."""

    run: int
    failed: bool
    in_force: int | None  # the run whose lists are in force after it
    attempt: str | None   # where these lists are


def sync_runs(mail: DataFrame, tiers: DataFrame, root: str, on_missing: str = "empty") -> list[RunRecord]:
    """Sync a mailbox run by run, as scheduled runs would have, and record each.

    ``mail`` says in ``run`` before which run a message arrived.  A run sees the
    mail of its own and of all runs since the last successful one.  If it fails, it
    publishes and consumes nothing, and the next run sees its mail again.
    """
    spark, records = mail.sparkSession, []
    in_force, attempt = None, None
    for run in sorted(r["run"] for r in mail.select("run").distinct().collect()):  # one row for each run
        pending = mail.where(F.col("run") <= run)
        if in_force is not None:
            pending = pending.where(F.col("run") > in_force)
        done = run_sync(spark, pending.drop("run"), tiers, root, pub.version_name(run), on_missing=on_missing)
        if done is not None:
            in_force, attempt = run, done
        records.append(RunRecord(run, done is None, in_force, attempt))
    return records


def lists_after_failures(mail: DataFrame, tiers: DataFrame, root: str) -> DataFrame:
    """``run, snapshot_run, tier, priority, email``: the lists still in force after each failed run."""
    spark = mail.sparkSession
    out = spark.createDataFrame([], "run int, snapshot_run int, tier string, priority int, email string")
    for record in sync_runs(mail, tiers, root):
        if record.failed and record.attempt is not None:
            lists = pub.read_part(spark, record.attempt, "lists", pub.LISTS)
            out = out.union(lists.select(F.lit(record.run), F.lit(record.in_force), "tier", "priority", "email"))
    return out


def lists_of_runs(mail: DataFrame, tiers: DataFrame, root: str, on_missing: str) -> DataFrame:
    """``run, tier, priority, email``: what each successful run published."""
    spark = mail.sparkSession
    out = spark.createDataFrame([], "run int, tier string, priority int, email string")
    for record in sync_runs(mail, tiers, root, on_missing):
        if not record.failed:
            out = out.union(pub.read_part(spark, record.attempt, "lists", pub.LISTS).select(F.lit(record.run), "tier", "priority", "email"))
    return out
