"""Jobs over the report mailbox: ``(spark, tables_dir) -> DataFrame``.

Jobs that publish or quarantine write below the session's checkpoint
folder, into a folder made fresh for the call, and return what they wrote
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardtier.config import STAFF_DOMAIN
from cardtier.jobs import accounts as account_jobs
from cardtier.operators import publish as pub
from cardtier.operators import reports as rep
from cardtier.plans import history
from cardtier.plans import sync as sync_plan
from cardtier.session import new_work_dir, work_root
from cardtier.sources import mail as mail_src
from cardtier.sources.tables import Tables


def _mail(spark: SparkSession, base: str) -> DataFrame:
    return mail_src.read_report_mail(spark, base)


def scan_mail(spark: SparkSession, base: str) -> DataFrame:
    """Each message's envelope: subject, From address, Date header and size."""
    return mail_src.envelopes(_mail(spark, base))


def mime_parts(spark: SparkSession, base: str) -> DataFrame:
    """Every leaf MIME part of every message, with its type, file name and decoded size."""
    return mail_src.mime_parts(_mail(spark, base))


def first_csv_part(spark: SparkSession, base: str) -> DataFrame:
    """Each message's first CSV attachment by type or file name (nulls when none)."""
    return mail_src.csv_parts(_mail(spark, base)).select(
        "seq", "has_csv", "filename", "content_type", "payload_bytes")


def _quarantine_invalid(spark: SparkSession, parts: DataFrame, purpose: str) -> str:
    """Write the seq of every CSV payload that is not valid UTF-8."""
    path = new_work_dir(spark, purpose)
    parts.where(F.col("has_csv") & ~F.col("valid_utf8")).select("seq").write.parquet(path)
    return path


def decode_report(spark: SparkSession, base: str) -> DataFrame:
    """UTF-8 validity, byte-order mark and length of each CSV attachment.

    Invalid payloads' seq values go to a quarantine table as well.
    """
    work_root(spark)
    parts = mail_src.csv_parts(_mail(spark, base)).where("has_csv").checkpoint(eager=True)
    _quarantine_invalid(spark, parts, "quarantine-payloads")
    return parts.select("seq", "valid_utf8", "has_bom",
                        F.when(F.col("valid_utf8"), F.col("chars")).alias("chars"))


def csv_first_column(spark: SparkSession, base: str) -> DataFrame:
    """Field 0 of every CSV record of every valid attachment; invalid ones quarantined."""
    path = new_work_dir(spark, "csv-records")  # each message is parsed once, for both results
    mail_src.checked_csv_records(_mail(spark, base)).write.parquet(path)
    rows = spark.read.parquet(path)
    rows.where(~F.col("valid")).select("seq").write.parquet(new_work_dir(spark, "quarantine-csv"))
    return rows.where("valid").drop("valid")


def route_by_subject(spark: SparkSession, base: str) -> DataFrame:
    """Messages matched to tiers by case-insensitive substring of the tier subject."""
    t = Tables(spark, base)
    env = mail_src.envelopes(_mail(spark, base))
    return rep.route_by_subject(env, rep.tier_settings(t.tiers)).select("seq", "tier")


def _plan(spark: SparkSession, base: str) -> sync_plan.SyncRun:
    return sync_plan.plan_sync(_mail(spark, base), Tables(spark, base).tiers)


def latest_report(spark: SparkSession, base: str) -> DataFrame:
    """Each tier's chosen report: latest match in mailbox order, no fallback."""
    run = _plan(spark, base)
    return (run.chosen.join(run.parts.select("seq", "has_csv"), "seq", "left")
            .select("tier", "seq", "received_at", "matched",
                    F.when(F.col("seq").isNotNull(), F.coalesce("has_csv", F.lit(False))).alias("has_csv")))


def fill_missing_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Every tier's cleaned set, with a null-address row for an empty tier.

    A run that fails on an invalid report has no sets, so it gives no rows.
    """
    run = _plan(spark, base)
    return rep.fill_missing(run.chosen, run.status, run.cleaned).where(F.lit(not run.failed()))


def report_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per tier: reports found and the chosen attachment's name and decoded size."""
    run = _plan(spark, base)
    return (run.chosen.join(run.parts, "seq", "left")
            .select("tier", F.col("matched").alias("reports_found"),
                    F.col("filename").alias("attachment_name"),
                    F.col("payload_bytes").alias("attachment_bytes")))


def _published(spark: SparkSession, base: str, root: str | None = None) -> tuple[str, str | None]:
    root = root or new_work_dir(spark, "lists")
    attempt = sync_plan.run_sync(spark, _mail(spark, base), Tables(spark, base).tiers, root,
                                 pub.version_name(1))
    return root, attempt


def sync_lists(spark: SparkSession, base: str) -> DataFrame:
    """Run the nightly sync over the whole mailbox and return the published lists."""
    root, _ = _published(spark, base)
    return pub.read_lists(spark, root)


def sync_run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per-tier metrics of the run, as stored with its snapshot."""
    root, attempt = _published(spark, base)
    return pub.read_part(spark, attempt, "metrics", sync_plan.METRICS)


def consumed_reports(spark: SparkSession, base: str) -> DataFrame:
    """Messages the run consumed, as stored with its snapshot."""
    root, attempt = _published(spark, base)
    return pub.read_part(spark, attempt, "consumed", sync_plan.CONSUMED)


def sync_lists_failed_run(spark: SparkSession, base: str) -> DataFrame:
    """The lists still in force after each failed run of a mailbox that was synced run by run."""
    tables = Tables(spark, base)
    return sync_plan.lists_after_failures(tables.run_mail, tables.tiers, new_work_dir(spark, "sync-runs"))


def publish_lists(spark: SparkSession, base: str) -> DataFrame:
    """Publish the synced lists as a new snapshot and read the newest back.

    Publishing the same input again under the same version is a no-op, so a
    retried job leaves one snapshot.
    """
    root, _ = _published(spark, base)
    _published(spark, base, root)
    return pub.read_lists(spark, root)


def list_payload_json(spark: SparkSession, base: str) -> DataFrame:
    """One upload document per tier: the synced addresses as a sorted JSON array."""
    return pub.list_payloads(sync_lists(spark, base), Tables(spark, base).tiers)


def sync_lists_keep_policy(spark: SparkSession, base: str) -> DataFrame:
    """The lists of each run of a mailbox when a tier without a usable report keeps its previous addresses."""
    tables = Tables(spark, base)
    return sync_plan.lists_of_runs(tables.run_mail, tables.tiers, new_work_dir(spark, "kept-lists"), "keep")


def write_report_csv(spark: SparkSession, base: str, path: str) -> None:
    """Write the per-tier extracts as report CSVs to the new folder ``path``."""
    names = [r["tier"] for r in rep.tier_settings(Tables(spark, base).tiers)]
    pub.export_report_csv(account_jobs.tier_extract(spark, base), names, path)


def export_report_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the per-tier extracts as report CSVs and read them back."""
    path = new_work_dir(spark, "report-csv")
    write_report_csv(spark, base, path)
    return pub.read_report_csv(spark, path)


def reconcile_routes(spark: SparkSession, base: str, domain: str = STAFF_DOMAIN) -> DataFrame:
    """Addresses whose tier differs between the direct and the mail route."""
    direct = account_jobs.build_lists_direct(spark, base).select("email", F.col("tier").alias("tier_direct"))
    mailed = sync_lists(spark, base).select("email", F.col("tier").alias("tier_mail"))
    both = direct.join(mailed, "email", "full_outer")
    return both.where(~F.col("tier_direct").eqNullSafe(F.col("tier_mail"))).select("email", "tier_direct", "tier_mail")


# ---- nightly replay ---------------------------------------------------------

def _replay(spark: SparkSession, base: str) -> history.Replay:
    return history.replay(_mail(spark, base), Tables(spark, base).tiers)


def nightly_list_history(spark: SparkSession, base: str) -> DataFrame:
    """Each night's published list sizes, as the nightly runs would have left them."""
    return _replay(spark, base).sizes("clear")


def list_membership_periods(spark: SparkSession, base: str) -> DataFrame:
    """Who was on which list from which night until which, one row for each unbroken stay."""
    return _replay(spark, base).periods()


def list_history_keep_mode(spark: SparkSession, base: str) -> DataFrame:
    """Nightly lists when a tier without a usable report keeps its previous set."""
    return _replay(spark, base).lists("keep").select("night", "tier", "email")


def list_changes(spark: SparkSession, base: str, night_a=None, night_b=None) -> DataFrame:
    """Addresses added, removed or moved between two nights (default: the last two)."""
    rp = _replay(spark, base)
    lists = rp.lists("clear")
    if night_a is None or night_b is None:
        ranked = rp.nights.select("night", F.row_number().over(Window.orderBy(F.desc("night"))).alias("r"))
        a = ranked.where("r = 2").select("night")
        b = ranked.where("r = 1").select("night")
    else:
        a = spark.createDataFrame([(night_a,)], "night date")
        b = spark.createDataFrame([(night_b,)], "night date")
    before = lists.join(F.broadcast(a), "night")
    after = lists.join(F.broadcast(b), "night")
    return history.list_changes(before, after)


def report_delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per noon-to-noon night and tier: copies, on-time copies, CSVs, forwards, last seq."""
    return history.delivery_audit(_mail(spark, base), Tables(spark, base).tiers)
