"""Replay of the nightly syncs over a whole mailbox.

Each night d runs at ``d 23:30 UTC`` over the report mail received before
then that no earlier successful run consumed.  The replay needs no loop over
nights:

* For tier t and night d let L(t, d) be the latest matching message received
  before the cutoff.  A run fails exactly when some L(t, d) has a CSV part
  that is not valid UTF-8: such a message is chosen by every run that sees
  it until a newer report supersedes it, so no successful run can have
  consumed it.  Failure therefore needs no knowledge of earlier runs.
* The window of night d starts at the cutoff of the last successful night
  before it (a forward fill over nights); L(t, d) is pending when it was
  received at or after that start, else the tier has no message.

The per-night facts form a grid of nights x tiers (calendar and
configuration sized).  Only the cleaned address sets are data-sized: each
chosen attachment is parsed once, and priority is resolved per
(night, address) with one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardtier.config import STAFF_DOMAIN, SYNC_TIME
from cardtier.functions.time import utc_date, utc_instant
from cardtier.operators import reports as rep
from cardtier.plans.sync import fetch_messages
from cardtier.session import work_root
from cardtier.sources import mail as mail_src


@dataclass
class Replay:
    grid: DataFrame       # night, tier, priority, failed, status, seq, source_night, keep_seq
    cleaned: DataFrame    # seq, email: cleaned set of every chosen attachment
    nights: DataFrame     # night, failed, source_night

    def published(self) -> DataFrame:
        """``source_night, tier, priority, email``: the lists that each successful run published."""
        inputs = (self.grid.where(~F.col("failed") & (F.col("status") == "ok"))
                  .select(F.col("night").alias("source_night"), "tier", "priority", "seq"))
        return _resolve(self.cleaned.join(F.broadcast(inputs), "seq"), "source_night")

    def periods(self) -> DataFrame:
        """``email, tier, from_night, until_night``: each unbroken stay of an address on a list.

        ``until_night`` is the night whose run took the address off the list, null
        if it is still there.  A failed run changes no list and breaks no stay.
        """
        # One row for each successful night, numbered without gaps.
        runs = self.nights.where(~F.col("failed")).select("night", F.row_number().over(Window.orderBy("night")).alias("run"))
        rows = self.published().join(F.broadcast(runs.withColumnRenamed("night", "source_night")), "source_night")
        in_turn = F.row_number().over(Window.partitionBy("email", "tier").orderBy("run"))
        stays = (rows.select("email", "tier", "run", (F.col("run") - in_turn).alias("stay"))
                 .groupBy("email", "tier", "stay").agg(F.min("run").alias("first"), (F.max("run") + 1).alias("next")))
        return (stays.join(F.broadcast(runs.toDF("from_night", "first")), "first")
                .join(F.broadcast(runs.toDF("until_night", "next")), "next", "left")
                .select("email", "tier", "from_night", "until_night"))

    def lists(self, policy: str = "clear") -> DataFrame:
        """``night, tier, priority, email``: the lists in force after each night's run."""
        if policy == "clear":
            return (self.nights.where(F.col("source_night").isNotNull())
                    .select("night", "source_night")
                    .join(self.published(), "source_night")
                    .select("night", "tier", "priority", "email"))
        if policy == "keep":
            inputs = self.grid.where(F.col("keep_seq").isNotNull()) \
                              .select("night", "tier", "priority", F.col("keep_seq").alias("seq"))
            return _resolve(self.cleaned.join(F.broadcast(inputs), "seq"), "night") \
                .select("night", "tier", "priority", "email")
        raise ValueError(f"unknown policy {policy!r}")

    def sizes(self, policy: str = "clear") -> DataFrame:
        """``night, tier, status, failed, published`` for every night and tier."""
        counts = self.lists(policy).groupBy("night", "tier").agg(F.count(F.lit(1)).alias("published"))
        return (self.grid.join(counts, ["night", "tier"], "left")
                .select("night", "tier", F.when(~F.col("failed"), F.col("status")).alias("status"), "failed",
                        F.coalesce("published", F.lit(0)).cast("long").alias("published")))


def _resolve(rows: DataFrame, night_col: str) -> DataFrame:
    best = rows.groupBy(night_col, "email").agg(F.min("priority").alias("priority"))
    names = rows.select("priority", "tier").distinct()
    return best.join(F.broadcast(names), "priority")


def _last_seen(value: Column, window) -> Column:
    return F.last(value, ignorenulls=True).over(window)


def replay(mail: DataFrame, tiers: DataFrame, domain: str = STAFF_DOMAIN,
           sync_time: tuple[int, int] = SYNC_TIME) -> Replay:
    """Plan the replay of every night between the first and last message."""
    spark = mail.sparkSession
    work_root(spark)
    hour, minute = sync_time
    tier_rows = rep.tier_settings(tiers)
    routed = (rep.route_by_subject(mail_src.envelopes(mail), tier_rows)
              .select("seq", "received_at", "tier", "priority").checkpoint(eager=True))

    day = utc_date("received_at")
    first_run = F.when(F.col("received_at") < utc_instant(day, hour, minute), day).otherwise(F.date_add(day, 1))
    per_run = (routed.groupBy(first_run.alias("night"), "tier")
               .agg(F.max(F.struct("seq", "received_at")).alias("newest")))

    bounds = mail.agg(F.min(utc_date("received_at")).alias("lo"), F.max(utc_date("received_at")).alias("hi"))
    tier_array = F.array(*[F.struct(F.lit(r["tier"]).alias("tier"), F.lit(r["priority"]).alias("priority"))
                           for r in tier_rows])
    # Calendar x configuration: one row per night and tier.
    grid = (bounds.select(F.explode(F.sequence("lo", "hi")).alias("night"))
            .select("night", F.explode(tier_array).alias("t"))
            .select("night", "t.tier", "t.priority")
            .join(per_run, ["night", "tier"], "left"))
    by_tier = Window.partitionBy("tier").orderBy("night").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("latest", _last_seen(F.col("newest"), by_tier)).drop("newest")

    # One candidate report per night and tier at most: calendar x configuration.
    candidates = [r["seq"] for r in grid.select(F.col("latest.seq").alias("seq"))
                  .where("seq is not null").distinct().collect()]
    chosen_mail = fetch_messages(mail, candidates)
    parts = mail_src.csv_parts(chosen_mail).checkpoint(eager=True)
    grid = grid.join(parts.select(F.col("seq").alias("_s"), "has_csv", "valid_utf8", "chars"),
                     F.col("latest.seq") == F.col("_s"), "left").drop("_s")

    bad = F.coalesce(F.col("has_csv") & ~F.col("valid_utf8"), F.lit(False))
    cutoff = utc_instant("night", hour, minute)
    ordered = Window.orderBy("night")
    nights = (grid.groupBy("night").agg(F.max(bad).alias("failed"))
              .withColumn("start", _last_seen(F.when(~F.col("failed"), cutoff),
                                              ordered.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("source_night", _last_seen(F.when(~F.col("failed"), F.col("night")),
                                                     ordered.rowsBetween(Window.unboundedPreceding, 0))))
    grid = grid.join(nights, "night")
    pending = F.col("latest").isNotNull() & (F.col("start").isNull() | (F.col("latest.received_at") >= F.col("start")))
    seq = F.when(pending, F.col("latest.seq"))
    status = rep.report_status(seq, F.col("has_csv"), F.col("chars"))
    grid = grid.select("night", "tier", "priority", "failed", "source_night",
                       status.alias("status"), seq.alias("seq"))
    ok_seq = F.when(~F.col("failed") & (F.col("status") == "ok"), F.col("seq"))
    grid = grid.withColumn("keep_seq", _last_seen(ok_seq, by_tier))

    cleaned = (rep.clean_values(mail_src.csv_records(chosen_mail), domain)
               .where("keep").select("seq", "email").distinct())
    return Replay(grid, cleaned, nights.select("night", "failed", "source_night"))


def list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Addresses added, removed or moved between two sets of lists."""
    a = before.select("email", F.col("tier").alias("tier_before"))
    b = after.select("email", F.col("tier").alias("tier_after"))
    both = a.join(b, "email", "full_outer").where(~F.col("tier_before").eqNullSafe(F.col("tier_after")))
    change = (F.when(F.col("tier_before").isNull(), F.lit("added"))
              .when(F.col("tier_after").isNull(), F.lit("removed")).otherwise(F.lit("moved")))
    return both.select("email", "tier_before", "tier_after", change.alias("change"))


def delivery_audit(mail: DataFrame, tiers: DataFrame, sync_time: tuple[int, int] = SYNC_TIME,
                   night_starts: int = 12) -> DataFrame:
    """Per night (noon to noon, UTC) and tier: copies, on time, with CSV, forwarded, last seq."""
    hour, minute = sync_time
    tier_rows = rep.tier_settings(tiers)
    work_root(mail.sparkSession)
    env = mail_src.envelopes(mail).checkpoint(eager=True)
    day = utc_date("received_at")
    night = F.when(F.col("received_at") < utc_instant(day, night_starts, 0), F.date_sub(day, 1)).otherwise(day)
    routed = rep.route_by_subject(env, tier_rows).withColumn("night", night)
    # Every message is looked at where it is read: picking the routed ones first would shuffle whole messages.
    routed = routed.join(mail_src.csv_flags(mail), "seq", "left")
    counts = routed.groupBy("night", "tier").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("received_at") <= utc_instant("night", hour, minute)).alias("on_time"),
        F.count_if(F.coalesce("has_csv", F.lit(False))).alias("with_csv"),
        F.count_if(F.lower(F.col("subject")).startswith("fwd:")).alias("forwarded"),
        F.max("seq").alias("last_seq"))
    all_nights = env.select(night.alias("night")).agg(F.min("night").alias("lo"), F.max("night").alias("hi"))
    tier_array = F.array(*[F.lit(r["tier"]) for r in tier_rows])
    grid = (all_nights.select(F.explode(F.sequence("lo", "hi")).alias("night"))
            .select("night", F.explode(tier_array).alias("tier")))
    zero = F.lit(0).cast("long")
    return (grid.join(counts, ["night", "tier"], "left")
            .select("night", "tier",
                    F.coalesce("copies", zero).alias("copies"), F.coalesce("on_time", zero).alias("on_time"),
                    F.coalesce("with_csv", zero).alias("with_csv"), F.coalesce("forwarded", zero).alias("forwarded"),
                    "last_seq"))
