"""Report-mail operators: routing by subject, choosing, cleaning, status.

Routing compares each subject with the configured tier subjects through
literal column expressions (the tier settings are a bounded config table),
so it needs no join.  Choosing the latest report is an aggregation on
``(tier, seq)`` only; payloads are decoded just for the chosen messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtier.config import STAFF_DOMAIN
from cardtier.functions.addresses import has_at_sign, is_list_address, is_staff, normalize_address
from cardtier.sources.tables import collect_config


def tier_settings(tiers: DataFrame) -> list:
    """Tier rows (tier, priority, subject, ...) ordered by priority."""
    return collect_config(tiers, "priority")


def route_by_subject(envelopes: DataFrame, tier_rows: list) -> DataFrame:
    """One row per (message, tier) whose subject contains the tier's subject.

    Case-insensitive substring match; a message may match several tiers or
    none, and a missing subject matches nothing.
    """
    subject = F.lower(F.col("subject"))
    hits = [F.when(subject.contains(F.lower(F.lit(r["subject"]))),
                   F.struct(F.lit(r["tier"]).alias("tier"), F.lit(r["priority"]).alias("priority")))
            for r in tier_rows]
    matched = F.array_compact(F.array(*hits)) if hits else F.array()
    return (envelopes.select("*", F.explode(matched).alias("_m"))
            .select(*envelopes.columns, F.col("_m.tier").alias("tier"), F.col("_m.priority").alias("priority")))


def latest_per_tier(routed: DataFrame) -> DataFrame:
    """``tier, seq, received_at, matched``: the latest matching message per tier."""
    return (routed.groupBy("tier").agg(
        F.max(F.struct("seq", "received_at")).alias("_last"),
        F.count(F.lit(1)).alias("matched"))
        .select("tier", F.col("_last.seq").alias("seq"), F.col("_last.received_at").alias("received_at"),
                "matched"))


def report_status(seq: Column, has_csv: Column, chars: Column) -> Column:
    """``no_message``, ``no_csv``, ``empty_csv`` or ``ok`` for a chosen report."""
    return (F.when(seq.isNull(), F.lit("no_message"))
            .when(~F.coalesce(has_csv, F.lit(False)), F.lit("no_csv"))
            .when(F.coalesce(chars, F.lit(0)) == 0, F.lit("empty_csv"))
            .otherwise(F.lit("ok")))


def clean_values(values: DataFrame, domain: str = STAFF_DOMAIN) -> DataFrame:
    """Add ``email`` (normalised), ``keep`` and ``staff`` flags to CSV values."""
    norm = normalize_address("value")
    return values.withColumn("email", norm) \
                 .withColumn("staff", has_at_sign("email") & is_staff("email", domain)) \
                 .withColumn("keep", is_list_address("email", domain))


def fill_missing(tier_rows_df: DataFrame, status: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``tier, status, email`` with a null-address row for every empty tier."""
    sizes = cleaned.groupBy("tier").agg(F.count(F.lit(1)).alias("_n"))
    empty = (tier_rows_df.select("tier").join(sizes, "tier", "left")
             .where(F.col("_n").isNull()).select("tier", F.lit(None).cast("string").alias("email")))
    rows = cleaned.select("tier", "email").unionByName(empty)
    return rows.join(status.select("tier", "status"), "tier").select("tier", "status", "email")
