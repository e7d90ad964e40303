"""Tier lists: extraction, cleaning, set algebra and priority resolution.

The central operator is ``resolve_priority``: each address keeps only its
highest-priority tier (lowest priority number).  It is one ``min`` aggregation
keyed by address, so any number of tiers costs one shuffle, and the partial
aggregation keeps a heavily shared address from overloading a task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtier.config import ACTIVE_STATUSES, STAFF_DOMAIN
from cardtier.functions.addresses import (
    has_at_sign, is_blank_sql, is_list_address, is_staff, normalize_address, normalize_sql,
)
from cardtier.operators.accounts import assign_tier


def tier_candidates(accounts: DataFrame, registrations: DataFrame, tier_codes: DataFrame,
                    tiers: DataFrame, domain: str = STAFF_DOMAIN,
                    statuses: Iterable[int] = ACTIVE_STATUSES) -> DataFrame:
    """``account_id, code_id, tier, priority, email`` rows that pass the sync's cleaning.

    One row per qualifying account, before de-duplication.  Registrations are
    normalised and filtered before the join so rejected rows never shuffle.
    """
    regs = (registrations.select("account_id", normalize_address("email").alias("email"))
            .where(is_list_address("email", domain)))
    return (assign_tier(accounts, tier_codes, tiers, statuses)
            .join(regs, "account_id")
            .select("account_id", "code_id", "tier", "priority", "email"))


def distinct_addresses(candidates: DataFrame) -> DataFrame:
    """Each tier's cleaned address set: distinct ``tier, priority, email``."""
    return candidates.select("tier", "priority", "email").distinct()


def resolve_priority(tier_rows: DataFrame, tiers: DataFrame) -> DataFrame:
    """Keep each address in its lowest-priority-number tier only.

    ``tier_rows`` holds ``priority, email`` (repeats allowed).  The result
    has one row per address: ``tier, priority, email``.
    """
    best = tier_rows.groupBy("email").agg(F.min("priority").alias("priority"))
    names = tiers.select("tier", "priority")
    return best.join(names, "priority").select("tier", "priority", "email")


def build_lists(accounts: DataFrame, registrations: DataFrame, tier_codes: DataFrame,
                tiers: DataFrame, domain: str = STAFF_DOMAIN,
                statuses: Iterable[int] = ACTIVE_STATUSES) -> DataFrame:
    """Disjoint tier lists straight from the account tables.

    Plan: filter accounts and registrations, shuffle-join on account id,
    then one partial+final aggregation on the address.  No distinct step is
    needed first, since ``min`` ignores repeats.
    """
    cand = tier_candidates(accounts, registrations, tier_codes, tiers, domain, statuses)
    return resolve_priority(cand.select("priority", "email"), tiers)


def tier_extract(accounts: DataFrame, registrations: DataFrame, tier_codes: DataFrame,
                 tiers: DataFrame, domain: str = STAFF_DOMAIN,
                 statuses: Iterable[int] = ACTIVE_STATUSES) -> DataFrame:
    """The report query's per-tier extract (space trim, no '@' test).

    Tiers may overlap here; priority is resolved only by the sync.
    """
    regs = (registrations.where(~is_blank_sql("email"))
            .select("account_id", normalize_sql("email").alias("email"))
            .where(~is_staff("email", domain)))
    return (assign_tier(accounts, tier_codes, tiers, statuses)
            .join(regs, "account_id")
            .select("tier", "priority", "email")
            .distinct())


def memberships(distinct_sets: DataFrame) -> DataFrame:
    """Per address: the tiers holding it (``ts`` sorted by priority) and the best priority.

    Input is de-duplicated per (tier, address), so each group holds at most
    one entry per configured tier.
    """
    return distinct_sets.groupBy("email").agg(
        F.array_sort(F.collect_list(F.struct("priority", "tier"))).alias("ts"),
        F.min("priority").alias("best"),
    )


def list_union(distinct_sets: DataFrame, tier_names: list[str]) -> DataFrame:
    """Addresses in any of ``tier_names`` (no repeats)."""
    return distinct_sets.where(F.col("tier").isin(tier_names)).select("email").distinct()


def list_intersect(distinct_sets: DataFrame) -> DataFrame:
    """``tier, email`` for addresses that some higher tier also holds."""
    m = memberships(distinct_sets)
    return (m.select("email", "best", F.explode("ts").alias("t"))
            .where(F.col("t.priority") > F.col("best"))
            .select(F.col("t.tier").alias("tier"), "email"))


def list_except(distinct_sets: DataFrame, top_priority: int) -> DataFrame:
    """``tier, email`` of lower tiers after removing every higher tier's addresses."""
    m = memberships(distinct_sets)
    return (m.where(F.col("best") > F.lit(top_priority))
            .select(F.col("ts")[0]["tier"].alias("tier"), "email"))


def overlap_removed_count(distinct_sets: DataFrame) -> DataFrame:
    """Memberships lost to a higher tier: sum over addresses of (tiers - 1)."""
    per_email = distinct_sets.groupBy("email").agg(F.count(F.lit(1)).alias("n"))
    return per_email.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("removed"))


def tier_conflicts(candidates: DataFrame) -> DataFrame:
    """Addresses qualifying for two or more tiers, with every tier and the winner.

    ``accounts`` counts candidate rows, which are distinct accounts because
    each account has one card code and one registration.
    """
    per_email = candidates.groupBy("email").agg(
        F.array_sort(F.collect_set(F.struct("priority", "tier"))).alias("ts"),
        F.count(F.lit(1)).alias("accounts"),
    ).where(F.size("ts") >= 2)
    return per_email.select(
        "email",
        F.transform("ts", lambda t: t["tier"]).alias("tiers"),
        F.col("ts")[0]["tier"].alias("winner"),
        "accounts",
    )


def list_sizes(distinct_sets: DataFrame, lists: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per configured tier: cleaned and published sizes, zero when empty."""
    cleaned = distinct_sets.groupBy("tier").agg(F.count(F.lit(1)).alias("cleaned"))
    published = lists.groupBy("tier").agg(F.count(F.lit(1)).alias("published"))
    return (tiers.select("tier", "priority")
            .join(cleaned, "tier", "left").join(published, "tier", "left")
            .select("tier",
                    F.coalesce("cleaned", F.lit(0)).cast("long").alias("cleaned"),
                    F.coalesce("published", F.lit(0)).cast("long").alias("published")))


def staff_filtered_count(assigned: DataFrame, registrations: DataFrame, tiers: DataFrame,
                         domain: str = STAFF_DOMAIN) -> DataFrame:
    """Per configured tier: candidate rows dropped for the staff domain."""
    regs = registrations.select("account_id", normalize_address("email").alias("email"))
    staff = (assigned.join(regs, "account_id")
             .where(has_at_sign("email") & is_staff("email", domain))
             .groupBy("tier").agg(F.count(F.lit(1)).alias("staff_filtered")))
    return (tiers.select("tier").join(staff, "tier", "left")
            .select("tier", F.coalesce("staff_filtered", F.lit(0)).cast("long").alias("staff_filtered")))


def tier_code_impact(candidates: DataFrame, tier_codes: DataFrame, account_codes: DataFrame) -> DataFrame:
    """Per card code that feeds a tier: the listed addresses it has, and those lost or moved without it.

    An address depends on a code only if that code alone gives it its best tier.
    Without the code it moves to the best tier that its other codes give, or is lost
    if there is none.  Each address has at most as many codes as feed a tier.
    """
    codes = F.array_sort(F.collect_set(F.struct("priority", "code_id")))
    held = candidates.groupBy("email").agg(codes.alias("codes"))
    others = F.size("codes") > 1
    alone = ~others | (F.try_element_at("codes", F.lit(2))["priority"] > F.col("codes")[0]["priority"])
    counts = (held.select(F.posexplode("codes").alias("place", "code"), others.alias("others"), alone.alias("alone"))
              .groupBy(F.col("code.code_id").alias("code_id")).agg(
                  F.count(F.lit(1)).alias("addresses"),
                  F.count_if((F.col("place") == 0) & F.col("alone") & ~F.col("others")).alias("lost"),
                  F.count_if((F.col("place") == 0) & F.col("alone") & F.col("others")).alias("moved")))
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("addresses", "lost", "moved")]
    return (tier_codes.join(account_codes, "code_id", "left").join(counts, "code_id", "left")
            .select("code_id", "tier", "description", *numbers))


def list_size_by_code(candidates: DataFrame, lists: DataFrame) -> DataFrame:
    """Per published tier and card code: addresses the code brings into the list.

    ``candidates`` needs ``code_id, tier, email``.  An address held by
    accounts of several codes in its winning tier counts once for each code.
    """
    kept = candidates.select("tier", "code_id", "email").distinct() \
                     .join(lists.select("tier", "email"), ["tier", "email"])
    return kept.groupBy("tier", "code_id").agg(F.count(F.lit(1)).alias("addresses"))
