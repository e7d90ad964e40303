"""Jobs over the account tables: ``(spark, tables_dir) -> DataFrame``.

Each job reads the folder's parquet tables with their declared schemas and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.config import RECORD_ADDRESS, STAFF_DOMAIN
from cardtier.operators import accounts as acc
from cardtier.operators import lists as lst
from cardtier.operators.ordering import sorted_positions
from cardtier.sources.tables import Tables, collect_config, row_counts
from cardtier.session import new_work_dir


def scan_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Row and null-key counts of the three account source tables."""
    t = Tables(spark, base)
    return row_counts({"accounts": t.accounts, "registrations": t.registrations,
                       "account_codes": t.account_codes})


def normalize_address(spark: SparkSession, base: str) -> DataFrame:
    """Every registration with its sync-normalised address."""
    return acc.with_normalized(Tables(spark, base).registrations, "sync")


def normalize_sql(spark: SparkSession, base: str) -> DataFrame:
    """Every registration with its report-query-normalised address."""
    return acc.with_normalized(Tables(spark, base).registrations, "sql").select("account_id", "normalized")


def active_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose record status counts as active (status 1)."""
    return acc.active_accounts(Tables(spark, base).accounts)


def has_email(spark: SparkSession, base: str) -> DataFrame:
    """Registrations with an address that is non-blank once trailing spaces are ignored."""
    return acc.has_email(Tables(spark, base).registrations)


def assign_tier(spark: SparkSession, base: str) -> DataFrame:
    """Active accounts with the tier their card code feeds; unmapped and staff codes drop out."""
    t = Tables(spark, base)
    return acc.assign_tier(t.accounts, t.tier_codes, t.tiers)


def exclude_domain(spark: SparkSession, base: str, domain: str = STAFF_DOMAIN) -> DataFrame:
    """Normalised addresses outside the staff domain (subdomains stay)."""
    from cardtier.functions.addresses import is_staff
    n = acc.with_normalized(Tables(spark, base).registrations, "sync")
    return n.where(F.col("normalized").isNotNull() & ~is_staff("normalized", domain)) \
            .select("account_id", "normalized")


def require_at_sign(spark: SparkSession, base: str) -> DataFrame:
    """Normalised addresses containing an '@' anywhere."""
    n = acc.with_normalized(Tables(spark, base).registrations, "sync")
    return n.where(F.col("normalized").contains("@")).select("account_id", "normalized")


def join_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that have a registration, with its address as stored."""
    t = Tables(spark, base)
    return acc.join_registrations(t.accounts, t.registrations)


def left_join_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Every account, with its registered address if there is one."""
    t = Tables(spark, base)
    return acc.left_join_registrations(t.accounts, t.registrations)


def join_codes(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with their card-code description; codes without a description row drop out."""
    t = Tables(spark, base)
    return acc.join_codes(t.accounts, t.account_codes)


def orphan_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Registrations pointing at no existing account: they can never reach a list."""
    t = Tables(spark, base)
    return acc.orphan_registrations(t.registrations, t.accounts)


def code_profile(spark: SparkSession, base: str) -> DataFrame:
    """Active accounts per card code, largest first, to choose tier codes."""
    t = Tables(spark, base)
    return acc.code_profile(t.accounts, t.account_codes, t.registrations)


def _profile_rows(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return acc.profile_rows(t.accounts, t.account_codes, t.registrations)


def count_by_code(spark: SparkSession, base: str) -> DataFrame:
    """Active accounts per card code (codes without a dimension row drop out)."""
    return acc.count_by_code(_profile_rows(spark, base))


def count_with_email(spark: SparkSession, base: str) -> DataFrame:
    """Active accounts per card code whose address is non-blank."""
    return acc.count_with_email(_profile_rows(spark, base))


def sort_by_count(spark: SparkSession, base: str) -> DataFrame:
    """Card codes ranked by active accounts, largest first."""
    return acc.rank_by_count(acc.count_by_code(_profile_rows(spark, base)))


def unmapped_active_codes(spark: SparkSession, base: str) -> DataFrame:
    """Card codes held by active accounts that feed no tier, so their holders get no banner."""
    t = Tables(spark, base)
    return acc.unmapped_active_codes(t.accounts, t.account_codes, t.tier_codes)


def shared_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Addresses registered on two or more accounts, with how many accounts and which codes."""
    t = Tables(spark, base)
    return acc.shared_addresses(t.registrations, t.accounts)


def quarantine_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Failing registrations, written to a quarantine table and read back."""
    t = Tables(spark, base)
    bad = acc.quarantine_registrations(t.registrations, t.accounts)
    path = new_work_dir(spark, "quarantine-registrations")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def staff_address_audit(spark: SparkSession, base: str) -> DataFrame:
    """Tier accounts registered with a staff or staff-subdomain address."""
    t = Tables(spark, base)
    return acc.staff_address_audit(acc.assign_tier(t.accounts, t.tier_codes, t.tiers), t.registrations)


# ---- tier lists -----------------------------------------------------------

def _candidates(t: Tables) -> DataFrame:
    return lst.tier_candidates(t.accounts, t.registrations, t.tier_codes, t.tiers)


def build_lists_direct(spark: SparkSession, base: str) -> DataFrame:
    """The disjoint tier lists built straight from the account tables."""
    t = Tables(spark, base)
    return lst.build_lists(t.accounts, t.registrations, t.tier_codes, t.tiers)


def priority_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Priority resolution applied to the cleaned per-tier sets."""
    t = Tables(spark, base)
    sets = lst.distinct_addresses(_candidates(t))
    return lst.resolve_priority(sets.select("priority", "email"), t.tiers)


def tier_extract(spark: SparkSession, base: str) -> DataFrame:
    """The report query's per-tier extract: space-trimmed, lower-cased, non-staff addresses."""
    t = Tables(spark, base)
    return lst.tier_extract(t.accounts, t.registrations, t.tier_codes, t.tiers)


def distinct_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Each tier's cleaned address set before priority resolution."""
    return lst.distinct_addresses(_candidates(Tables(spark, base)))


def _tier_order(t: Tables) -> list:
    return collect_config(t.tiers.select("tier", "priority"), "priority")


def list_union(spark: SparkSession, base: str) -> DataFrame:
    """Addresses claimed by any tier above the lowest one."""
    t = Tables(spark, base)
    higher = [r["tier"] for r in _tier_order(t)[:-1]]
    return lst.list_union(lst.distinct_addresses(_candidates(t)), higher)


def list_intersect(spark: SparkSession, base: str) -> DataFrame:
    """Addresses a lower tier shares with some higher tier."""
    return lst.list_intersect(lst.distinct_addresses(_candidates(Tables(spark, base))))


def list_except(spark: SparkSession, base: str) -> DataFrame:
    """Lower tiers' addresses after removing every higher tier's addresses."""
    t = Tables(spark, base)
    top = _tier_order(t)[0]["priority"]
    return lst.list_except(lst.distinct_addresses(_candidates(t)), top)


def overlap_removed_count(spark: SparkSession, base: str) -> DataFrame:
    """Memberships priority resolution removes (an address in three tiers counts twice)."""
    return lst.overlap_removed_count(lst.distinct_addresses(_candidates(Tables(spark, base))))


def tier_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Addresses qualifying for several tiers, with all of them, the winner and the accounts."""
    return lst.tier_conflicts(_candidates(Tables(spark, base)))


def sort_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Published lists in published order, with a position inside each tier."""
    lists = build_lists_direct(spark, base)
    return sorted_positions(lists, ["priority", "tier"], ["email"]).select("tier", "email", "position")


def list_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per configured tier: cleaned and published list sizes, zero when empty."""
    t = Tables(spark, base)
    cand = _candidates(t)
    return lst.list_sizes(lst.distinct_addresses(cand), lst.resolve_priority(cand.select("priority", "email"), t.tiers),
                          t.tiers)


def staff_filtered_count(spark: SparkSession, base: str) -> DataFrame:
    """Per configured tier: candidate rows dropped for the staff domain, repeats included."""
    t = Tables(spark, base)
    return lst.staff_filtered_count(acc.assign_tier(t.accounts, t.tier_codes, t.tiers), t.registrations, t.tiers)


def list_size_by_code(spark: SparkSession, base: str) -> DataFrame:
    """Published addresses per tier and card code, to see which codes reach each list."""
    t = Tables(spark, base)
    cand = _candidates(t)
    return lst.list_size_by_code(cand, lst.resolve_priority(cand.select("priority", "email"), t.tiers))


def banner_record_links(spark: SparkSession, base: str, base_address: str = RECORD_ADDRESS) -> DataFrame:
    """Links from each listed address's banner to the records of its accounts."""
    t = Tables(spark, base)
    assigned = acc.assign_tier(t.accounts, t.tier_codes, t.tiers)
    return acc.record_links(assigned, t.registrations, build_lists_direct(spark, base), base_address)


def tier_code_impact(spark: SparkSession, base: str) -> DataFrame:
    """How many listed addresses depend on each card code, before a change of the codes that feed a list."""
    t = Tables(spark, base)
    candidates = lst.tier_candidates(t.accounts, t.registrations, t.tier_codes, t.tiers)
    return lst.tier_code_impact(candidates, t.tier_codes, t.account_codes)
