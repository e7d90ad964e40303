"""Account-side operators: filters, joins and data-quality reports.

Joins of accounts and registrations are big-to-big equi-joins on the unique
``account_id``; filters run before them so only qualifying rows shuffle.
Spark broadcasts the small dimension tables (card codes, tier codes) by itself.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardtier.config import ACTIVE_STATUSES, STAFF_DOMAIN
from cardtier.functions.addresses import (
    WHITESPACE, is_blank_sql, is_staff, is_staff_subdomain, normalize_address, normalize_sql,
)


def active_accounts(accounts: DataFrame, statuses: Iterable[int] = ACTIVE_STATUSES) -> DataFrame:
    """Accounts whose record status is in ``statuses``."""
    return accounts.where(F.col("status_id").isin(list(statuses)))


def has_email(registrations: DataFrame) -> DataFrame:
    """Registrations whose address is non-blank in the padded-SQL sense."""
    return registrations.where(~is_blank_sql("email"))


def with_normalized(registrations: DataFrame, how: str = "sync") -> DataFrame:
    """``account_id, email, normalized`` with the sync or report normalisation."""
    norm = normalize_address if how == "sync" else normalize_sql
    return registrations.select("account_id", "email", norm("email").alias("normalized"))


def tier_code_map(tier_codes: DataFrame, tiers: DataFrame) -> DataFrame:
    """``code_id, tier, priority`` for every code that feeds a configured tier."""
    return tier_codes.join(tiers.select("tier", "priority"), "tier").select("code_id", "tier", "priority")


def assign_tier(accounts: DataFrame, tier_codes: DataFrame, tiers: DataFrame,
                statuses: Iterable[int] = ACTIVE_STATUSES) -> DataFrame:
    """Active accounts with the tier their card code feeds; others drop out."""
    codes = tier_code_map(tier_codes, tiers)
    return (active_accounts(accounts, statuses)
            .join(codes, "code_id")
            .select("account_id", "code_id", "tier", "priority"))


def join_registrations(accounts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Inner join on account id; orphans and accounts without a row drop out."""
    return accounts.join(registrations, "account_id").select("account_id", "code_id", "status_id", "email")


def left_join_registrations(accounts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Every account with its registered address, null when it has none."""
    regs = registrations.select("account_id", "email", F.lit(True).alias("_has"))
    return (accounts.join(regs, "account_id", "left")
            .select("account_id", "code_id", "status_id", "email",
                    F.coalesce(F.col("_has"), F.lit(False)).alias("has_registration")))


def join_codes(accounts: DataFrame, account_codes: DataFrame) -> DataFrame:
    """Accounts with their card-code description; unknown codes drop out."""
    return (accounts.join(account_codes, "code_id")
            .select("account_id", "code_id", "status_id", "description"))


def orphan_registrations(registrations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Registrations whose account does not exist."""
    return registrations.join(accounts.select("account_id"), "account_id", "left_anti").select("account_id", "email")


def profile_rows(accounts: DataFrame, account_codes: DataFrame, registrations: DataFrame,
                 statuses: Iterable[int] = ACTIVE_STATUSES) -> DataFrame:
    """Active accounts joined to their code's description and left-joined to
    their registration: the rows the code profile counts."""
    active = active_accounts(accounts, statuses).select("account_id", "code_id")
    return (active.join(account_codes, "code_id")
            .join(registrations.select("account_id", "email"), "account_id", "left"))


def count_by_code(rows: DataFrame) -> DataFrame:
    """``code_id, description, total_accounts``: joined rows per code."""
    return rows.groupBy("code_id", "description").agg(F.count(F.lit(1)).alias("total_accounts"))


def count_with_email(rows: DataFrame) -> DataFrame:
    """``code_id, description, accounts_with_email``: rows with a non-blank address."""
    return rows.groupBy("code_id", "description").agg(
        F.count_if(~is_blank_sql("email")).alias("accounts_with_email"))


def rank_by_count(counts: DataFrame) -> DataFrame:
    """Add ``position``: largest ``total_accounts`` first, ties by code.

    The input has one row per card code, so the unpartitioned window is
    bounded by the code dimension.
    """
    rank = F.row_number().over(Window.orderBy(F.desc("total_accounts"), F.asc("code_id")))
    return counts.withColumn("position", rank.cast("int"))


def code_profile(accounts: DataFrame, account_codes: DataFrame, registrations: DataFrame,
                 statuses: Iterable[int] = ACTIVE_STATUSES) -> DataFrame:
    """Active accounts per card code, with how many have a non-blank address."""
    rows = profile_rows(accounts, account_codes, registrations, statuses)
    counts = rows.groupBy("code_id", "description").agg(
        F.count(F.lit(1)).alias("total_accounts"),
        F.count_if(~is_blank_sql("email")).alias("accounts_with_email"),
    )
    return rank_by_count(counts).select("code_id", "description", "total_accounts", "accounts_with_email",
                                        "position")


def record_links(assigned: DataFrame, registrations: DataFrame, lists: DataFrame, base_address: str) -> DataFrame:
    """Per listed address: its tier, its accounts in ascending order, and a link to each account's record.

    ``assigned`` holds the active accounts whose code feeds some tier.  Accounts of
    lower tiers than the address's own are included: staff may need any of them.
    """
    regs = registrations.select("account_id", normalize_address("email").alias("email"))
    accounts = assigned.select("account_id").join(regs, "account_id").join(lists.select("email", "tier"), "email")
    ids = accounts.groupBy("email", "tier").agg(F.array_sort(F.collect_set("account_id")).alias("account_ids"))
    links = F.transform("account_ids", lambda i: F.concat(F.lit(base_address), i.cast("string")))
    return ids.select("email", "tier", "account_ids", links.alias("links"))


def unmapped_active_codes(accounts: DataFrame, account_codes: DataFrame, tier_codes: DataFrame,
                          statuses: Iterable[int] = ACTIVE_STATUSES) -> DataFrame:
    """Codes held by active accounts that feed no tier."""
    counts = (active_accounts(accounts, statuses)
              .join(tier_codes.select("code_id").distinct(), "code_id", "left_anti")
              .groupBy("code_id").agg(F.count(F.lit(1)).alias("accounts")))
    return (counts.join(account_codes, "code_id", "left")
            .select("code_id", "description", "accounts"))


def shared_addresses(registrations: DataFrame, accounts: DataFrame,
                     statuses: Iterable[int] = ACTIVE_STATUSES) -> DataFrame:
    """Addresses registered on two or more accounts.

    Each account has one registration row, so per-address row counts are
    account counts; the aggregation combines map-side, so an address shared
    by a third of all accounts still reduces to one row per task first.
    """
    joined = (accounts.join(registrations, "account_id")
              .select("account_id", "code_id", "status_id", normalize_address("email").alias("email"))
              .where(F.col("email").isNotNull() & (F.col("email") != "")))
    return (joined.groupBy("email").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.array_sort(F.collect_set("code_id")).alias("codes"),
        F.count_if(F.col("status_id").isin(list(statuses))).alias("active_accounts"),
    ).where(F.col("accounts") >= 2))


def quarantine_registrations(registrations: DataFrame, accounts: DataFrame,
                             domain: str = STAFF_DOMAIN) -> DataFrame:
    """Registrations that cannot feed a list, with the first failing reason."""
    known = accounts.select("account_id", F.lit(True).alias("_known"))
    norm = normalize_address("email")
    inner_ws = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE) + "]"
    reason = (F.when(F.col("_known").isNull(), F.lit("no_account"))
              .when(F.col("email").isNull(), F.lit("null"))
              .when(norm == F.lit(""), F.lit("blank"))
              .when(~norm.contains("@"), F.lit("no_at"))
              .when(is_staff(norm, domain), F.lit("staff"))
              .when(norm.rlike("[,;]") | norm.rlike(inner_ws), F.lit("multiple")))
    return (registrations.join(known, "account_id", "left")
            .select("account_id", "email", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def staff_address_audit(assigned: DataFrame, registrations: DataFrame,
                        domain: str = STAFF_DOMAIN) -> DataFrame:
    """Tier accounts registered with a staff or staff-subdomain address."""
    regs = registrations.select("account_id", normalize_address("email").alias("email"))
    return (assigned.join(regs, "account_id")
            .where(is_staff("email", domain) | is_staff_subdomain("email", domain))
            .select("account_id", "tier", "email",
                    F.when(is_staff("email", domain), F.lit("staff")).otherwise(F.lit("subdomain")).alias("kind")))
