"""Find registrations that may hold a typing error.

A patron whose address was mistyped at the desk is on a list under the wrong
address, so the mail they send gets no banner.  Such senders are found by comparing
them with the listed addresses, one typing error apart.

Two strings that differ by one error become equal once at most one character is
taken out of each.  So every address is looked up under itself and under itself
without each of its characters: an equi-join, with a handful of partners for a key,
in place of a comparison of all senders with all addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtier.functions.addresses import normalize_address
from cardtier.operators.accounts import assign_tier
from cardtier.operators.lists import build_lists
from cardtier.operators.triage import sender_not_in_list


def _without(address: Column | str, place: Column | str) -> Column:
    """The address without its character at a place; place 0 leaves it whole."""
    return F.concat(F.substr(address, F.lit(1), F.col(place) - 1), F.substr(address, F.col(place) + 1))


def _shortened(addresses: DataFrame, side: str) -> DataFrame:
    """Each address once whole and once without each of its characters: a hash of what is left, and the place."""
    place = F.explode(F.sequence(F.lit(0), F.char_length(side))).alias(f"{side}_place")
    return addresses.toDF(side).select(side, place).withColumn("rest", F.xxhash64(_without(side, f"{side}_place")))


def one_error_apart(written: DataFrame, known: DataFrame) -> DataFrame:
    """``written, known``: pairs of addresses that are exactly one typing error apart.

    An error is one character added, missing or replaced, or two neighbours
    swapped.  Both inputs have one column of distinct addresses; null has no partner.
    An address makes a row for each of its characters, which Spark's estimates leave
    out; so the join is a merge join, and neither side is ever collected to be broadcast.
    """
    pairs = _shortened(written, "written").hint("merge").join(_shortened(known, "known"), "rest")
    a, b = F.col("written_place"), F.col("known_place")
    same_rest = _without("written", "written_place") == _without("known", "known_place")
    added_or_missing = (a == 0) != (b == 0)
    same_cut = F.substr("written", a, F.lit(1)) == F.substr("known", b, F.lit(1))
    swapped = (a > 0) & (b > 0) & (F.abs(a - b) == 1) & same_cut
    return (pairs.where(F.col("written") != F.col("known")).where(added_or_missing | (a == b) | swapped)
            .where(same_rest).select("written", "known").distinct())


def mistyped_registrations(messages: DataFrame, accounts: DataFrame, registrations: DataFrame,
                           tier_codes: DataFrame, tiers: DataFrame) -> DataFrame:
    """Senders on no list, with the accounts whose listed address is one typing error away.

    One row per sender and active account; ``messages`` counts the sender's inbound messages.
    """
    lists = build_lists(accounts, registrations, tier_codes, tiers)
    senders = (sender_not_in_list(messages, lists).where(F.col("sender_email").isNotNull())
               .groupBy("sender_email").agg(F.count_distinct("message_id").alias("messages")))
    pairs = one_error_apart(senders.select("sender_email"), lists.select("email"))
    holders = (assign_tier(accounts, tier_codes, tiers).select("account_id").distinct()
               .join(registrations.select("account_id", normalize_address("email").alias("known")), "account_id"))
    return (pairs.join(holders, "known").join(lists.select(F.col("email").alias("known"), "tier"), "known")
            .withColumnRenamed("written", "sender_email").join(senders, "sender_email")
            .select("sender_email", "account_id", F.col("known").alias("registered"), "tier", "messages"))
