"""Addresses one typing error apart."""

from __future__ import annotations

import random

from cardtier.operators.typos import mistyped_registrations, one_error_apart


def one_error(text: str, letters: str) -> set[str]:
    """Everything that one typing error can make of a text."""
    parts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return ({a + b[1:] for a, b in parts if b} | {a + c + b for a, b in parts for c in letters}
            | {a + c + b[1:] for a, b in parts if b for c in letters}
            | {a + b[1] + b[0] + b[2:] for a, b in parts if len(b) > 1}) - {text}


def test_pairs_equal_a_plain_search(spark):
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("ab@é", k=draw.randint(0, 6))) for _ in range(300)})
    left, right = words[::2], words[1::2] + words[:20:2]
    got = one_error_apart(spark.createDataFrame([(w,) for w in [*left, None]], "a string"),
                          spark.createDataFrame([(w,) for w in right], "b string")).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == {(a, b) for a in left for b in set(right) & one_error(a, "ab@é")}


def test_search_broadcasts_no_address(spark):
    known = spark.createDataFrame([("ann@x.org",)], "a string")
    plan = one_error_apart(known, known)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_mistyped_registration_is_found_from_its_sender(spark):
    from test_triage import TIER_SCHEMA, TIERS
    from cardtier.sources.tables import MESSAGES
    tiers = spark.createDataFrame(TIERS, TIER_SCHEMA)
    tier = tiers.orderBy("priority").first()["tier"]
    accounts = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 7, 0)], "account_id long, code_id int, status_id int")
    # Made-up addresses; the first lacks a letter.
    registrations = spark.createDataFrame([(1, " Nna@x.org"), (2, "bob@x.org"), (3, "nna@x.org")], "account_id long, email string")
    codes = spark.createDataFrame([(tier, 7)], "tier string, code_id int")
    inbound, outbound = (True, False, False), (False, True, False)

    def mail(number, kind, address):
        return {"message_id": number, "type": kind, "sender": (None, (address, None, None))}

    rows = [mail(1, inbound, "Anna@x.org"), mail(1, inbound, "anna@x.org"), mail(2, inbound, " anna@x.org"),
            mail(3, outbound, "anna@x.org"), mail(4, inbound, "bob@x.org"), mail(5, inbound, "someone@x.org"),
            mail(6, inbound, None)]
    messages = spark.createDataFrame([tuple(r.get(f) for f in MESSAGES.names) for r in rows], MESSAGES)
    found = mistyped_registrations(messages, accounts, registrations, codes, tiers).collect()
    assert [tuple(r) for r in found] == [("anna@x.org", 1, "nna@x.org", tier, 2)]
