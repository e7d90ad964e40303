"""Triage truth table, rule laws and the salted sender join.

Senders, verdicts and rule names are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from cardtier.operators import triage as T
from cardtier.sources.tables import MESSAGES

TIERS = [("full", 0, "lf", "Full Export", "i1", "Rule F", "Title F", "Body F"),
         ("digital", 1, "ld", "Digital Export", "i2", "Rule D", "Title D", "Body D"),
         ("limited", 2, "ll", "Limited Export", "i3", "Rule L", "Title L", "Body L")]
TIER_SCHEMA = ("tier string, priority int, list_name string, subject string, list_id string, "
               "rule_name string, banner_title string, banner_body string")
SETS = [("full", 0, "f@x.org"), ("full", 0, "all@x.org"), ("digital", 1, "all@x.org"),
        ("limited", 2, "all@x.org"), ("digital", 1, "dl@x.org"), ("limited", 2, "dl@x.org"),
        ("limited", 2, "l@x.org")]

# (id, inbound, sender, verdict, incoming flags) -> (tier, classification)
CASES = [
    (1, True, "f@x.org", "malicious", [], "full", "Benign"),
    (2, True, "all@x.org", "benign", [], "full", "Benign"),
    (3, True, "dl@x.org", "suspicious", [], "digital", "Benign"),
    (4, True, "l@x.org", None, [], "limited", "Benign"),
    (5, True, "nobody@x.org", "malicious", [], None, "Malicious"),
    (6, True, "nobody@x.org", "suspicious", [], None, None),
    (7, True, "nobody@x.org", None, [], None, None),
    (8, True, None, "malicious", [], None, "Malicious"),
    (9, False, "dl@x.org", "malicious", [], None, None),
    (10, False, "nobody@x.org", "malicious", [], None, None),
    (11, True, "  F@X.ORG ", "malicious", None, "full", "Benign"),
    (12, None, "f@x.org", "malicious", [], None, None),
    (13, True, "nobody@x.org", "malicious", ["Rule D"], None, "Benign"),
    (14, True, "nobody@x.org", "malicious", ["rule d", "Other"], None, "Malicious"),
]


def messages(spark, cases=CASES):
    t0 = dt.datetime(2026, 12, 1, 9, 0)
    rows = []
    for mid, inbound, sender, verdict, flags, _, _ in cases:
        rows.append((mid, t0, t0, None if inbound is None else (inbound, not inbound, False),
                     (None, (sender, None, None)), "subj", None if flags is None else [(n,) for n in flags],
                     verdict))
    return spark.createDataFrame(rows, MESSAGES)


def test_truth_table(spark):
    tiers = spark.createDataFrame(TIERS, TIER_SCHEMA)
    sets = spark.createDataFrame(SETS, "tier string, priority int, email string")
    out = {r["message_id"]: r for r in T.triage(messages(spark), sets, tiers, lists_resolved=False).collect()}
    for mid, *_, tier, cls in CASES:
        assert (out[mid]["tier"], out[mid]["classification"]) == (tier, cls), mid
    assert out[1]["banner_title"] == "Title F" and out[1]["flagged_rules"] == ["Rule F"]
    assert out[13]["flagged_rules"] == ["Rule D"] and out[13]["rule_name"] is None
    assert out[11]["sender_email"] == "f@x.org"


def test_rule_laws_on_tables(spark, sf001):
    from pyspark.sql import functions as F

    from cardtier.jobs import triage as jobs
    tr = jobs.triage_frame(spark, sf001)
    assert tr.count() == spark.read.parquet(f"{sf001}/messages.parquet").count()
    # Listed inbound senders are never Malicious; at most one banner per row.
    assert tr.where(F.col("tier").isNotNull() & (F.col("classification") == "Malicious")).count() == 0
    assert tr.where(~F.col("is_inbound") & F.col("tier").isNotNull()).count() == 0


def test_salted_triage_equals_plain(spark, sf0001):
    from cardtier.jobs import triage as jobs
    plain = sorted(map(str, jobs.triage_frame(spark, sf0001).collect()))
    salted = sorted(map(str, jobs.triage_frame(spark, sf0001, hot_rows=20).collect()))
    assert plain == salted


def test_salted_anti_and_inner_sender_joins(spark):
    sets = spark.createDataFrame(SETS, "tier string, priority int, email string")
    lists = sets.where("tier = 'full' OR email = 'l@x.org'")
    many = CASES * 5
    msgs = messages(spark, [(i, *c[1:]) for i, c in enumerate(many)])
    for fn, right in ((T.sender_not_in_list, lists), (T.sender_in_list, sets)):
        plain = sorted(map(str, fn(msgs, right, hot_rows=10**9).collect()))
        salted = sorted(map(str, fn(msgs, right, hot_rows=1).collect()))
        assert plain == salted and plain


def test_exact_sender_match_switch(spark):
    tiers = spark.createDataFrame(TIERS, TIER_SCHEMA)
    sets = spark.createDataFrame(SETS, "tier string, priority int, email string")
    exact = {r["message_id"]: r["tier"] for r in
             T.triage(messages(spark), sets, tiers, lists_resolved=False, fold_sender=False).collect()}
    assert exact[1] == "full" and exact[11] is None


def test_triage_agrees_with_membership_queries(spark, sf001):
    from pyspark.sql import functions as F

    from cardtier.jobs import triage as jobs
    tr = jobs.triage_frame(spark, sf001).where("is_inbound")
    listed = tr.where(F.col("tier").isNotNull()).groupBy("message_id").count()
    in_any = jobs.sender_in_list(spark, sf001).select("message_id").distinct()
    inbound_ids = tr.select("message_id").distinct()
    # Inbound rows with a tier are exactly those whose sender is in some set ...
    assert listed.select("message_id").exceptAll(in_any.join(inbound_ids, "message_id")).count() == 0
    assert in_any.join(inbound_ids, "message_id").exceptAll(listed.select("message_id")).count() == 0
    # ... and the rest are exactly the rows the quarantine rule can act on.
    unlisted = tr.where(F.col("tier").isNull()).count()
    assert jobs.sender_not_in_list(spark, sf001).count() == unlisted
