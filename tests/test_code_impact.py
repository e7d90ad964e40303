"""What depends on a card code equals the difference that leaving it out makes."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from cardtier.jobs import accounts as jobs
from cardtier.jobs import mail as mail_jobs
from cardtier.operators.lists import build_lists
from cardtier.sources.tables import Tables
from test_history import simulate


def test_impact_of_each_code(spark, sf0001):
    t = Tables(spark, sf0001)

    def lists(codes):
        return {r["email"]: r["tier"] for r in build_lists(t.accounts, t.registrations, codes, t.tiers).collect()}

    today, codes = lists(t.tier_codes), t.tier_codes.collect()
    names = {r["code_id"]: r["description"] for r in t.account_codes.collect()}
    found = {r["code_id"]: tuple(r) for r in jobs.tier_code_impact(spark, sf0001).collect()}
    assert len(found) == len(codes)
    for code, tier in codes[::3]:
        without = lists(t.tier_codes.where(f"code_id <> {code}"))
        own = lists(t.tier_codes.where(f"code_id = {code}"))
        lost = sum(email not in without for email in today)
        moved = sum(without.get(email, today[email]) != today[email] for email in today)
        assert found[code] == (code, tier, names.get(code), len(own), lost, moved)


def test_kept_lists_of_each_run(spark, sf001):
    """Each run is simulated as one night of a mailbox whose tiers keep their addresses."""
    first = dt.datetime(2026, 1, 1, 12)
    mail = [(r["seq"], first + dt.timedelta(days=r["run"]), r["content"]) for r in pq.read_table(f"{sf001}/run_mail.parquet").to_pylist()]
    rows = pq.read_table(f"{sf001}/tiers.parquet").to_pylist()
    expected = {((night - first.date()).days, r["tier"], r["priority"], email)
                for (night, tier), (_, failed, emails) in simulate(mail, [tuple(r.values()) for r in rows], "keep").items()
                for r in rows if r["tier"] == tier and not failed for email in emails}
    assert {tuple(r) for r in mail_jobs.sync_lists_keep_policy(spark, sf001).collect()} == expected
