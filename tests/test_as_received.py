"""Lists over time, and what follows from them, against plain night-by-night computations."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from cardtier.jobs import accounts as acc_jobs
from cardtier.jobs import mail as mail_jobs
from cardtier.jobs import triage as tri_jobs
from test_history import simulate


@pytest.fixture(scope="module")
def runs(sf001):
    """The successful runs in order: (night, {address: tier})."""
    mail = [(r["seq"], r["received_at"].replace(tzinfo=None), r["content"]) for r in pq.read_table(f"{sf001}/report_mail.parquet").to_pylist()]
    tiers = [tuple(r.values()) for r in pq.read_table(f"{sf001}/tiers.parquet").to_pylist()]
    nights = {}
    for (night, tier), (_, failed, emails) in simulate(mail, tiers).items():
        if not failed:
            nights.setdefault(night, {}).update(dict.fromkeys(emails, tier))
    return sorted(nights.items())


@pytest.fixture(scope="module")
def seen(sf001, runs):
    """Each message row with the run in force at its receipt and its outcome: (row, night, sender, tier, classification)."""
    rules = {r["rule_name"] for r in pq.read_table(f"{sf001}/tiers.parquet").to_pylist()}
    out = []
    for m in pq.read_table(f"{sf001}/messages.parquet").to_pylist():
        received = m["received_at"].replace(tzinfo=None)
        night, lists = max(((n, x) for n, x in runs if dt.datetime.combine(n, dt.time(23, 30)) <= received),
                           key=lambda run: run[0], default=(None, {}))
        raw = ((m["sender"] or {}).get("email") or {}).get("email")
        sender = None if raw is None else raw.strip().lower()
        inbound = bool((m["type"] or {}).get("inbound"))
        tier = lists.get(sender) if inbound else None
        known = tier or rules & {f["name"] for f in m["flagged_rules"] or []}
        outcome = ("Benign" if known else "Malicious" if m["verdict"] == "malicious" else None) if inbound else None
        out.append((m, night, sender, tier, outcome))
    return out


def naive(t):
    return t.replace(tzinfo=None)


def test_membership_periods(spark, sf001, runs):
    expected, nights = set(), [n for n, _ in runs] + [None]
    for k, (night, lists) in enumerate(runs):
        before = runs[k - 1][1] if k else {}
        for email, tier in lists.items():
            if before.get(email) != tier:
                end = next((j for j in range(k, len(runs)) if runs[j][1].get(email) != tier), len(runs))
                expected.add((email, tier, night, nights[end]))
    assert {tuple(r) for r in mail_jobs.list_membership_periods(spark, sf001).collect()} == expected


def test_triage_as_received(spark, sf001, seen):
    expected = sorted(((m["message_id"], naive(m["received_at"]), *rest) for m, *rest in seen), key=str)
    assert sorted(map(tuple, tri_jobs.triage_as_received(spark, sf001).collect()), key=str) == expected


def test_quarantine_release(spark, sf001, seen):
    today = {r["email"]: r["tier"] for r in acc_jobs.build_lists_direct(spark, sf001).collect()}
    first = {}
    for m, night, sender, _, outcome in sorted(seen, key=lambda s: (s[0]["ingested_at"], s[0]["received_at"], s[2] or "")):
        if outcome == "Malicious" and sender in today:
            first.setdefault(m["message_id"], (m["message_id"], naive(m["received_at"]), sender, night, today[sender]))
    assert {tuple(r) for r in tri_jobs.quarantine_release(spark, sf001).collect()} == set(first.values())


def test_review_runs_add_each_message_once(spark, data_root, scratch):
    tables = str(data_root / "odd")  # repeats of a message id disagree there
    rows = tri_jobs.quarantine_review_runs(spark, tables, f"{scratch}/reviews").collect()
    queue = sorted(map(tuple, tri_jobs.quarantine_queue(spark, tables).collect()))
    assert sorted(tuple(r)[:-1] for r in rows) == queue and len({r["message_id"] for r in rows}) == len(rows)
    landed = {}
    for m in pq.read_table(f"{tables}/messages.parquet").to_pylist():
        landed.setdefault(m["message_id"], set()).add(m["ingested_at"].date())
    assert all(r["run_date"] in landed[r["message_id"]] for r in rows)
    again = tri_jobs.quarantine_review_runs(spark, tables, f"{scratch}/reviews").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_lists_after_failed_runs(spark, sf001):
    """Each run is simulated as one night, so that failing and consuming follow the plain computation."""
    first = dt.datetime(2026, 1, 1, 12)
    mail = [(r["seq"], first + dt.timedelta(days=r["run"]), r["content"]) for r in pq.read_table(f"{sf001}/run_mail.parquet").to_pylist()]
    tiers = {r["tier"]: r["priority"] for r in pq.read_table(f"{sf001}/tiers.parquet").to_pylist()}
    outcome = simulate(mail, [tuple(r.values()) for r in pq.read_table(f"{sf001}/tiers.parquet").to_pylist()])
    expected, in_force = set(), None
    for night in sorted({n for n, _ in outcome}):
        run = (night - first.date()).days
        if not outcome[night, "full"][1]:
            in_force = run
        elif in_force is not None:
            expected |= {(run, in_force, t, p, e) for t, p in tiers.items() for e in outcome[night, t][2]}
    found = {tuple(r) for r in mail_jobs.sync_lists_failed_run(spark, sf001).collect()}
    assert found == expected and {r[0] for r in found}


def test_record_links(spark, sf001):
    codes = {r["code_id"] for r in pq.read_table(f"{sf001}/tier_codes.parquet").to_pylist()}
    active = {r["account_id"] for r in pq.read_table(f"{sf001}/accounts.parquet").to_pylist() if r["status_id"] == 1 and r["code_id"] in codes}
    accounts = {}
    for r in pq.read_table(f"{sf001}/registrations.parquet").to_pylist():
        if r["account_id"] in active and r["email"]:
            accounts.setdefault(r["email"].strip().lower(), []).append(r["account_id"])
    lists = {r["email"]: r["tier"] for r in acc_jobs.build_lists_direct(spark, sf001).collect()}
    found = {r["email"]: r for r in acc_jobs.banner_record_links(spark, sf001, "https://x.example/").collect()}
    assert found.keys() == lists.keys()
    for email, r in found.items():
        ids = sorted(accounts[email])
        assert (r["tier"], r["account_ids"], r["links"]) == (lists[email], ids, [f"https://x.example/{i}" for i in ids])
