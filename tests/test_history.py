"""The declarative nightly replay against a plain sequential simulation."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from cardtier.plans import history as H
from cardtier.sources import mail as M
from test_mail import TIERS, csv_part, mailbox, message, tiers


def simulate(mail_rows, tier_rows, policy="clear", staff="@staff.example"):
    """Run the sync night by night, consuming mail, as the nightly job would."""
    mail_rows = sorted(mail_rows, key=lambda r: r[0])
    subjects = {seq: (M.envelope_of(c)[0] or "") for seq, _, c in mail_rows}
    days = [r[1].date() for r in mail_rows]
    night, last = min(days), max(days)
    consumed, lists, cleaned_prev, out = set(), {}, {t: set() for t, *_ in tier_rows}, {}
    while night <= last:
        cutoff = dt.datetime.combine(night, dt.time(23, 30))
        pending = [r for r in mail_rows if r[1] < cutoff and r[0] not in consumed]
        matched = {t: [r for r in pending if s.lower() in subjects[r[0]].lower()] for t, _, _, s, *_ in tier_rows}
        chosen = {t: (rs[-1] if rs else None) for t, rs in matched.items()}
        texts, failed = {}, False
        for t, r in chosen.items():
            part = M.first_csv(bytes(r[2])) if r else None
            text = M.decode_payload(part[2]) if part else None
            if part and text is None:
                failed = True
            texts[t] = (r, part, text)
        if not failed:
            sets, status = {}, {}
            for t, (r, part, text) in texts.items():
                status[t] = ("no_message" if r is None else "no_csv" if part is None
                             else "empty_csv" if not text else "ok")
                if status[t] == "ok":
                    vals = {v.strip().lower() for v in M.csv_first_fields(text)}
                    sets[t] = {v for v in vals if "@" in v and not v.endswith(staff)}
                else:
                    sets[t] = cleaned_prev[t] if policy == "keep" else set()
            cleaned_prev = sets
            lists, seen = {}, set()
            for t, *_ in sorted(tier_rows, key=lambda x: x[1]):
                lists[t] = sets[t] - seen
                seen |= sets[t]
            for rs in matched.values():
                consumed |= {r[0] for r in rs}
        for t, *_ in tier_rows:
            out[(night, t)] = (None if failed else status[t], failed, set(lists.get(t, set())))
        night += dt.timedelta(days=1)
    return out


def sizes(replay):
    return {(r["night"], r["tier"]): (r["status"], r["failed"], r["published"]) for r in replay.sizes().collect()}


def test_replay_matches_simulation_on_tables(spark, sf001):
    table = pq.read_table(f"{sf001}/report_mail.parquet").to_pylist()
    rows = [(r["seq"], r["received_at"].replace(tzinfo=None), r["content"]) for r in table]
    tier_rows = [tuple(r.values()) for r in pq.read_table(f"{sf001}/tiers.parquet").to_pylist()]
    mail = M.read_report_mail(spark, sf001)
    tiers_df = spark.read.parquet(f"{sf001}/tiers.parquet")
    replay = H.replay(mail, tiers_df)
    want = simulate(rows, tier_rows)
    assert sizes(replay) == {k: (s, f, len(e)) for k, (s, f, e) in want.items()}
    keep = simulate(rows, tier_rows, "keep")
    got_keep = {}
    for r in replay.lists("keep").collect():
        got_keep.setdefault((r["night"], r["tier"]), set()).add(r["email"])
    assert {k: v for k, v in got_keep.items()} == {k: e for k, (_, _, e) in keep.items() if e}


def test_failed_night_keeps_previous_lists_and_consumes_nothing(spark):
    day = dt.datetime(2026, 11, 30, 23, 0)

    def at(days, seq, content):
        return (seq, day + dt.timedelta(days=days, minutes=seq % 20), content)

    # A made-up mailbox: three nights, the second night's full report is corrupt.
    rows = [
        at(0, 1, message("Full Export", [csv_part(b"a@x.org\r\n")])),
        at(0, 2, message("Digital Export", [csv_part(b"d@x.org\r\n")])),
        at(1, 3, message("Full Export", [csv_part(b"bad\xff@x.org\r\n")])),   # invalid: night 2 fails
        at(1, 4, message("Digital Export", [csv_part(b"e@x.org\r\n")])),
        at(2, 5, message("Full Export", [csv_part(b"b@x.org\r\n")])),        # supersedes the bad one
    ]
    mail = mailbox(spark, [(s, c) for s, _, c in rows])
    mail = mail.drop("received_at").join(
        spark.createDataFrame([(s, t) for s, t, _ in rows], "seq long, received_at timestamp"), "seq")
    replay = H.replay(mail, tiers(spark))
    got = sizes(replay)
    want = simulate(rows, TIERS)
    assert got == {k: (s, f, len(e)) for k, (s, f, e) in want.items()}
    nights = sorted({k[0] for k in got})
    assert [got[(n, "full")][1] for n in nights] == [False, True, False]
    # The third night sees the digital report that the failed night left pending.
    assert got[(nights[2], "digital")] == ("ok", False, 1)
