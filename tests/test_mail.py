"""Report mail: MIME walk, CSV cleaning, choosing reports and publishing.

Every message here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from email.message import EmailMessage

from pyspark.sql import functions as F

from cardtier.operators import publish as pub
from cardtier.plans import sync as S
from cardtier.sources import mail as M

TIERS = [("full", 0, "patron_emails_full", "Full Export", "id-f", "Rule F", "T F", "B F"),
         ("digital", 1, "patron_emails_digital", "Digital Export", "id-d", "Rule D", "T D", "B D"),
         ("limited", 2, "patron_emails_limited", "Limited Export", "id-l", "Rule L", "T L", "B L")]
TIER_SCHEMA = ("tier string, priority int, list_name string, subject string, list_id string, "
               "rule_name string, banner_title string, banner_body string")


def message(subject, attachments=(), date="Mon, 30 Nov 2026 23:05:00 +0000", body="report attached"):
    """attachments: (bytes, maintype, subtype, filename or None, nested)."""
    msg = EmailMessage()
    msg["From"] = "Reports <reports@example.test>"
    msg["To"] = "sync@example.test"
    if subject is not None:
        msg["Subject"] = subject
    msg["Date"] = date
    msg.set_content(body)
    for data, maintype, subtype, name, nested in attachments:
        if nested:
            alt = EmailMessage()
            alt.set_content("see csv")
            alt.add_alternative(data, maintype=maintype, subtype=subtype)
            msg.make_mixed()
            msg.attach(alt)
        else:
            msg.add_attachment(data, maintype=maintype, subtype=subtype, filename=name)
    return msg.as_bytes()


def csv_part(text: bytes, name="Full Export.csv"):
    return (text, "text", "csv", name, False)


def mailbox(spark, messages):
    base = dt.datetime(2026, 11, 30, 23, 0)
    rows = [(seq, base + dt.timedelta(minutes=seq), bytearray(content)) for seq, content in messages]
    return spark.createDataFrame(rows, "seq long, received_at timestamp, content binary")


def tiers(spark):
    return spark.createDataFrame(TIERS, TIER_SCHEMA)


def lists_of(run):
    out = {"full": set(), "digital": set(), "limited": set()}
    for r in run.lists.collect():
        out[r["tier"]].add(r["email"])
    return out


REPORT = ("﻿EmailAddress\r\n\r\n  A@X.org  \r\n u@x.org\t\r\nb@x.org,c@x.org\r\n,d@x.org\r\n"
          "\"e,f@x.org\"\r\n\"g\"\"h@x.org\"\r\n@\r\nS@Staff.example\r\nS@Staff.example\r\n"
          "s@mail.staff.example\r\nt@notstaff.example\r\n").encode("utf-8")


def test_report_cleaning_cases(spark):
    run = S.plan_sync(mailbox(spark, [(1, message("Full Export", [csv_part(REPORT)]))]), tiers(spark))
    assert not run.failed()
    assert lists_of(run)["full"] == {"a@x.org", "u@x.org", "b@x.org", "e,f@x.org", 'g"h@x.org', "@",
                                     "s@mail.staff.example", "t@notstaff.example"}
    m = {r["tier"]: r for r in run.metrics.collect()}
    assert m["full"]["staff_filtered"] == 2 and m["full"]["status"] == "ok"
    assert m["digital"]["status"] == "no_message" and m["digital"]["published"] == 0


def test_bom_then_address_on_first_line(spark):
    run = S.plan_sync(mailbox(spark, [(1, message("Full Export", [csv_part("﻿a@x.org\r\n".encode())]))]),
                      tiers(spark))
    assert lists_of(run)["full"] == {"a@x.org"}


def test_invalid_utf8_fails_and_publishes_nothing(spark, scratch):
    bad = message("Full Export", [csv_part(b"ok@x.org\r\nbad\xff@x.org\r\n")])
    mail = mailbox(spark, [(1, bad)])
    assert S.plan_sync(mail, tiers(spark)).failed()
    assert S.run_sync(spark, mail, tiers(spark), scratch, pub.version_name(1)) is None
    assert pub.read_lists(spark, scratch).count() == 0


def test_latest_by_position_not_date_and_no_fallback(spark):
    older_date_later_seq = message("Full Export", [csv_part(b"two@x.org\r\n")], date="Sun, 29 Nov 2026 23:00:00 +0000")
    first = message("Full Export", [csv_part(b"one@x.org\r\n")], date="Tue, 01 Dec 2026 23:00:00 +0000")
    run = S.plan_sync(mailbox(spark, [(1, first), (2, older_date_later_seq)]), tiers(spark))
    assert lists_of(run)["full"] == {"two@x.org"}
    assert sorted(r["seq"] for r in run.consumed.collect()) == [1, 2]
    no_csv = message("Full Export")
    run = S.plan_sync(mailbox(spark, [(1, first), (2, no_csv)]), tiers(spark))
    assert lists_of(run)["full"] == set()
    assert {r["tier"]: r["status"] for r in run.status.collect()}["full"] == "no_csv"
    assert sorted(r["seq"] for r in run.consumed.collect()) == [1, 2]


def test_attachment_forms(spark):
    octet = message("Full Export", [(b"o@x.org\r\n", "application", "octet-stream", "R.CSV", False)])
    nested = message("Digital Export", [(b"n@x.org\r\n", "text", "csv", None, True)])
    two = message("Limited Export", [csv_part(b"first@x.org\r\n", "a.csv"), csv_part(b"second@x.org\r\n", "b.csv")])
    run = S.plan_sync(mailbox(spark, [(1, octet), (2, nested), (3, two)]), tiers(spark))
    assert lists_of(run) == {"full": {"o@x.org"}, "digital": {"n@x.org"}, "limited": {"first@x.org"}}
    names = {r["tier"]: r["attachment_name"] for r in run.metrics.collect()}
    assert names == {"full": "R.CSV", "digital": "", "limited": "a.csv"}


def test_forwarded_subject_matches_case_insensitively(spark):
    fwd = message("Fwd: FULL EXPORT", [csv_part(b"f@x.org\r\n")])
    unrelated = message("Weekly statistics", [csv_part(b"u@x.org\r\n", "overdue_items.csv")])
    run = S.plan_sync(mailbox(spark, [(1, fwd), (2, unrelated)]), tiers(spark))
    assert lists_of(run)["full"] == {"f@x.org"}
    assert [r["seq"] for r in run.consumed.collect()] == [1]


def test_empty_csv_status(spark):
    run = S.plan_sync(mailbox(spark, [(1, message("Full Export", [csv_part("﻿".encode())]))]), tiers(spark))
    assert {r["tier"]: r["status"] for r in run.status.collect()}["full"] == "empty_csv"


def test_mime_parts_and_envelope(spark):
    content = message("=?utf-8?q?Full_Export_=C3=A9?=", [(b"x", "application", "pdf", "inv.pdf", False),
                                                         csv_part(b"a@x.org\r\n", "r.CSV")])
    mail = mailbox(spark, [(5, content)])
    parts = [(r["part_no"], r["content_type"], r["filename"], r["is_csv"]) for r in M.mime_parts(mail).collect()]
    assert parts == [(0, "text/plain", "", False), (1, "application/pdf", "inv.pdf", False),
                     (2, "text/csv", "r.CSV", True)]
    env = M.envelopes(mail).first()
    assert env["subject"] == "Full Export é" and env["from_address"] == "reports@example.test"
    assert env["date_header"] == dt.datetime(2026, 11, 30, 23, 5)


def test_publish_is_atomic_versioned_and_idempotent(spark, scratch):
    t = tiers(spark)
    mail1 = mailbox(spark, [(1, message("Full Export", [csv_part(b"a@x.org\r\nb@x.org\r\n")]))])
    S.run_sync(spark, mail1, t, scratch, pub.version_name(1))
    S.run_sync(spark, mail1, t, scratch, pub.version_name(1))
    assert len(pub.complete_versions(spark, scratch)) == 1
    mail2 = mailbox(spark, [(2, message("Digital Export", [csv_part(b"a@x.org\r\n")]))])
    S.run_sync(spark, mail2, t, scratch, pub.version_name(2))
    # A newer run without a full report clears full: lists are replaced, never merged.
    assert {(r["tier"], r["email"]) for r in pub.read_lists(spark, scratch).collect()} == {("digital", "a@x.org")}
    payload = {r["tier"]: (r["entries"], r["payload"]) for r in
               pub.list_payloads(pub.read_lists(spark, scratch), t).collect()}
    assert payload["full"] == ([], '{"entries":[]}')
    assert payload["digital"][0] == ["a@x.org"]


def test_report_csv_round_trip(spark, scratch):
    rows = [("full", " spaced@x.org ", ), ("full", 'q"uote,comma@x'), ("digital", "line\nbreak@x"),
            ("digital", "\ttab@x")]
    df = spark.createDataFrame(rows, "tier string, email string")
    out = scratch + "/reports"
    pub.export_report_csv(df, ["full", "digital", "limited"], out)
    back = pub.read_report_csv(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert back.where(F.col("tier") == "limited").count() == 0
    # The empty tier still has a header-only file.
    import glob
    files = glob.glob(f"{out}/tier=limited/*.csv")
    assert files and open(files[0]).read().strip() == "EmailAddress"


def test_next_run_skips_consumed_mail(spark, scratch):
    t = tiers(spark)
    first = [(1, message("Full Export", [csv_part(b"a@x.org\r\n")])),
             (2, message("Digital Export", [csv_part(b"d@x.org\r\n")]))]
    S.run_sync(spark, mailbox(spark, first), t, scratch, pub.version_name(1))
    later = first + [(3, message("Digital Export", [csv_part(b"e@x.org\r\n")]))]
    S.run_sync(spark, mailbox(spark, later), t, scratch, pub.version_name(2))
    # Full's report was consumed by the first run: the second run finds none and clears it.
    assert {(r["tier"], r["email"]) for r in pub.read_lists(spark, scratch).collect()} == {("digital", "e@x.org")}
    newest = pub.newest_attempt(spark, scratch)
    assert [r["seq"] for r in pub.read_part(spark, newest, "consumed", S.CONSUMED).collect()] == [3]


def test_date_header_without_zone_is_utc():
    content = message("x", date="Mon, 30 Nov 2026 23:05:00 -0000")
    assert M.envelope_of(content)[2] == dt.datetime(2026, 11, 30, 23, 5, tzinfo=dt.timezone.utc)


def test_malformed_messages_do_not_fail(spark):
    # Made-up broken mail: junk bytes, a bad encoded word, a truncated multipart.
    junk = [
        (1, b"\x00\xff not a message"),
        (2, b"Subject: =?utf-8?b?!!!?=\r\nFrom: <<<\r\nDate: someday\r\n\r\nbody"),
        (3, b"Subject: Full Export\r\nContent-Type: multipart/mixed; boundary=zz\r\n\r\n--zz\r\n"
            b"Content-Type: text/csv; name*=bad''x\r\n\r\na@x.org\r\n"),
        (4, b""),
    ]
    mail = mailbox(spark, junk)
    assert M.envelopes(mail).count() == 4
    assert M.mime_parts(mail).count() >= 3
    run = S.plan_sync(mail, tiers(spark))
    assert not run.failed()
    assert lists_of(run)["full"] == {"a@x.org"}


def test_landed_eml_files_feed_the_sync(spark, scratch):
    # Made-up landed mail files named by mailbox position.
    folder = f"{scratch}/inbox"
    import os
    os.makedirs(folder)
    for seq, content in [(7, message("Full Export", [csv_part(b"old@x.org\r\n")])),
                         (12, message("Full Export", [csv_part(b"new@x.org\r\n")]))]:
        with open(f"{folder}/{seq}.eml", "wb") as f:
            f.write(content)
    mail = M.read_eml_files(spark, folder)
    assert sorted(r["seq"] for r in mail.collect()) == [7, 12]
    assert lists_of(S.plan_sync(mail, tiers(spark)))["full"] == {"new@x.org"}


def test_missing_report_policies(spark, scratch):
    t = tiers(spark)
    first = [(1, message("Full Export", [csv_part(b"a@x.org\r\nb@x.org\r\n")])),
             (2, message("Digital Export", [csv_part(b"b@x.org\r\nd@x.org\r\n")]))]
    later = first + [(3, message("Digital Export", [csv_part(b"e@x.org\r\nb@x.org\r\n")]))]
    got = {}
    for policy in ("empty", "keep", "fail"):
        root = f"{scratch}/{policy}"
        S.run_sync(spark, mailbox(spark, first), t, root, pub.version_name(1))
        S.run_sync(spark, mailbox(spark, later), t, root, pub.version_name(2), on_missing=policy)
        got[policy] = ({(r["tier"], r["email"]) for r in pub.read_lists(spark, root).collect()},
                       len(pub.complete_versions(spark, root)))
    assert got["empty"] == ({("digital", "e@x.org"), ("digital", "b@x.org")}, 2)
    # Full had no new report: keep its previous set, which still outranks digital for b.
    assert got["keep"] == ({("full", "a@x.org"), ("full", "b@x.org"), ("digital", "e@x.org")}, 2)
    # Fail: the second run publishes nothing, the first snapshot stays.
    assert got["fail"] == ({("full", "a@x.org"), ("full", "b@x.org"), ("digital", "d@x.org")}, 1)


def test_untrusted_sender_cannot_replace_a_list(spark):
    from pyspark.sql import functions as F
    # A made-up report from an outside address.
    spoof = message("Full Export", [csv_part(b"attacker@x.org\r\n")]).replace(
        b"reports@example.test", b"someone@elsewhere.test")
    real = message("Full Export", [csv_part(b"a@x.org\r\n")])
    trusted = F.col("from_address") == "reports@example.test"
    run = S.plan_sync(mailbox(spark, [(1, real), (2, spoof)]), tiers(spark), trusted=trusted)
    assert lists_of(run)["full"] == {"a@x.org"}
    assert [r["seq"] for r in run.consumed.collect()] == [1]


def test_a_very_long_field_does_not_end_a_report():
    from cardtier.sources.mail import csv_first_fields
    text = 'EmailAddress\n"' + "x" * 200_000 + '"\na@example.org\n'
    assert [len(field) for field in csv_first_fields(text)] == [12, 200_000, 13]


def test_rewritten_settings_are_read_anew(spark, scratch):
    from cardtier.sources.tables import collect_config
    path = f"{scratch}/settings"
    for subject in ("old", "new"):
        spark.createDataFrame([(subject,)], "subject string").write.mode("overwrite").parquet(path)
        assert [row.subject for row in collect_config(spark.read.parquet(path))] == [subject]


def test_consumed_mail_is_left_out_before_contents_could_be_shuffled(spark):
    mail = mailbox(spark, [(1, message("Full Export")), (2, message("Full Export"))])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = M.envelopes(mail, spark.createDataFrame([(1,)], "seq long"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [r.seq for r in found.collect()] == [2]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" in plan
    assert "content" not in plan[:plan.index("Exchange")]


def test_csv_parts_are_told_without_their_data(spark):
    """Messages put together from random lines, so that most of them are malformed."""
    draw = random.Random(3)
    lines = [b"Content-Type: multipart/mixed; boundary=b", b"Content-Type: text/csv", b"Content-Type: message/rfc822", b"--b", b"--b--",
             b"", b"", b" name=a.csv", b"Content-Disposition: attachment;", b"\tfilename=a.csv", b"ann@example.test", b"QUJD" * 19,
             b"\xff\xfe: x", b"a b: c", b"From someone", "café\u0085Content-Type: text/csv".encode()]
    mails = [b"".join(draw.choice(lines) + draw.choice([b"\r\n", b"\n", b"\n", b"\r"]) for _ in range(draw.randint(0, 25))) for _ in range(400)]
    mails = [lines[0] + b"\n\n--b\n" + m if i % 2 else m for i, m in enumerate(mails)]
    large = message("Full Export", [csv_part(b"ann@example.test\r\n" * 20_000)])
    mail = mailbox(spark, enumerate([*mails, large]))
    found = {r.seq: r.has_csv for r in M.csv_flags(mail).collect()}
    assert found == {i: M.first_csv(m) is not None for i, m in enumerate([*mails, large])}
    assert 20 < sum(found.values()) < 380
    assert mail.select(F.octet_length(M.outline())).collect()[-1][0] < len(large) / 20
