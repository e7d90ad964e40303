"""Rows of the report-mail jobs, worked out by hand for a small made-up mailbox."""

from __future__ import annotations

import datetime as dt

import pytest

from cardtier.jobs import mail as jobs
from test_mail import csv_part, message, tiers

D = dt.date
#: (seq, received, message): two nights of made-up reports.  The digital one of the second night is broken.
MAIL = [
    (1, dt.datetime(2026, 11, 30, 23, 5), message("Full Export", [csv_part(b"\xef\xbb\xbfEmailAddress\r\nA@x.org \r\nb@x.org\r\n")])),
    (2, dt.datetime(2026, 11, 30, 23, 6), message("Digital Export", [csv_part(b"a@x.org\nc@x.org,more\n", "d.csv")])),
    (3, dt.datetime(2026, 11, 30, 23, 40), message("RE: full export")),
    (4, dt.datetime(2026, 12, 1, 23, 5), message("Full Export", [csv_part(b'"b@x.org\n"\n\n\nd@x.org\njoe@staff.example\n', "full.csv")])),
    (5, dt.datetime(2026, 12, 1, 23, 6), message("Fwd: DIGITAL EXPORT", [csv_part(b"", "empty.csv")])),
    (6, dt.datetime(2026, 12, 2, 9, 0), message("invoice", [csv_part(b"\xff\xfe", "broken.csv")])),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("reports")
    rows = [(seq, at, bytearray(content)) for seq, at, content in MAIL]
    spark.createDataFrame(rows, "seq long, received_at timestamp, content binary").write.parquet(f"{path}/report_mail.parquet")
    tiers(spark).write.parquet(f"{path}/tiers.parquet")
    return str(path)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_decode_report(spark, folder):
    assert rows(jobs.decode_report(spark, folder)) == [
        (1, True, True, 33), (2, True, False, 21), (4, True, False, 39), (5, True, False, 0), (6, False, False, None)]


def test_csv_first_column(spark, folder):
    assert rows(jobs.csv_first_column(spark, folder)) == [
        (1, 1, "EmailAddress"), (1, 2, "A@x.org "), (1, 3, "b@x.org"), (2, 1, "a@x.org"), (2, 2, "c@x.org"),
        (4, 1, "b@x.org\n"), (4, 2, "d@x.org"), (4, 3, "joe@staff.example")]


def test_report_stats(spark, folder):
    assert rows(jobs.report_stats(spark, folder)) == [
        ("digital", 2, "empty.csv", 0), ("full", 3, "full.csv", 39), ("limited", 0, None, None)]


def test_fill_missing_tiers(spark, folder):
    assert rows(jobs.fill_missing_tiers(spark, folder)) == [
        ("digital", "empty_csv", None), ("full", "ok", "b@x.org"), ("full", "ok", "d@x.org"), ("limited", "no_message", None)]


def test_report_delivery_audit(spark, folder):
    assert rows(jobs.report_delivery_audit(spark, folder)) == [
        (D(2026, 11, 30), "digital", 1, 1, 1, 0, 2), (D(2026, 11, 30), "full", 2, 1, 1, 0, 3), (D(2026, 11, 30), "limited", 0, 0, 0, 0, None),
        (D(2026, 12, 1), "digital", 1, 1, 1, 1, 5), (D(2026, 12, 1), "full", 1, 1, 1, 0, 4), (D(2026, 12, 1), "limited", 0, 0, 0, 0, None)]


def test_list_changes(spark, folder):
    found = rows(jobs.list_changes(spark, folder, D(2026, 11, 30), D(2026, 12, 1)))
    assert found == [("a@x.org", "full", None, "removed"), ("c@x.org", "digital", None, "removed"), ("d@x.org", None, "full", "added")]
