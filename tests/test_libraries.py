"""Many libraries synced at once: as if each were alone.  All mail here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardtier.operators import publish as pub
from cardtier.plans.libraries import lists_in_force, sync_libraries
from cardtier.plans.sync import run_sync
from cardtier.sources.tables import Tables
from test_mail import csv_part, message, tiers

MAIL = "library string, seq long, received_at timestamp, content binary"


def mailbox(spark, rows):
    return spark.createDataFrame([(library, seq, dt.datetime(2026, 12, seq, 23), bytearray(message(subject, [csv_part(csv)])))
                                  for library, seq, subject, csv in rows], MAIL)


def in_force(spark, root):
    return sorted(map(tuple, lists_in_force(spark, root).select("library", "tier", "email").collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_library_as_if_alone(spark, data_root, scratch, folder):
    if not (data_root / folder).is_dir():
        pytest.skip(f"no tables in {folder}")
    t = Tables(spark, str(data_root / folder))
    mail = t.run_mail.withColumnRenamed("run", "library")
    attempt = sync_libraries(mail, t.tiers, f"{scratch}/all", "1")
    got = sorted(map(tuple, lists_in_force(spark, f"{scratch}/all").collect()))
    expected, failed, consumed = [], set(), set()
    for (library,) in mail.select("library").distinct().collect():
        alone = run_sync(spark, mail.where(F.col("library") == library).drop("library"), t.tiers, f"{scratch}/{library}", "1")
        if alone is None:
            failed.add(library)
            continue
        expected += [(library, *r) for r in pub.read_part(spark, alone, "lists", pub.LISTS).collect()]
        consumed |= {(library, r.seq) for r in spark.read.parquet(f"{alone}/consumed").collect()}
    assert got == sorted(expected) != []
    assert failed and {r.library for r in spark.read.parquet(f"{attempt}/libraries").where("failed").collect()} == failed
    assert {(r.library, r.seq) for r in spark.read.parquet(f"{attempt}/consumed").collect()} == consumed


def test_a_failed_library_keeps_its_lists_and_mail(spark, scratch):
    first = [("01", 1, "Full Export", b"a@x.org\r\n"), ("1", 1, "Digital Export", b"a@x.org\r\nb@x.org\r\n")]
    sync_libraries(mailbox(spark, first), tiers(spark), scratch, "1")
    start = [("01", "full", "a@x.org"), ("1", "digital", "a@x.org"), ("1", "digital", "b@x.org")]
    assert in_force(spark, scratch) == start
    second = first + [("01", 2, "Full Export", b"bad\xff@x.org\r\n"), ("01", 3, "Digital Export", b"d@x.org\r\n"),
                      ("1", 2, "Full Export", b"a@x.org\r\n")]
    attempt = sync_libraries(mailbox(spark, second), tiers(spark), scratch, "2")
    assert in_force(spark, scratch) == [("01", "full", "a@x.org"), ("1", "full", "a@x.org")]
    assert sync_libraries(mailbox(spark, second), tiers(spark), scratch, "2") == attempt  # a repeated run adds nothing
    third = second + [("01", 4, "Full Export", b"good@x.org\r\n")]
    sync_libraries(mailbox(spark, third), tiers(spark), scratch, "3")
    # Library 01 takes up the mail of its failed run; library 1 has no new report, so its lists are emptied.
    assert in_force(spark, scratch) == [("01", "digital", "d@x.org"), ("01", "full", "good@x.org")]


def test_no_mail_at_all(spark, scratch):
    sync_libraries(spark.createDataFrame([], MAIL), tiers(spark), scratch, "1")
    assert lists_in_force(spark, scratch).count() == 0
