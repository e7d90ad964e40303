"""Landed CSV files give the same fields however Spark cuts them."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from cardtier.operators import publish as pub
from cardtier.plans.sync import sync_landed
from cardtier.sources.landed_csv import InvalidReport, read_landed_csv
from cardtier.sources.mail import BOM, csv_first_fields, decode_payload
from test_mail import tiers


@pytest.fixture()
def small_pieces(spark):
    """Files are cut every few hundred bytes, so that records begin in one piece and end in another."""
    keys = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def made_up_csv(seed: int) -> bytes:
    draw = random.Random(seed)
    fields = ["a@x.org", '"b@x.org"', '"c@x.org\n"', '"two\r\nlines, one ""field"""', 'stray"quote@x.org', "", '""', "é@x.org",
              '"' + "long\n" * 120 + '"', '"closed"then more', "spaced @x.org "]
    return b"".join(",".join(draw.choice(fields) for _ in range(draw.randint(1, 3))).encode() + draw.choice([b"\n", b"\r\n"])
                    for _ in range(150))


def test_fields_equal_those_of_one_reader(spark, small_pieces, scratch):
    files = {f"{i}.csv": (BOM if i % 2 else b"") + made_up_csv(i) for i in range(4)}
    files |= {"open.csv": b'x@x.org\n"never closed\n' + b"y@x.org\n" * 200, "empty.csv": b"", "marked.csv": BOM + b'"q@x.org"'}
    for name, data in files.items():
        Path(scratch, name).write_bytes(data)
    found = read_landed_csv(spark, scratch)
    assert found.rdd.getNumPartitions() > 20
    by_file = {name: [] for name in files}
    for row in found.collect():
        by_file[row["file"].rsplit("/", 1)[-1]].append(row["value"].rstrip("\n"))
    # The last line break of a file is not part of a field, except in one that is never closed.
    assert {name: sorted(values) for name, values in by_file.items()} == {
        name: sorted(v.rstrip("\n") for v in csv_first_fields(decode_payload(data))) for name, data in files.items()}


def test_lists_of_landed_reports(spark, small_pieces, scratch):
    reports = {"tier=full/1.csv": b"EmailAddress\nA@x.org\n", "tier=full/2.csv": b'"b@x.org\n",more\nz@staff.example\n',
               "tier=limited/1.csv": b"c@x.org\na@x.org\nnone\n"}
    for name, data in reports.items():
        Path(scratch, "in", name).parent.mkdir(parents=True, exist_ok=True)
        Path(scratch, "in", name).write_bytes(data)
    sync_landed(spark, f"{scratch}/in", tiers(spark), f"{scratch}/lists", "1")
    lists = {tuple(r) for r in pub.read_lists(spark, f"{scratch}/lists").collect()}
    assert lists == {("full", 0, "a@x.org"), ("full", 0, "b@x.org"), ("limited", 2, "c@x.org")}
    Path(scratch, "in/tier=limited/2.csv").write_bytes(b"d@x.org\n\xff@x.org\n")
    with pytest.raises(InvalidReport, match="2.csv"):
        sync_landed(spark, f"{scratch}/in", tiers(spark), f"{scratch}/lists", "2")
    assert [v for v, _ in pub.complete_versions(spark, f"{scratch}/lists")] == ["1"]
