"""Address normalisation and the filters built on it."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardtier.functions.addresses import (
    WHITESPACE, is_blank_sql, is_list_address, is_staff, normalize_address, normalize_sql,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whitespace_set_is_pythons():
    assert WHITESPACE == "".join(c for c in map(chr, range(0x110000)) if c.isspace())


def test_normalize_matches_strip_lower(spark):
    values = ["  A@X.org ", " u@x.org\t", "　İlkay@X.example ", "ΣΟΦΙΑ@x.gr",
              "a b@x", "\r\n", "", None, "\x1cq@x\x85"]
    got = _one(spark, values, normalize_address)
    assert got == [None if v is None else v.strip().lower() for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ@.-_ ë") + list(WHITESPACE[:6]) + ["İ"]),
                        max_size=12), min_size=1, max_size=20))
def test_normalize_idempotent_and_python_equal(spark, values):
    once = _one(spark, values, normalize_address)
    assert once == [v.strip().lower() for v in values]
    assert _one(spark, once, normalize_address) == once


def test_sql_normalisation_trims_spaces_only(spark):
    assert _one(spark, ["  A@B ", "\tA@B\t", None], normalize_sql) == ["a@b", "\ta@b\t", None]


def test_blank_in_padded_sql_sense(spark):
    got = _one(spark, [None, "", "   ", "\t", " ", "x "], is_blank_sql)
    assert got == [True, True, True, False, False, False]


def test_staff_domain_is_exact_and_lower_cased(spark):
    values = ["s@staff.example", "s@mail.staff.example", "t@notstaff.example", "x@staff_example"]
    assert _one(spark, values, lambda c: is_staff(c, "Staff.Example")) == [True, False, False, False]


def test_list_address_needs_at_sign(spark):
    values = ["@", "none", "a@b", "s@staff.example", None]
    assert _one(spark, values, lambda c: is_list_address(c, "staff.example")) == [True, False, True, False, False]
