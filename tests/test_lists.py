"""Priority resolution, set algebra and ordered positions."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardtier.operators import lists as L
from cardtier.operators.joins import salted_join
from cardtier.operators.ordering import sorted_positions

TIERS = [("full", 0), ("digital", 1), ("limited", 2)]


def _tiers(spark):
    return spark.createDataFrame(TIERS, "tier string, priority int")


def _sets(spark, full, digital, limited):
    rows = [(t, p, e) for (t, p), members in zip(TIERS, (full, digital, limited)) for e in members]
    return spark.createDataFrame(rows, "tier string, priority int, email string")


def _by_tier(df):
    out = {t: set() for t, _ in TIERS}
    for r in df.collect():
        out[r["tier"]].add(r["email"])
    return out


def test_priority_cases(spark):
    sets = _sets(spark, "abc", "bcde", "acef")
    lists = L.resolve_priority(sets.select("priority", "email"), _tiers(spark))
    assert _by_tier(lists) == {"full": set("abc"), "digital": set("de"), "limited": set("f")}
    assert L.overlap_removed_count(sets).first()["removed"] == 5


def test_missing_top_tier_surfaces_lower_memberships(spark):
    sets = _sets(spark, "", "bcde", "acef")
    lists = L.resolve_priority(sets.select("priority", "email"), _tiers(spark))
    assert _by_tier(lists) == {"full": set(), "digital": set("bcde"), "limited": set("af")}
    assert L.overlap_removed_count(sets).first()["removed"] == 2


def test_set_algebra_laws(spark):
    rnd = random.Random(7)
    pool = [f"u{i}@x.org" for i in range(60)]
    f, d, l_ = (set(rnd.sample(pool, k)) for k in (25, 20, 30))
    sets = _sets(spark, f, d, l_)
    union = {r["email"] for r in L.list_union(sets, ["full", "digital"]).collect()}
    assert union == f | d
    inter = {(r["tier"], r["email"]) for r in L.list_intersect(sets).collect()}
    assert inter == {("digital", e) for e in d & f} | {("limited", e) for e in l_ & (f | d)}
    exc = {(r["tier"], r["email"]) for r in L.list_except(sets, 0).collect()}
    assert exc == {("digital", e) for e in d - f} | {("limited", e) for e in l_ - f - d}
    lists = L.resolve_priority(sets.select("priority", "email"), _tiers(spark))
    assert {(r["tier"], r["email"]) for r in lists.collect()} == exc | {("full", e) for e in f}
    removed = L.overlap_removed_count(sets).first()["removed"]
    assert removed == len(d & f) + len(l_ & (f | d)) == sets.count() - lists.count()


def test_sorted_positions_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(t, p, f"{rnd.choice('aAbZ')}{rnd.randrange(10**6)}") for t, p in TIERS for _ in range(300)]
    rows += [("full", 0, "Z"), ("full", 0, "a")]  # 'Z' sorts before 'a' by code point
    df = spark.createDataFrame(rows, "tier string, priority int, email string").repartition(5)
    got = {(r["tier"], r["email"], r["position"])
           for r in sorted_positions(df, ["priority", "tier"], ["email"]).collect()}
    want = set()
    for t, _ in TIERS:
        for i, e in enumerate(sorted(e for tt, _, e in rows if tt == t), start=1):
            want.add((t, e, i))
    assert got == want


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(500)] + [(999, None)], "id long, k string")
    right = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "k string, v int")
    for how in ("left", "inner", "left_anti", "left_semi"):
        plain = sorted(map(tuple, left.join(right, "k", how).collect()), key=str)
        salted = sorted(map(tuple, salted_join(left, right, "k", ["id"], how, hot_rows=50).collect()), key=str)
        assert plain == salted, how


def test_build_lists_from_tables_is_disjoint_and_clean(spark, sf001):
    from cardtier.jobs import accounts as jobs
    lists = jobs.build_lists_direct(spark, sf001)
    assert lists.count() == lists.select("email").distinct().count()
    bad = lists.where(~F.col("email").contains("@") | F.col("email").endswith("@staff.example")
                      | (F.col("email") != F.lower(F.trim("email"))))
    assert bad.count() == 0



@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(TIERS), st.sampled_from([f"a{i}@x" for i in range(12)])), max_size=30))
def test_resolution_is_disjoint_and_keeps_the_union(spark, memberships):
    rows = [(t, p, e) for (t, p), e in memberships]
    sets = spark.createDataFrame(rows, "tier string, priority int, email string")
    lists = [tuple(r) for r in L.resolve_priority(sets.select("priority", "email"), _tiers(spark)).collect()]
    emails = [e for _, _, e in lists]
    assert len(emails) == len(set(emails))
    assert set(emails) == {e for _, _, e in rows}
    best = {}
    for t, p, e in rows:
        best[e] = min(best.get(e, 99), p)
    assert {(e, p) for _, p, e in lists} == set(best.items())
