"""Near-duplicate classes hold the links that a comparison of all pairs finds."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from cardtier.llm.near_duplicates import band_keys, duplicate_classes, one_per_class, possible_partners, similar_pairs, slot_weights


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_classes_hold_the_links_of_a_large_family(spark):
    """Made-up near copies, many of which are too far from the others to be linked, and unrelated texts."""
    draw = random.Random(2)

    def words(n):
        return ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n)]

    base, rows = words(150), []
    for i in range(400):
        text = list(base)
        for _ in range(draw.randint(0, 7)):
            text[draw.randrange(len(text))] = words(1)[0]
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, " ".join(words(100))) for i in range(50)]
    found = {r.doc_id: r.class_id for r in duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: shingles(text) for i, text in rows}
    linked = apart = 0
    for (a, x), (b, y) in combinations(sets.items(), 2):
        similarity = len(x & y) / len(x | y)
        linked += similarity >= 0.8
        apart += similarity >= 0.8 and found[a] != found[b]
    assert linked > 1000 and apart <= 0.1 * linked
    assert all(found[i] == i for i in sets if i >= 1000)


def test_every_pair_that_may_be_linked_is_a_candidate(spark):
    """Made-up near copies; half of them repeat one passage so often that it outweighs all else they have."""
    draw = random.Random(8)

    def words(n):
        return ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n)]

    base, rows = words(60), []
    for i in range(24):
        text = list(base)
        text[draw.randrange(60)] = "changed"
        rows.append((i, " ".join(text if i % 2 else words(40) + base[:12] * 40)))
    texts = spark.createDataFrame(rows, "node long, text string")
    weights = spark.sparkContext.broadcast(slot_weights(texts))
    members = band_keys(texts, weights).selectExpr("node", "node as root", "size", "0 as part", "bits").toArrow()
    found = possible_partners(members, 0.8)
    pairs = texts.toDF("a", "text_a").join(texts.toDF("b", "text_b"), F.expr("a < b"))
    linked = {(r.a, r.b) for r in similar_pairs(pairs, weights, 0.8).where("linked").collect()}
    assert len(linked) > 60 and any(a % 2 == 0 for a, _ in linked)
    assert linked <= set(zip(found["a"].to_pylist(), found["b"].to_pylist()))


def test_one_document_of_each_class_stays(spark):
    draw = random.Random(6)
    long = [" ".join(draw.choice("abcdefghijklmnopqrstuvwxyz") * 3 for _ in range(80)) for _ in range(3)]
    rows = [(1, long[0]), (2, long[0]), (2, long[1]), (3, long[0] + " end"), (4, long[2]), (4, long[2]), (5, None), (6, ""), (7, "")]
    docs = spark.createDataFrame([(*row, row[0], "x") for row in rows], "doc_id long, text string, node int, root string")
    kept = one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, (r.text or "")[:3]) for r in kept.collect()) == sorted(
        [(1, long[0][:3]), (2, long[1][:3]), (4, long[2][:3]), (5, ""), (6, ""), (7, "")])


def test_empty_table(nothing):
    assert one_per_class(nothing).collect() == []
