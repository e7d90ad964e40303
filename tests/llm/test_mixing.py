"""Targets equal those of clamping and sharing again, round by round, ties included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cardtier.llm.mixing import cyclic_weights, mix_sources, mixing_plan, water_fill


def shared_by_rounds(sizes, weights, epochs=3):
    caps, targets, free = {s: n * epochs for s, n in sizes.items()}, {}, set(sizes)
    left = sum(sizes.values())
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > caps[s] * (1 + 1e-12)}
        for s in over or free:
            targets[s] = caps[s] if over else level * weights[s]
        left -= sum(caps[s] for s in over)
        free -= over or set(free)
    return targets


@pytest.mark.parametrize("sizes", [[10_000] * 6, [100, 100, 100, 0, 0, 5000], [1, 2, 3, 10, 20, 30, 9000], [7]])
def test_ties_and_caps(spark, sizes):
    sources = {f"s{i}": n for i, n in enumerate(sizes)}
    table = spark.createDataFrame(list(sources.items()), "source string, source_size long")
    found = {r.source: r.target for r in water_fill(cyclic_weights(table)).collect()}
    expected = shared_by_rounds(sources, {s: i % 3 + 1 for i, s in enumerate(sources)})
    assert found == pytest.approx(expected)


def test_random_sources(spark):
    draw = random.Random(3)
    for _ in range(5):
        sources = {f"s{i:02}": draw.choice([10, 100, 1000, 100_000]) for i in range(draw.randint(2, 12))}
        table = spark.createDataFrame(list(sources.items()), "source string, source_size long")
        found = {r.source: r.target for r in water_fill(cyclic_weights(table)).collect()}
        assert found == pytest.approx(shared_by_rounds(sources, {s: i % 3 + 1 for i, s in enumerate(sources)}))


def test_capped_source_and_columns_named_like_the_plan(spark):
    """A source of very many short documents reaches its cap, and each is then taken three times."""
    small = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"), F.lit("a").alias("source"))
    large = spark.range(20_000, 20_010).select("id", F.repeat(F.lit("x "), 100_000), F.lit("b"))
    docs = small.union(large).withColumn("whole", F.lit(1)).withColumn("last_extra", F.lit(2)).withColumn("target", F.lit(3))
    _, plan = mixing_plan(docs)
    assert {r.source: r.target for r in plan.collect()}["a"] == 60_000
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("source = 'a'").groupBy("doc_id").count().agg(F.min("count"), F.max("count"), F.count("*")).first() == (3, 3, 20_000)
