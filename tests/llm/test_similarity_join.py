"""The similarity join equals a comparison of all pairs, also within a family of near copies."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cardtier.llm import similarity_join as join
from cardtier.llm.bitmaps import Bitmaps, differing_bits, parity_bits


def sets_of(rows, size=4):
    found = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        found.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size
                     else {tuple(words)} if words else set())
    return found


def all_pairs_components(rows, percent):
    sets, root = sets_of(rows), list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                root[find(i)] = find(j)
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        first[find(i)] = min(first.get(find(i), doc_id), doc_id)
    return {doc_id: (len(sets[i]), first[find(i)]) for i, (doc_id, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def family():
    """Made-up near copies of two texts, of which no two are linked by rule, among texts with one passage in common."""
    draw = random.Random(8)

    def words(n):
        return ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n)]

    bases, passage, rows = [words(120), words(60)], words(30), []
    for i in range(220):
        text = list(bases[i % 2])
        for _ in range(draw.randint(1, 5)):
            text[draw.randrange(len(text))] = words(1)[0]
        rows.append((i, " ".join(text)))
    rows += [(300 + i, " ".join(words(40) + passage + words(40))) for i in range(60)]
    return rows + [(400, None), (401, ""), (402, " \t\n"), (403, "Two words"), (404, "two  WORDS"), (405, rows[5][1].upper()),
                   (406, "a b c d e f g h i j"), (407, "a b c d e f g h i j k"), (408, "x " * 5000)]


@pytest.mark.parametrize("rare,block", [(join.RARE, join.BLOCK), (0, 32)])
def test_equals_all_pairs(spark, family, monkeypatch, rare, block):
    monkeypatch.setattr(join, "RARE", rare)  # 0: every shingle is indexed in combinations, as in very large tables
    monkeypatch.setattr(join, "BLOCK", block)
    docs = spark.createDataFrame([(i, text, 1, 2) for i, text in family], "doc_id long, text string, node int, root int").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join.similar_components(docs).collect()}
    assert found == all_pairs_components(family, 85)


@pytest.mark.parametrize("percent", [70, 85])
def test_similar_sets_share_a_key(percent):
    draw = np.random.default_rng(3)
    for _ in range(3000):
        size = int(draw.integers(1, 60))
        common = draw.integers(1, 2**63, size, dtype=np.uint64)
        x, y = (np.unique(np.append(common, draw.integers(1, 2**63, int(draw.integers(0, size // 4 + 2)), dtype=np.uint64))) for _ in "xy")
        if 100 * len(common) < percent * len(np.union1d(x, y)):
            continue
        counts = draw.choice([1, 100], join.SLOTS, p=[0.1, 0.9])
        assert set(join.index_keys(x, counts, percent)) & set(join.index_keys(y, counts, percent))


def test_bitmaps_never_overstate_the_difference():
    draw = np.random.default_rng(5)
    for size in (1, 10, 100, 1000):
        x = np.unique(draw.integers(1, 2**63, size, dtype=np.uint64))
        sets = [x, np.unique(np.append(x[: size // 2], draw.integers(1, 2**63, 2 * size, dtype=np.uint64))), x[: size // 2 + 1], x]
        bits = [parity_bits(own) for own in sets]
        for a, own in enumerate(sets):
            rows, differing = Bitmaps(bits).differing(a)
            for b, n in zip(rows, differing):
                assert n == differing_bits(bits[a], bits[b]) <= len(np.setxor1d(own, sets[b]))
            assert a in rows


def test_empty_table(nothing):
    assert join.similar_components(nothing).collect() == []
