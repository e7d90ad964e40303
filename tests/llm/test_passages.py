"""Shared passages cover exactly the words that a plain search finds."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from cardtier.llm import words
from cardtier.llm.passages import shared_passages, shared_stretches


def shared_words(texts: dict[int, list[str]], size: int) -> dict[int, set[int]]:
    """For each text the places inside some window of ``size`` words that another text has too."""
    owners = defaultdict(set)
    for doc, words in texts.items():
        for i in range(len(words) - size + 1):
            owners[tuple(words[i:i + size])].add(doc)
    return {doc: {i + k for i in range(len(words) - size + 1) if len(owners[tuple(words[i:i + size])]) > 1 for k in range(size)}
            for doc, words in texts.items()}


def quotations(draw: random.Random) -> dict[int, list[str]]:
    """Made-up texts that quote stretches of a few sources, so that many share parts of the same passage."""
    sources = [[f"s{k}w{i}" for i in range(160)] for k in range(4)]
    texts = {}
    for doc in range(150):
        words = [f"d{doc}a{i}" for i in range(draw.randrange(30))]
        for _ in range(draw.randint(1, 3)):
            source, first = draw.choice(sources), draw.randrange(130)
            words += source[first:first + draw.randint(15, 110)] + [f"d{doc}b{len(words)}"]
        texts[doc] = words
    return texts


def varied_copies(draw: random.Random) -> dict[int, list[str]]:
    """Made-up copies of one text, each with some words exchanged."""
    return {doc: [f"other{draw.randrange(3)}" if draw.random() < 0.02 else f"w{i}" for i in range(300)] for doc in range(80)}


@pytest.mark.parametrize("made", [quotations, varied_copies])
def test_passages_cover_all_shared_words(spark, made):
    texts = made(random.Random(11))
    expected = shared_words(texts, 50)
    found = defaultdict(set)
    for row in shared_passages(spark.createDataFrame([(d, " ".join(w)) for d, w in texts.items()], "doc_id long, text string")).collect():
        passage = texts[row.doc_id][row.first_word:row.first_word + row.n_words]
        assert row.n_words >= 50 and " ".join(passage) in " ".join(texts[row.other_id])
        found[row.doc_id] |= set(range(row.first_word, row.first_word + row.n_words))
    assert {doc: places for doc, places in expected.items() if places} == dict(found)


def test_compared_texts_are_hashed_together(monkeypatch):
    shared = [f"s{i}" for i in range(60)]
    pairs = [([f"a{k}"] * k + shared + ["end"] * (k % 3), [f"b{k}"] * 4 + shared[:55 if k % 2 else 20]) for k in range(40)]
    texts = [pa.array([" ".join(pair[side]) for pair in pairs]) for side in range(2)]
    hits = pa.array([[{"place": k + 5, "other_place": 9}] for k in range(40)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array(range(100, 140)), hits, *texts],
                                       ["node", "other", "hits", "text", "other_text"])
    calls, hash_spans = [], words.span_hashes
    monkeypatch.setattr(words, "span_hashes", lambda *spans: calls.append(1) or hash_spans(*spans))
    found = shared_stretches(batch, 50).to_pylist()
    assert len(calls) == 2  # one for each column of texts
    for k, (row, text) in enumerate(zip(found, texts[0], strict=True)):
        first, size = (k, 55) if k % 2 else (k + 5, 0)
        hashes = words.windows(words.split_words(next(words.text_slices(pa.array([text.as_py()])))), 50)[0].view("int64")
        edges = [hashes[k - 1], hashes[k + 6]] if k % 2 else []
        assert row == {"node": k, "other": 100 + k, "first_word": first, "n_words": size, "edges": edges}
    assert shared_stretches(batch.slice(0, 0), 50).num_rows == 0
