"""The filter audit equals applying the filters one after another."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from cardtier.llm.filter_audit import audit_filters, distinct_words, measure_texts
from cardtier.llm.words import text_slices

ODD_TEXTS = [None, "", " ", "a", " a", "a ", "É é Ü#", "word word Word", "x" * 300 + " " + "x" * 299 + "y " + "x" * 300, "日本 語 日",
             "end", "end", "\n\n$ a|b\r\n", "12345678 123456789 12345678 123456780"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures():
    found = np.concatenate([measure_texts(part) for part in text_slices(pa.array(ODD_TEXTS))])
    for text, row in zip(ODD_TEXTS, found.tolist()):
        own = words(text)
        assert row == [len(own), len(set(own)), len(re.findall("[A-Z]", text or "")), len(text or ""),
                       len(re.findall("[#$%&*|]", text or ""))], text


def test_equal_hashes_do_not_merge_words(monkeypatch):
    monkeypatch.setattr("cardtier.llm.filter_audit.span_hashes", lambda data, begins, ends: np.zeros(len(begins), np.uint64))
    data = np.frombuffer(b"ab cd ab ef", np.uint8)
    begins, ends = np.array([0, 3, 6, 9]), np.array([2, 5, 8, 11])
    assert distinct_words(data, begins, ends, np.zeros(4, np.int64), 1).tolist() == [3]


@pytest.fixture(scope="module")
def audited(spark, rows):
    """Documents with a repeated text, a null source and columns named like those of the audit."""
    rows = [(i, text, source) for i, text, _, source in rows] + [(500 + i, text, "s0") for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, part string, kept int")
    labels = {i: (i % 3 == 0, i % 5 == 0) for i, *_ in rows if i % 4}
    table = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(999, 1, 1), (1, None, None)],
                                  "doc_id long, quality int, toxic int")
    return rows, labels, audit_filters(docs.repartition(3), table).collect()


def test_equals_filtering_in_turn(audited):
    rows, labels, found = audited
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, source in rows:
        own, text = words(text), text or ""
        fails = {"A": len(own) < 200, "B": 100 * len(set(own)) < 50 * len(own), "D": bool(re.search("[#$%&*|]", text)),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "E": first[text] < i}
        parts[source or ""].append(({f for f in fails if fails[f]}, *labels.get(i, (False, False))))
    expected, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                    sum(d[1] for d in gone), sum(d[2] for d in gone))
    assert len(found) == len(expected)
    for r in found:
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_empty_table(spark, nothing):
    assert audit_filters(nothing, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
