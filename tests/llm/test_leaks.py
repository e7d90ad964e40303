"""Short benchmark items are found as exact copies."""

from __future__ import annotations

from cardtier.llm.leaks import find_leaks


def test_short_items(spark):
    """Made-up questions of fewer words than a mask spans."""
    items = [(1, "which river runs through the old town of lorm today"), (2, "name the capital"), (3, ""), (4, None)]
    docs = [(10, "first some words, then: Which river runs through the old town of Lorm today? and more words"),
            (11, "which river runs through the new town of lorm today"), (12, "please name the capital of it"), (13, "Name the capital!"),
            (14, ""), (15, None), (10, "which river runs through the old town of lorm today")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(10, 1, 10), (13, 2, 3)]
