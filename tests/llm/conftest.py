"""Made-up documents for the tests of the training-data operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text, lang, source): prose of invented words, copies, null, empty, blank and repeated rows."""
    draw = random.Random(4)
    vocabulary = {lang: ["".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(400)]
                  for lang, letters in (("en", "thewoand"), ("de", "schüiegn"), ("fr", "éauxvoir"), ("es", "ñoslaceí"))}
    found = []
    for i in range(160):
        lang = "en de fr es".split()[i % 4]
        found.append((i, " ".join(draw.choice(vocabulary[lang]) for _ in range(draw.randint(60, 200))), lang, f"s{i % 3}"))
    found += [(200, found[0][1], "en", "s0"), (201, found[4][1] + " one more end", "en", None)]
    found += [(202, None, "en", "s1"), (203, "", "de", "s1"), (204, " \n\t", None, None), (205, "two words", "en", "s2")]
    found += [(206, found[1][1][:300] + "\n" + found[8][1], "de", "s2"), (206, found[1][1][:300] + "\n" + found[8][1], "de", "s2")]
    return found


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).persist()


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
