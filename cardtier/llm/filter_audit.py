"""Audit how quality filters interact: what each removes, in every order in which they can be applied.

A byte transducer reads the UTF-8 bytes of all texts once.  Its tables say, for
each state (between words, inside a word) and byte, which state follows and
whether a word begins or ends, a code point or a capital letter is read, or one
of the watched symbols.  The state after a byte depends on that byte alone, so
numpy looks up all positions at once.  The word spans go into a hash table that
compares their bytes before it takes two for the same word, which gives exact
numbers of distinct words.

From then on only numbers matter.  Documents are counted by the set of filters
that they fail; how many survive each set of filters follows from that, and from
those few numbers every order of the filters.

A null text counts as empty, a null source as the empty string.  A document
without a label is neither good nor toxic; with several labels, one that says so
is enough.  Of equal texts all but those with the smallest id are repeats; rows
with equal ids are not repeats of each other.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardtier.llm.words import Texts, mix, span_hashes, text_slices
from cardtier.session import new_work_dir, table_path

SYMBOLS = b"#$%&*|"
MEASURES = ("n_words", "n_distinct", "n_capitals", "n_code_points", "n_symbols")
#: When a document fails each filter, by its measures and ``is_repeat``.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_repeat",
}

BEGINS, ENDS, CODE_POINT, CAPITAL, SYMBOL = 1, 2, 4, 8, 16
#: Longer words are compared one by one.
LONGEST_TOGETHER = 64


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state (1: inside a word) after each byte, and what each state (row) and byte (column) puts out."""
    byte = np.arange(256)
    inside = ~np.isin(byte, [9, 10, 11, 12, 13, 32])
    own = CODE_POINT * (byte & 0xC0 != 0x80) + CAPITAL * ((byte >= 65) & (byte <= 90)) + SYMBOL * np.isin(byte, list(SYMBOLS))
    return inside.astype(np.uint8), np.stack([own + BEGINS * inside, own + ENDS * ~inside]).astype(np.uint8)


NEXT, OUTPUT = _transducer()


def _same_bytes(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the spans ``a`` hold the same bytes as the spans ``b``, compared eight bytes at a time."""
    eight = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    same = sizes[a] == sizes[b]
    open_pairs, done = np.flatnonzero(same & (a != b)), 0
    while len(open_pairs) and done < LONGEST_TOGETHER:
        x, y = a[open_pairs], b[open_pairs]
        differ = eight[begins[x] + done].view("<u8")[:, 0] ^ eight[begins[y] + done].view("<u8")[:, 0]
        rest = sizes[x] - done
        differ <<= (8 * np.maximum(8 - rest, 0)).astype(np.uint64)  # bytes beyond the word do not count
        same[open_pairs[differ > 0]] = False
        open_pairs, done = open_pairs[(differ == 0) & (rest > 8)], done + 8
    for pair in open_pairs:
        x, y, size = begins[a[pair]], begins[b[pair]], sizes[a[pair]]
        same[pair] = np.array_equal(data[x:x + size], data[y:y + size])
    return same


def distinct_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Number of distinct words of each text, by a hash table that holds one span of each."""
    key = mix(span_hashes(data, begins, ends) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    padded, sizes = np.append(data, np.zeros(LONGEST_TOGETHER + 8, np.uint8)), ends - begins
    slots = 1 << (2 * len(begins) + 1).bit_length()
    table = np.full(slots, -1)
    left, slot = np.arange(len(begins)), (key & np.uint64(slots - 1)).astype(np.int64)
    while len(left):
        free = table[slot] < 0
        table[slot[free]] = left[free]
        holder = table[slot]
        known = (key[left] == key[holder]) & (text[left] == text[holder])
        known[known] = _same_bytes(padded, begins, sizes, left[known], holder[known])
        left, slot = left[~known], (slot[~known] + 1) % slots
    return np.bincount(text[table[table >= 0]], minlength=n_texts)


def measure_texts(texts: Texts) -> np.ndarray:
    """The ``MEASURES`` of each text: one row per text."""
    filled = np.diff(texts.offsets) > 0
    starts, stops = texts.offsets[:-1][filled], texts.offsets[1:][filled]
    out = np.zeros((len(texts), len(MEASURES)), np.int64)
    if not len(starts):
        return out
    after = NEXT[texts.data]
    before = np.append(np.uint8(0), after[:-1])
    before[starts] = 0
    put_out = OUTPUT.ravel()[before.astype(np.uint16) << 8 | texts.data]
    stop = np.append(put_out & ENDS > 0, False)
    stop[stops] |= after[stops - 1] > 0
    begins, ends = np.flatnonzero(put_out & BEGINS), np.flatnonzero(stop)
    text = np.searchsorted(texts.offsets, begins, "right") - 1
    out[:, 0] = np.bincount(text, minlength=len(texts))
    out[:, 1] = distinct_words(texts.data, begins, ends, text, len(texts))
    for column, mark in ((2, CAPITAL), (3, CODE_POINT), (4, SYMBOL)):
        out[filled, column] = np.add.reduceat(put_out & mark > 0, starts, dtype=np.int64)
    return out


def document_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      part_column: str = "source") -> DataFrame:
    """(id, part, digest) of each document, with the ``MEASURES`` of its text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(3)):
                rows = [column.slice(texts.first_row, len(texts)) for column in batch.columns[:3]]
                found = [pa.array(column) for column in measure_texts(texts).T]
                yield pa.RecordBatch.from_arrays(rows + found, ["id", "part", "digest", *MEASURES])

    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[part_column].cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    numbers = ", ".join(f"{name} long" for name in MEASURES)
    return rows.mapInArrow(measure, f"id {dict(rows.dtypes)['id']}, part string, digest binary, {numbers}")


def survivors(docs: DataFrame, labels: DataFrame, filters: dict[str, str]) -> DataFrame:
    """Per part, what passes each set of filters: ``passed[s]`` counts documents after the filters in bit set ``s``."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "document-measures")
    document_measures(docs).write.parquet(path)
    rows = spark.read.parquet(path)
    # Both joins have the document's id in their key, so that a text with very many copies is spread.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True)).alias("f")
    rows = rows.alias("r").join(first, (F.col("r.digest") == F.col("f.digest")) & F.col("r.id").eqNullSafe(F.col("f.id")), "left")
    failed = sum((F.expr(f"cast({test} as int)") * (1 << bit) for bit, test in enumerate(filters.values())), F.lit(0))
    rows = (rows.select("r.id", "part", *MEASURES, F.col("is_first").isNull().alias("is_repeat"))
            .select("id", "part", failed.alias("failed")))
    marks = labels.groupBy(labels["doc_id"].alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    none = F.lit(0)
    counts = rows.join(marks, "id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("kept"), F.coalesce(F.sum("good"), none).alias("good"), F.coalesce(F.sum("toxic"), none).alias("toxic"))
    # Each part has at most as many rows here as there are sets of filters.
    passes = (F.col("failed").bitwiseAND(F.col("applied")) == 0).cast("long")
    sums = (counts.withColumn("applied", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))))
            .groupBy("part", "applied").agg(*(F.sum(F.col(c) * passes).alias(c) for c in ("kept", "good", "toxic"))))
    return sums.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("applied", "kept", "good", "toxic"))).alias("passed"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] | None = None) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``kept`` documents pass all filters so far, ``removed`` ones fall at this
    step, ``redundant`` ones fail its filter but fell earlier, and
    ``unique_fails`` fail no other filter.  ``good_lost`` and ``toxic_lost`` count
    labelled documents among the removed.  ``shapley`` sums the filter's removed
    documents over all orders.  ``filters`` maps one-letter names to conditions;
    the number of orders grows as their factorial.
    """
    filters = filters or FILTERS
    steps = []
    for order in permutations(filters):
        applied = 0
        for step, name in enumerate(order, 1):
            own = 1 << list(filters).index(name)
            steps.append(("".join(order), step, own, applied))
            applied |= own
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, earlier int")
    parts = survivors(docs, labels, filters)
    rows = (parts.withColumn("earlier", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))))
            .join(F.broadcast(steps), "earlier"))  # as many rows as orders have steps

    def after(applied, count: str = "kept"):
        return F.element_at("passed", (applied + 1).cast("int"))[count]

    earlier, own, every = F.col("earlier"), F.col("own"), F.lit((1 << len(filters)) - 1)
    now = earlier.bitwiseOR(own)
    removed = after(earlier) - after(now)
    rows = rows.select(
        "part", "filter_order", "step", "own", after(now).alias("kept"), removed.alias("removed"),
        (after(F.lit(0)) - after(own) - removed).alias("redundant"),
        (after(every.bitwiseXOR(own)) - after(every)).alias("unique_fails"),
        (after(earlier, "good") - after(now, "good")).alias("good_lost"),
        (after(earlier, "toxic") - after(now, "toxic")).alias("toxic_lost"))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit of the default filters over the ``documents`` table, by source."""
    return audit_filters(*(spark.read.parquet(table_path(tables, name)) for name in ("documents", "labels")))
