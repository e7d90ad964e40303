"""Find benchmark passages in documents, also with some words exchanged.

Spaced seeds are fixed masks over a few consecutive words.  A mask hashes only
its marked words, so a passage still gives an equal hash if the exchanged words
fall into the gaps.  Document and benchmark hashes are joined; around each hit
the aligned words are compared, and the hit counts if enough of them are equal.

A filter of fixed size, built from the benchmark's hashes, keeps documents'
hashes without a partner from being shuffled.  It grows fuller with the
benchmark, never larger, and drops no hash that has a partner.

Case and ASCII punctuation are ignored.  Null and empty texts have no hits.
Benchmark items too short for a mask are found only as exact copies, by one hash of
all their words: anywhere in a text from ``SHORTEST`` words on, and as the whole text
below that, where they cannot be told from common phrases.  Repeated rows count
once.  An empty benchmark gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.llm.membership import may_contain, member_filter
from cardtier.llm.words import Texts, Words, mix, split_words, text_slices, window_starts, windows
from cardtier.session import new_work_dir, table_path

#: Which of twelve consecutive words each mask hashes.  Wherever three of fifteen words are exchanged, one of the
#: masks still finds the other twelve.
MASKS = ("110011000101", "101000110011", "110010100011", "100111001001", "100011110001")
SPAN = 12
SHORTEST = 5
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def _seeds(texts: Texts) -> tuple[np.ndarray, np.ndarray, Words]:
    """The first word of each window of ``SPAN`` words, the windows' hashes by each mask, and the words."""
    words = split_words(Texts(texts.first_row, _FOLDED[texts.data], texts.offsets))
    starts = window_starts(words, SPAN)
    hashes = np.empty((len(MASKS), len(starts)), np.uint64)
    for k, mask in enumerate(MASKS):
        total = np.full(len(starts), k + 1, np.uint64)
        for place in (i for i, mark in enumerate(mask) if mark == "1"):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words.hashes[starts + place]
        hashes[k] = mix(total)
    return starts, hashes, words


def _around(words: Words, starts: np.ndarray, reach: int) -> np.ndarray:
    """32-bit fingerprints of the words from ``reach`` before each window to ``reach`` after it; 0 beyond the text."""
    places = starts[:, None] + np.arange(-reach, SPAN + reach)
    text = np.searchsorted(words.ptr, starts, "right") - 1
    inside = (places >= words.ptr[text][:, None]) & (places < words.ptr[text + 1][:, None])
    prints = (words.hashes[np.clip(places, 0, max(len(words.hashes) - 1, 0))] >> np.uint64(32)).astype("<u4") | 1
    return np.where(inside, prints, 0).astype("<u4")


def _seed_rows(rows: DataFrame, reach: int, bits: Broadcast | None = None) -> DataFrame:
    """(id, seed, around) of each masked window of (id, text); with ``bits`` only those that may have a partner."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                starts, hashes, words = _seeds(texts)
                for found in hashes:
                    keep = may_contain(bits.value, found) if bits else np.arange(len(found))
                    text = np.searchsorted(words.ptr, starts[keep], "right") - 1 + texts.first_row
                    around = pa.array([row.tobytes() for row in _around(words, starts[keep], reach)], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text)), pa.array(found[keep].view(np.int64)), around],
                        ["id", "seed", "around"])

    return rows.mapInArrow(seeds, f"id {dict(rows.dtypes)['id']}, seed long, around binary")


def _short_rows(rows: DataFrame, lengths: list[int], bits: Broadcast | None = None) -> DataFrame:
    """(id, seed, equal_words) of the runs of so many words of (id, text).

    With ``bits`` these are the runs that may have a partner, without it only those that are all of a text.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = split_words(Texts(texts.first_row, _FOLDED[texts.data], texts.offsets))
                for size in lengths:
                    hashes, ptr = windows(words, size)
                    text = np.repeat(np.arange(len(texts)), np.diff(ptr))
                    keep = may_contain(bits.value, hashes) if bits else np.arange(len(text))
                    if size < SHORTEST or not bits:
                        keep = keep[words.counts()[text[keep]] == size]
                    ids = batch.column(0).take(pa.array(text[keep] + texts.first_row))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(hashes[keep].view(np.int64)), pa.array(np.full(len(ids), size, np.int32))], ["id", "seed", "equal_words"])

    return rows.mapInArrow(seeds, f"id {dict(rows.dtypes)['id']}, seed long, equal_words int")


def find_leaks(docs: DataFrame, benchmark: DataFrame, overlap: int = 15, similarity: float = 0.8,
               id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that share a passage.

    They share one if ``overlap`` consecutive aligned words around a seed hit
    are equal in at least ``similarity`` of the places; ``equal_words`` is the
    most found in one such stretch.
    """
    reach = overlap - SPAN
    spark = docs.sparkSession
    path = new_work_dir(spark, "benchmark-seeds")
    items = benchmark.select(benchmark[item_column].alias("id"), benchmark[item_text_column].alias("text"))
    _seed_rows(items, reach).write.parquet(path)
    seeds = spark.read.parquet(path)
    bits = spark.sparkContext.broadcast(member_filter(seeds, "seed"))  # of fixed size
    hits = _seed_rows(docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")), reach, bits)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = SPAN + 2 * reach
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u4").reshape(-1, size) for k in (2, 3))
            sums = np.cumsum(np.pad((a == b) & (a > 0), ((0, 0), (1, 0))), 1)
            equal = (sums[:, overlap:] - sums[:, :-overlap]).max(1, initial=0)
            keep = pa.array(equal >= similarity * overlap)
            found = [batch.column(0), batch.column(1), pa.array(equal.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([column.filter(keep) for column in found],
                                             [id_column, item_column, "equal_words"])

    pairs = hits.alias("h").join(seeds.alias("s"), "seed").select(
        F.col("h.id").alias(id_column), F.col("s.id").alias(item_column), F.col("h.around"), F.col("s.around").alias("item_around"))
    kinds = dict(pairs.dtypes)
    found = pairs.mapInArrow(
        compare, f"`{id_column}` {kinds[id_column]}, `{item_column}` {kinds[item_column]}, equal_words int")
    path = new_work_dir(spark, "short-items")
    _short_rows(items, list(range(1, SPAN))).distinct().write.parquet(path)
    short = spark.read.parquet(path)
    lengths = [row.equal_words for row in short.select("equal_words").distinct().collect()]  # fewer than ``SPAN``
    if lengths:
        texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
        bits = spark.sparkContext.broadcast(member_filter(short, "seed"))
        copies = _short_rows(texts, lengths, bits).alias("h").join(short.alias("s"), ["seed", "equal_words"])
        found = found.union(copies.select("h.id", "s.id", "equal_words"))
    return found.groupBy(id_column, item_column).agg(F.max("equal_words").alias("equal_words"))


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    return find_leaks(spark.read.parquet(table_path(tables, "documents")), spark.read.parquet(table_path(tables, "benchmark")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that share a passage with the benchmark."""
    path = new_work_dir(docs.sparkSession, "leaks")  # written so that Spark knows how few they are
    find_leaks(docs, benchmark).select("doc_id").distinct().write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)
