"""Find long passages that documents share, with a sparse suffix array.

Only suffixes that begin at a minimiser are kept: a word whose next eight words
have the smallest hash for some distance around.  Two texts that share a passage
choose the same places in it, so about one word in eleven is enough to find every
passage of ``min_words``.  The suffixes are ordered by their first words; those
that begin alike are neighbours, and each is compared with the first or last of
its neighbours from another text.  Matches are then extended word by word to the
left and right.  A neighbour may turn out to share too few words where another one
shares enough, so the suffixes of such a group are ordered once more, by all
``min_words`` words of every passage that they can belong to.

Equal texts are searched once.  A group of neighbours is only aggregated and
joined back, so that a passage in a third of all documents needs no large task.

A neighbour may also share less of a passage than a third text does.  So the windows
of ``min_words`` that reach one word beyond a match are looked up in all texts, and
where another text has one, the two are compared, until no match reaches further.
Every word of every shared passage is then in a reported one.

Null and empty texts have no passages.  Repeats inside one document don't count.
Rows with equal ids are treated as one document with several texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.llm.membership import may_contain, member_filter, texts_of
from cardtier.llm.words import Words, mix, split_words, text_slices, window_hashes, window_starts, windows, word_hashes
from cardtier.session import new_work_dir, table_path

#: Words that are hashed to choose places.
CHOICE_WORDS = 8


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


def minimisers(words: Words, spread: int, prefix: int) -> np.ndarray:
    """Words with the smallest choice hash in some ``spread`` consecutive places, and ``prefix`` words to follow."""
    n = len(words.hashes)
    if n < spread + CHOICE_WORDS:
        return np.empty(0, np.int64)
    hashes, _ = windows(words, CHOICE_WORDS)
    choice = np.full(n, 2**64 - 1, np.uint64)
    choice[window_starts(words, CHOICE_WORDS)] = hashes | np.uint64(1)
    least = np.zeros(n + spread - 1, np.uint64)  # by the window's last place; 0: the window leaves its text
    whole = window_starts(words, spread + CHOICE_WORDS - 1)
    least[whole + spread - 1] = _sliding(choice, spread, np.minimum)[whole]
    chosen = _sliding(np.concatenate([least, np.zeros(spread, np.uint64)]), spread, np.maximum)[:n] == choice
    ends = words.ptr[1:][words.text_of()]
    return np.flatnonzero(chosen & (np.arange(n) + prefix <= ends))


def sparse_suffixes(texts: DataFrame, spread: int, prefix: int) -> DataFrame:
    """(start, node, place) of the chosen suffixes of (node, text); ``start`` hashes their first words."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words = split_words(part)
                places = minimisers(words, spread, prefix)
                start = np.zeros(len(places), np.uint64)
                for k in range(prefix):
                    start = start * np.uint64(0x9E3779B97F4A7C15) + words.hashes[places + k]
                text = words.text_of()[places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(start).view(np.int64)), batch.column(0).take(pa.array(text + part.first_row)),
                     pa.array((places - words.ptr[text]).astype(np.int32))], ["start", "node", "place"])

    return texts.select("node", "text").mapInArrow(choose, "start long, node long, place int")


def passage_windows(texts: DataFrame, spread: int, min_words: int) -> DataFrame:
    """(start, node, place) of every window of ``min_words`` words around the chosen ``places`` of (node, places, text)."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                hashes, ptr = windows(split_words(part), min_words)
                places = batch.column(1).slice(part.first_row, len(part))
                text = np.repeat(np.arange(len(part)), places.value_lengths().to_numpy())
                first = (ptr[text] + places.flatten().to_numpy())[:, None] - np.arange(spread)
                first = np.unique(first[(first >= ptr[text][:, None]) & (first < ptr[text + 1][:, None])])
                text = np.searchsorted(ptr, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first].view(np.int64)), batch.column(0).take(pa.array(text + part.first_row)),
                     pa.array((first - ptr[text]).astype(np.int32))], ["start", "node", "place"])

    return texts.select("node", "places", "text").mapInArrow(choose, "start long, node long, place int")


def windows_among(texts: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """(start, node, place) of the windows of (node, text) whose hash is in ``wanted.start``, and of a few others."""
    bits = texts.sparkSession.sparkContext.broadcast(member_filter(wanted, "start"))  # of fixed size

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words = split_words(part)
                hashes, _ = windows(words, min_words)
                keep = may_contain(bits.value, hashes)
                first = window_starts(words, min_words)[keep]
                text = np.searchsorted(words.ptr, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[keep].view(np.int64)), batch.column(0).take(pa.array(text + part.first_row)),
                     pa.array((first - words.ptr[text]).astype(np.int32))], ["start", "node", "place"])

    return texts.select("node", "text").mapInArrow(choose, "start long, node long, place int")


def edge_windows(words: np.ndarray, first: np.ndarray, size: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that reach one word beyond each stretch, left before right, and how many each has."""
    places = np.stack([first - 1, first + size - min_words + 1], axis=1)
    inside = np.stack([first > 0, first + size < len(words)], axis=1) & (size > 0)[:, None]
    return window_hashes(words, places[inside], min_words), inside.sum(axis=1)


def extend(a: np.ndarray, b: np.ndarray, hits: list[tuple[int, int]], min_words: int) -> list[tuple[int, int]]:
    """Maximal equal stretches (first word in ``a``, words) of two texts' word hashes around aligned hits.

    A hit whose stretch is shorter than ``min_words`` gives its place and 0.
    """
    found: list[tuple[int, int]] = []
    done: dict[int, tuple[int, bool]] = {}
    for i, j in sorted(hits):
        end, enough = done.get(i - j, (-1, False))
        if end <= i:  # else inside the last stretch with the same shift
            size = min(len(a) - i, len(b) - j)
            differ = a[i:i + size] != b[j:j + size]
            right = int(differ.argmax()) if differ.any() else size
            size = min(i, j)
            differ = a[i - size:i][::-1] != b[j - size:j][::-1]
            left = int(differ.argmax()) if differ.any() else size
            enough = left + right >= min_words
            done[i - j] = i + right, enough
            if enough:
                found.append((i - left, left + right))
        if not enough:
            found.append((i, 0))
    return found


def shared_stretches(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """What ``extend`` finds for each row of (node, other, hits, text, other_text), with the ``edge_windows``.

    The words of all texts are hashed together, as a call for each text costs more than its words.
    """
    node, other, hits, *texts = batch.columns
    ends = np.cumsum(hits.value_lengths().to_numpy())
    places, other_places = (hits.flatten().field(k).to_numpy() for k in ("place", "other_place"))
    spans, edges, n_edges = [np.empty((0, 2), np.int64)], [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    begin = 0
    for end, a, b in zip(ends, *map(word_hashes, texts)):
        pairs = list(zip(places[begin:end].tolist(), other_places[begin:end].tolist()))
        spans.append(np.array(extend(a, b, pairs, min_words), np.int64))
        for known, new in zip((edges, n_edges), edge_windows(a, *spans[-1].T, min_words)):
            known.append(new)
        begin = end
    row = pa.array(np.repeat(np.arange(len(ends)), [len(s) for s in spans[1:]]))
    first, size = np.concatenate(spans).astype(np.int32).T
    offsets = pa.array(np.cumsum(np.concatenate(n_edges)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [node.take(row), other.take(row), pa.array(first), pa.array(size),
         pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(edges).view(np.int64)))],
        ["node", "other", "first_word", "n_words", "edges"])


def neighbours(suffixes: DataFrame, seekers: DataFrame | None = None) -> DataFrame:
    """(node, other, hits): each text's suffixes beside the first or last text whose suffix begins alike.

    With ``seekers``, some of the suffixes, only these get a neighbour.
    """
    ends = suffixes.groupBy("start").agg(F.min(F.struct("node", "place")).alias("low"), F.max(F.struct("node", "place")).alias("high"))
    ends = ends.where("low.node < high.node")
    near = F.when(F.col("node") == F.col("low.node"), F.col("high")).otherwise(F.col("low"))
    return ((suffixes if seekers is None else seekers).join(ends, "start").withColumn("near", near)
            .groupBy("node", F.col("near.node").alias("other"))
            .agg(F.collect_list(F.struct("place", F.col("near.place").alias("other_place"))).alias("hits")))


def shared_passages(docs: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of ``min_words`` or more that stand in another document too.

    One row for each: the document, the passage's first word and number of words,
    and another document that has it.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "passages")
    prefix = 3 * min_words // 5
    spread = min_words - prefix + 1

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield shared_stretches(batch, min_words)

    texts = docs.select(F.xxhash64(docs[text_column]).alias("node"), docs[text_column].alias("text"))
    suffixes = written(sparse_suffixes(texts, spread, prefix).distinct(), "suffixes")
    hits = written(neighbours(suffixes), "hits")
    needed = written(hits.select(F.explode(F.array("node", "other")).alias("node")).distinct(), "needed")
    kept = written(texts_of(texts, needed), "texts")

    def compared(hits: DataFrame, kept: DataFrame) -> DataFrame:
        both = (hits.join(kept, "node")
                .join(kept.select(F.col("node").alias("other"), F.col("text").alias("other_text")), "other")
                .select("node", "other", "hits", "text", "other_text"))
        return both.mapInArrow(stretches, "node long, other long, first_word int, n_words int, edges array<long>")

    found = written(compared(hits, kept), "found")
    short = found.where("n_words = 0").select("node", F.col("first_word").alias("place"))
    unsettled = suffixes.join(short, ["node", "place"], "left_semi").select("start").distinct()
    places = suffixes.join(unsettled, "start", "left_semi").groupBy("node").agg(F.collect_set("place").alias("places"))
    exact = written(passage_windows(places.join(kept, "node"), spread, min_words), "windows")
    further = written(compared(neighbours(exact), kept).where("n_words > 0"), "behind")
    found = further = found.where("n_words > 0").union(further)
    turn = 0
    while not further.isEmpty():  # each turn adds passages to texts, so it ends
        edges = written(further.select(F.explode("edges").alias("start")).distinct(), f"edges-{turn}")
        reaching = written(windows_among(kept, edges, min_words), f"reaching-{turn}")
        spans = found.groupBy("node").agg(F.collect_set(F.struct("first_word", "n_words")).alias("spans"))
        known = F.exists("spans", lambda s: (s.first_word <= F.col("place")) & (F.col("place") + min_words <= s.first_word + s.n_words))
        seekers = reaching.join(spans, "node", "left").where(~F.coalesce(known, F.lit(False))).select("start", "node", "place")
        hits = written(neighbours(reaching, seekers), f"hits-{turn}")
        few = written(texts_of(kept, hits.select(F.explode(F.array("node", "other")).alias("node")).distinct()), f"texts-{turn}")
        further = written(compared(hits, few).where("n_words > 0"), f"found-{turn}")
        found = found.union(further)
        turn += 1
    found = found.drop("edges")
    # All documents with the same text share all of it.
    ids = docs.select(docs[id_column].alias("id"), F.xxhash64(docs[text_column]).alias("node"),
                      F.regexp_count(docs[text_column], F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    owners = written(ids.groupBy("node").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.first("words").alias("words")), "owners")
    copies = owners.where(F.col("least") < F.col("most")).where(F.col("words") >= min_words).select(
        "node", F.col("node").alias("other"), F.lit(0).alias("first_word"), F.col("words").alias("n_words"))
    spans = found.union(copies).join(owners.select(F.col("node").alias("other"), "least", "most"), "other")
    other = F.when(F.col("id") == F.col("least"), F.col("most")).otherwise(F.col("least"))
    return (ids.drop("words").join(spans, "node").withColumn("other_id", other).where(F.col("other_id") != F.col("id"))
            .select(F.col("id").alias(id_column), "first_word", "n_words", "other_id").distinct())


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that documents of the ``documents`` table share."""
    return shared_passages(spark.read.parquet(table_path(tables, "documents")))
