"""Group near-duplicate documents by weighted MinHash.

Texts are sets of five-word shingles weighted by TF-IDF.  Improved consistent
weighted sampling draws shingles so that two texts draw the same one with the
probability of their weighted Jaccard similarity.  Texts with equal samples in
some band meet; their similarity is then computed exactly from the whole texts.
Linked texts form classes.

Equal texts are one text from the start, however many documents have it.  In a
band, each text is first compared with the band's first text, which links nearly
all of a large family of copies.  Where that leaves several classes in a band, each
text outside the largest class is compared with the few texts of other classes that
are nearest to it by small bitmaps of their shingles.  That is repeated as long as
it finds links.  The pairs compared thus grow in proportion to a family.

Where a band still has several classes then, all of its pairs across classes are
looked at in blocks.  The bitmaps bound from above how similar two texts can be, so
that only few pairs need their whole texts, and no link within a band is missed.

Document frequencies are counted over all texts in a fixed number of slots.  What
most slots hold comes from rare shingles, so a shingle's frequency is read from
what its slot holds beyond that.  Frequencies change weights by at most a tenth: a
large family of near copies makes its own shingles frequent, and must not fall
apart for that.

Texts without a word, and null, are in no class but their own.  A text of fewer
than five words is one shingle.  Rows with equal ids get one class for each of
their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.llm.bitmaps import Bitmaps, parity_bits
from cardtier.llm.components import connected_components
from cardtier.llm.membership import split_by_member, texts_of
from cardtier.llm.words import SLICE_BYTES, Texts, mix, split_words, text_slices, windows
from cardtier.session import new_work_dir, table_path

SHINGLE_WORDS = 5
BANDS, ROWS = 9, 3
#: Bands choose their first text by one of so many orders, so that a family of copies has several to be compared with.
ORDERS = 3
#: Members of a band that look for partners in one task, and how many likely partners each tries first in a turn.
BLOCK, PARTNERS = 2048, 4
SLOT_BITS = 16
#: Weight of a shingle that every text has; one that a single text has weighs 1.
COMMON_WEIGHT = 0.9

_draw = np.random.default_rng(2010)
_KEYS = _draw.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
#: Tables of the random variables that consistent weighted sampling needs, read at places given by hash bits.
_RATE = _draw.gamma(2.0, 1.0, 4096).astype(np.float32)
_SHIFT = _draw.random(4096, np.float32)
_LEVEL = np.log(_draw.gamma(2.0, 1.0, 1 << 20)).astype(np.float32)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order: hashes, counts, and each text's first one."""
    words = split_words(texts)
    hashes, ptr = windows(words, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(ptr))
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < SHINGLE_WORDS))
    if len(short):
        whole = [_whole(words.hashes[words.ptr[i]:words.ptr[i + 1]]) for i in short]
        hashes, text = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    counts = np.diff(np.append(heads, len(hashes)))
    return hashes[heads], counts, np.searchsorted(text[heads], np.arange(len(texts) + 1))


def _whole(words: np.ndarray) -> np.uint64:
    """One hash of a few words in their order."""
    places = np.arange(1, 2 * len(words), 2, dtype=np.uint64)
    return mix(np.array([(mix(words) * places).sum()], np.uint64))[0]


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_weights(texts: DataFrame) -> np.ndarray:
    """IDF weight of each slot, from the number of texts (node, text) with a shingle in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(1 << SLOT_BITS, np.int64), 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                hashes, _, ptr = shingles(part)
                found += np.bincount(slots(hashes), minlength=len(found))
                total += len(part)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], total))], ["slot", "n"])

    counts = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    frequencies, total = np.zeros(1 << SLOT_BITS), 2
    for row in counts.collect():  # at most one row for each slot
        if row.slot >= 0:
            frequencies[row.slot] = row.n
        else:
            total = max(row.n, 2)
    usual = np.median(frequencies)
    own = np.where(frequencies > usual + 4 * np.sqrt(usual), frequencies - usual, 1)
    rare = 1 - np.log(np.clip(own, 1, total)) / np.log(total)
    return (COMMON_WEIGHT + (1 - COMMON_WEIGHT) * rare).astype(np.float32)


def samples(hashes: np.ndarray, weights: np.ndarray, ptr: np.ndarray) -> np.ndarray:
    """Consistent weighted samples: one row per text with shingles, one column per hash function."""
    filled = np.flatnonzero(np.diff(ptr) > 0)
    starts, sizes = ptr[:-1][filled], np.diff(ptr)[filled]
    size = np.log(weights).astype(np.float32)
    out = np.empty((len(filled), len(_KEYS)), np.uint64)
    for k, key in enumerate(_KEYS):
        bits = (hashes ^ (key >> np.uint64(7))) * key
        bits ^= bits >> np.uint64(32)
        rate, shift = _RATE[bits & np.uint64(4095)], _SHIFT[bits >> np.uint64(12) & np.uint64(4095)]
        step = np.floor(size / rate + shift)
        level = _LEVEL[bits >> np.uint64(44)] - rate * (step - shift + 1)
        least = np.flatnonzero(level == np.repeat(np.minimum.reduceat(level, starts), sizes))
        first = least[np.searchsorted(least, starts)]  # ties go to the smallest hash
        out[:, k] = hashes[first] + step[first].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return out


def occurrences(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash for each occurrence of a shingle: a text with it three times shares two with a text that has it twice."""
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(hashes, counts) + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def highest_similarity(size_x, size_y, differing):
    """The most that the weighted similarity of two texts can be if at least so many occurrences differ."""
    apart = COMMON_WEIGHT * differing  # none weighs less
    return (size_x + size_y - apart) / (size_x + size_y + apart)


def band_keys(texts: DataFrame, weights: Broadcast) -> DataFrame:
    """(node, bands, size, bits) of each text (node, text) that has words; ``size`` is the weight of all its shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE_BYTES // 4):
                hashes, counts, ptr = shingles(part)
                filled = np.flatnonzero(np.diff(ptr) > 0)
                if not len(filled):
                    continue
                own = weights.value[slots(hashes)] * counts
                drawn = samples(hashes, own, ptr)
                sizes = pa.array(np.add.reduceat(own, ptr[:-1][filled], dtype=np.float64))
                bits = pa.array([parity_bits(occurrences(hashes[ptr[i]:ptr[i + 1]], counts[ptr[i]:ptr[i + 1]])) for i in filled], pa.binary())
                drawn = drawn.reshape(len(filled), BANDS, ROWS)
                bands = np.arange(1, BANDS + 1, dtype=np.uint64)
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + drawn[:, :, k])
                keys = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), BANDS)
                nodes = batch.column(0).take(pa.array(filled + part.first_row))
                yield pa.RecordBatch.from_arrays([nodes, keys.cast(pa.list_(pa.int64())), sizes, bits], ["node", "bands", "size", "bits"])

    return texts.select("node", "text").mapInArrow(sign, "node long, bands array<long>, size double, bits binary")


def possible_partners(rows: pa.Table, threshold: float, most: int | None = None) -> pa.Table:
    """Pairs (a, b) of texts (node, root, size, part, bits) in different classes that may be similar enough.

    With ``most``, only so many likeliest partners of each text outside the largest
    class.  Of two parts, only pairs between them: those of one part meet elsewhere.
    """
    node, root, size, part = (rows[name].to_numpy() for name in ("node", "root", "size", "part"))
    bitmaps, two_parts = Bitmaps(rows["bits"].to_pylist()), part.min() != part.max()
    roots, counts = np.unique(root, return_counts=True)
    pairs = [np.empty((0, 2), np.int64)]
    for x in np.flatnonzero(root != roots[counts.argmax()]):  # every pair across classes has such a text
        y, differing = bitmaps.differing(x)
        similarity = highest_similarity(size[x], size[y], differing)
        across = (root[y] != root[x]) & (similarity >= threshold - 1e-6)
        if two_parts:
            across &= part[y] != part[x]
        y, similarity = y[across], similarity[across]
        y = node[y[np.argsort(-similarity, kind="stable")[:most]]]
        pairs.append(np.stack([np.minimum(node[x], y), np.maximum(node[x], y)], 1))
    found = np.concatenate(pairs)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def similar_pairs(pairs: DataFrame, weights: Broadcast, threshold: float) -> DataFrame:
    """(a, b, linked) of each pair (a, b, text_a, text_b): whether the weighted Jaccard similarity is high enough."""

    def profile(text: str) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts, _ = shingles(next(text_slices(pa.array([text]))))
        return hashes, weights.value[slots(hashes)] * counts

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            linked = []
            for a, text_a, text_b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if a != last:  # pairs come in runs with the same first text
                    last, known = a, profile(text_a.as_py())
                (x, wx), (y, wy) = known, profile(text_b.as_py())
                place = np.minimum(np.searchsorted(x, y), len(x) - 1)
                common = np.minimum(wx[place], wy)[x[place] == y].sum(dtype=np.float64)
                linked.append(bool(common >= threshold * (wx.sum(dtype=np.float64) + wy.sum(dtype=np.float64) - common) - 1e-9))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked)], ["a", "b", "linked"])

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, linked boolean")


def text_classes(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, node, root) of each document: its text's hash and its class, null for a text without words."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.xxhash64(docs[text_column]).alias("node"), docs[text_column].alias("text"))
    weights = spark.sparkContext.broadcast(slot_weights(texts))  # one number for each slot
    ids = docs.select(docs[id_column].alias("id"), F.xxhash64(docs[text_column]).alias("node"))
    signed = band_keys(texts, weights).groupBy("node").agg(F.first("bands").alias("bands"), F.first("size").alias("size"), F.first("bits").alias("bits"))
    signed = written(signed, "bands")
    members = signed.select("node", F.explode("bands").alias("key"))
    place = F.xxhash64("node", F.pmod("key", F.lit(ORDERS)))
    firsts = members.groupBy("key").agg(F.min_by("node", place).alias("first"), F.count("*").alias("n")).where("n > 1")
    members = written(members.join(firsts, "key"), "members")
    pairs = members.where("node <> first").select(F.least("node", "first").alias("a"), F.greatest("node", "first").alias("b"))
    pairs = written(pairs.distinct(), "pairs-0")
    kept = written(texts_of(texts, members.select("node").distinct()), "texts")

    def judged(pairs: DataFrame, turn: int) -> DataFrame:
        both = (pairs.join(kept.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                .join(kept.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"))
        return written(similar_pairs(both, weights, threshold), f"judged-{turn}")

    tried = found = judged(pairs, 0)
    roots = written(connected_components(tried.where("linked").select("a", "b")), "roots-0")

    def in_several_classes() -> DataFrame:
        """The members of bands in which a pair across classes is left; a band of two has had its only one compared."""
        left = members.where("n > 2").join(roots, "node", "left").select("key", "node", "n", F.coalesce("root", "node").alias("root"))
        several = left.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        return left.join(several.select("key"), "key").join(signed.select("node", "size", "bits"), "node")

    def linked_also(found: DataFrame, name: str) -> DataFrame:
        links = roots.select("node", "root").union(found.where("linked").select("a", "b")).toDF("a", "b")
        return written(connected_components(links), name)

    turn = 0
    while turn == 0 or not found.where("linked").isEmpty():
        turn += 1
        # A very large band is searched in parts, other ones in each turn.
        part = F.pmod(F.xxhash64("node", "key", F.lit(turn)), F.ceil(F.col("n") / BLOCK)).alias("part")
        across = (in_several_classes().select("key", part, "node", "root", "size", "bits").groupBy("key", "part")
                  .applyInArrow(lambda rows: possible_partners(rows, threshold, PARTNERS), "a long, b long").distinct())
        found = judged(written(across.join(tried, ["a", "b"], "left_anti"), f"pairs-{turn}"), turn)
        tried = tried.union(found)
        roots = linked_also(found, f"roots-{turn}")

    # What is left is searched whole: each part of a band with each other one.
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    blocks = (in_several_classes().withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "node", "root", "size", "part", "bits"))
    across = blocks.groupBy("key", "x", "y").applyInArrow(lambda rows: possible_partners(rows, threshold), "a long, b long").distinct()
    found = judged(written(across.join(tried, ["a", "b"], "left_anti"), "pairs-last"), turn + 1)
    roots = linked_also(found, "roots-last")
    ids = ids.join(signed.select(F.col("node").alias("signed")), F.col("node") == F.col("signed"), "left").join(roots, "node", "left")
    return written(ids.select("id", "node", F.when(F.col("signed").isNotNull(), F.coalesce("root", "node")).alias("root")), "ids")


def duplicate_classes(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Each document's id and ``class_id``, the smallest id among the documents linked to it."""
    ids = text_classes(docs, threshold, id_column, text_column)
    classes = ids.where("root is not null").groupBy("root").agg(F.min("id").alias("class_id"))
    return ids.join(classes, "root", "left").select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return duplicate_classes(spark.read.parquet(table_path(tables, "documents")))


def one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest id.

    Rows are told apart by id and text.  Of several with both equal, one stays;
    documents without a word all stay.
    """
    spark = docs.sparkSession
    ids = text_classes(docs)
    best = ids.where("root is not null").groupBy("root").agg(F.min(F.struct("id", "node")).alias("best"), F.count("*").alias("n"))
    rows = ids.join(best.where("n > 1"), "root").groupBy("id", "node", "best").count()
    leaves = F.struct("id", "node") != F.col("best")
    path = new_work_dir(spark, "duplicate-rows")
    (rows.where(leaves | (F.col("count") > 1)).select(F.col("id").alias("_id"), F.col("node").alias("_node"), leaves.alias("_leaves"))
     .write.parquet(path))
    marked = spark.read.parquet(path)
    node = F.xxhash64(docs["text"])
    likely, others = split_by_member(docs.withColumn("_text", node), "_text", marked, "_node")
    found = likely.join(marked, F.col("_id").eqNullSafe(likely["doc_id"]) & (F.col("_node") == F.col("_text")), "left")
    single = found.where("_leaves is null").select(*docs.columns)
    repeated = found.where("not _leaves").dropDuplicates(["doc_id", "_text"]).select(*docs.columns)
    return others.select(*docs.columns).union(single).union(repeated)
