"""Link texts whose shingle sets have a high Jaccard similarity, without losing a link.

A text is the set of its four-word shingles.  All sets are put in one order, rare
shingles first, so that two similar sets must agree near their beginnings:

* If they share a rare shingle, the first that they share stands in the first
  ``most + 1`` places of each, where ``most`` is how many a similar set may lack.
  Those rare shingles are indexed one by one.
* Otherwise all rare ones are missing from the other set, and among the frequent
  ones the few left to miss cannot separate every neighbour from the next.  So some
  two frequent shingles follow each other in both sets, in a prefix of at most
  twice ``most`` and a few.  Such combinations of two are indexed.  Unlike single
  frequent shingles, texts that merely have a passage in common hardly share any.

Whether a shingle is rare is read from counts of fixed size: it is, if all shingles
that fall into its slot are in at most ``RARE`` texts.  As data grow, fewer are,
and more are indexed by combinations.  That changes the work, never a result.

Texts with an index key in common are a family of the key's most typical text.
Each is compared with that text first, which links nearly all of a large family.
Where several components are left in a family, its members are compared across
components in blocks, by bitmaps that bound the number of differing shingles from
below.  Only pairs that may be similar leave a block.  Every pair is verified with
the whole sets.

Null and empty texts, and texts without a word, have no shingles and are linked
with nothing.  Fewer than four words are one shingle.  Rows with equal ids keep a
row each; equal texts are in one component.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.llm.bitmaps import Bitmaps, differing_bits, parity_bits
from cardtier.llm.components import connected_components
from cardtier.llm.membership import may_contain, member_filter, texts_of
from cardtier.llm.words import Texts, mix, split_words, text_slices, windows
from cardtier.session import new_work_dir, table_path

SHINGLE_WORDS = 4
SLOTS = 1 << 16
RARE = 8
#: Members of a family that are compared in one task.
BLOCK = 2048
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as ascending hashes; A-Z count as a-z."""
    words = split_words(Texts(texts.first_row, _FOLDED[texts.data], texts.offsets))
    hashes, ptr = windows(words, SHINGLE_WORDS)
    for i, n_words in enumerate(words.counts()):
        if 0 < n_words < SHINGLE_WORDS:
            own = words.hashes[words.ptr[i]:words.ptr[i + 1]]
            yield mix((mix(own) * np.arange(1, 2 * n_words, 2, dtype=np.uint64)).sum(keepdims=True))
        else:
            yield np.unique(hashes[ptr[i]:ptr[i + 1]])


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def slot_counts(texts: DataFrame) -> np.ndarray:
    """In how many texts each slot has a shingle, counting one text several times if it has several there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                found += np.bincount(slots(np.concatenate(list(shingle_sets(part)))), minlength=SLOTS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["slot", "n"])

    counts = np.zeros(SLOTS, np.int64)
    for row in texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[row.slot] = row.n  # at most one row for each slot
    return counts


def index_keys(own: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share one if their similarity is at least ``percent``."""
    rare = counts[slots(own)] <= RARE
    most = len(own) * (100 - percent) // 100
    single, left = own[rare], most - int(rare.sum())
    keys = [mix(single[:most + 1]), mix(own.sum(keepdims=True) + np.uint64(1))]  # the last one is for equal sets
    if left >= 0:
        frequent = own[~rare][:2 * left + 3]
        keys.append(mix(frequent[:-1] * _STEP + frequent[1:]))
    return np.concatenate(keys)


def may_link(size_x, size_y, differing, percent: int):
    """Whether two sets that differ in at least so many shingles may be similar enough."""
    return differing * (100 + percent) <= (100 - percent) * (size_x + size_y)


def signatures(texts: DataFrame, counts: Broadcast, percent: int) -> DataFrame:
    """(node, size, typical, bits, keys) of each text (node, text); ``typical`` is smaller where more of a text is frequent."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = 2 * counts.value.mean()
        for batch in batches:
            for part in text_slices(batch.column(1)):
                sizes, typical, bits, keys = [], [], [], []
                for own in shingle_sets(part):
                    sizes.append(len(own))
                    common = counts.value[slots(own)] > usual
                    typical.append(-float(common.mean()) if len(own) else 0.0)
                    bits.append(parity_bits(own) if len(own) else b"")
                    keys.append(index_keys(own, counts.value, percent).view(np.int64) if len(own) else [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first_row, len(part)), pa.array(sizes, pa.int64()), pa.array(typical, pa.float64()),
                     pa.array(bits, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["node", "size", "typical", "bits", "keys"])

    return texts.mapInArrow(sign, "node long, size long, typical double, bits binary, keys array<long>")


def with_shared_keys(signed: DataFrame, keys: DataFrame) -> DataFrame:
    """(node, typical, key) of the texts' keys that may be among ``keys``."""
    bits = signed.sparkSession.sparkContext.broadcast(member_filter(keys, "key"))  # of fixed size

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2).flatten()
            keep = may_contain(bits.value, found.to_numpy().view(np.uint64))
            rows = pa.array(np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())[keep])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), found.take(pa.array(keep))],
                                             ["node", "typical", "key"])

    return signed.select("node", "typical", "keys").mapInArrow(likely, "node long, typical double, key long")


def compare_with_typical(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, size_a, size_b, bits_a, bits_b) that may be similar."""
    for batch in batches:
        keep = [bool(may_link(size_a, size_b, differing_bits(x, y), percent))
                for size_a, size_b, x, y in zip(*(column.to_pylist() for column in batch.columns[2:]))]
        yield pa.RecordBatch.from_arrays([column.filter(pa.array(keep, pa.bool_())) for column in batch.columns[:2]], ["a", "b"])


def compare_block(rows: pa.Table, percent: int) -> pa.Table:
    """Pairs (a, b) of a block (node, root, size, part, bits) that may be similar and are in different components."""
    node, root, size, part = (rows[name].to_numpy() for name in ("node", "root", "size", "part"))
    bitmaps, two_parts = Bitmaps(rows["bits"].to_pylist()), part.min() != part.max()
    roots, counts = np.unique(root, return_counts=True)
    pairs = [np.empty((0, 2), np.int64)]
    for x in np.flatnonzero(root != roots[counts.argmax()]):  # every pair across components has such a text
        y, differing = bitmaps.differing(x)
        across = (root[y] != root[x]) & may_link(size[x], size[y], differing, percent)
        if two_parts:  # texts of one part meet in a block of their own
            across &= part[y] != part[x]
        y = node[y[across]]
        pairs.append(np.stack([np.minimum(node[x], y), np.maximum(node[x], y)], 1))
    found = np.concatenate(pairs)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def shingles(text: str) -> np.ndarray:
        return next(shingle_sets(next(text_slices(pa.array([text])))))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if a != last:  # pairs come in runs with the same first text
                    last, known = a, shingles(text_a.as_py())
                other = shingles(text_b.as_py())
                common = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(known) + len(other) - common))
            yield pa.RecordBatch.from_arrays([column.filter(pa.array(keep, pa.bool_())) for column in batch.columns[:2]], ["a", "b"])

    both = (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def similar_components(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, ``n_shingles``, and ``component_id``: the smallest id that links lead to, its own included.

    Two documents are linked if at least ``percent`` of the shingles that either has are in both.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "similarity-join")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    node = F.xxhash64(docs[text_column])
    texts = docs.select(node.alias("node"), docs[text_column].alias("text"))
    counts = spark.sparkContext.broadcast(slot_counts(texts))  # one number for each slot
    signed = written(signatures(texts, counts, percent), "signed")

    # Nearly all keys belong to one text; the others are found first, from as narrow rows as can be.
    shared = signed.select("node", F.explode("keys").alias("key")).groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("high"))
    shared = written(shared.where("low <> high").select("key"), "shared-keys")
    members = written(with_shared_keys(signed, shared).join(shared, "key"), "members")
    groups = members.groupBy("key").agg(F.min(F.struct("typical", "node")).alias("first")).select("key", F.col("first.node").alias("family"))
    families = written(members.join(groups, "key").select("family", "node").distinct(), "families")

    profiles = signed.join(families.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.first("size").alias("size"), F.first("bits").alias("bits"))
    profiles = written(profiles, "profiles")
    own = profiles.select(F.col("node").alias("family"), F.col("size").alias("size_a"), F.col("bits").alias("bits_a"))
    stars = (families.where("family <> node").join(profiles, "node").join(own, "family")
             .select(F.col("family").alias("a"), F.col("node").alias("b"), "size_a", F.col("size").alias("size_b"), "bits_a",
                     F.col("bits").alias("bits_b")))
    stars = written(stars.mapInArrow(lambda batches: compare_with_typical(batches, percent), "a long, b long"), "stars")
    kept = written(texts_of(texts, profiles.select("node")), "texts")
    links = written(verified(stars, kept, percent), "links")
    roots = written(connected_components(links), "roots")

    members = families.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = (members.groupBy("family").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
               .where("n > 2 and low <> high").select("family", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    members = (members.join(several, "family").join(profiles, "node")
               .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    blocks = members.select("family", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"),
                            "node", "root", "size", "part", "bits")
    across = blocks.groupBy("family", "x", "y").applyInArrow(lambda rows: compare_block(rows, percent), "a long, b long")
    more = written(verified(written(across.distinct(), "across"), kept, percent), "more-links")
    if not more.isEmpty():
        roots = written(connected_components(roots.toDF("a", "b").union(more)), "last-roots")

    sizes = signed.groupBy("node").agg(F.first("size").alias("n_shingles"))
    ids = docs.select(docs[id_column].alias("id"), node.alias("node")).join(sizes, "node").join(roots, "node", "left")
    ids = written(ids.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("root")), "ids")
    first = ids.where("root is not null").groupBy("root").agg(F.min("id").alias("first"))
    return ids.join(first, "root", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("first", "id").alias("component_id"))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Components of similar texts in the ``documents`` table."""
    return similar_components(spark.read.parquet(table_path(tables, "documents")))
