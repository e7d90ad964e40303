"""Score the quality of documents by Bradley-Terry ranking.

The model compares every better text with every worse one and learns a weight for
each measured feature by logistic loss on the difference of the two.  A text's rank
is the weighted sum of its features.  The cut between good and bad is the rank
quantile that leaves below it the share of worse texts among the labels.

The loss of a comparison depends on the two ranks alone.  So each step of the fit
sums up the labelled texts in narrow classes of rank, and compares the classes: the
work grows with the texts, not with their pairs, and no text is left out.

Null and empty texts have the features of no words and are scored like others.
Repeated rows get equal scores.  Without both kinds of labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.llm.linear import remainder, sigmoid
from cardtier.llm.words import Texts, split_words, text_slices, windows
from cardtier.session import new_work_dir, table_path


def _bytes(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


#: Kinds of bytes whose share of a text is a feature.
KINDS = {
    "upper": _bytes(bytes(range(65, 91))), "lower": _bytes(bytes(range(97, 123))), "digit": _bytes(b"0123456789"),
    "symbol": _bytes(b"#*$%&|<>"), "stop": _bytes(b".?"), "shout": _bytes(b"!"), "comma": _bytes(b",;:"),
    "other": _bytes(b"\"'()+-/=@[\\]^_`{}~"), "line": _bytes(b"\n"), "beyond_ascii": _bytes(bytes(range(0xC0, 256))),
}


def distinct_share(hashes: np.ndarray, ptr: np.ndarray) -> np.ndarray:
    """Distinct hashes of each text as a share of all of its hashes; 1 if it has none."""
    counts = np.diff(ptr)
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order][new], minlength=len(counts))
    return np.where(counts > 0, distinct / np.maximum(counts, 1), 1.0)


def features(texts: Texts) -> np.ndarray:
    """One row of features for each text."""
    words = split_words(texts)
    n = words.counts()
    size = np.maximum(np.diff(texts.offsets), 1)
    columns = []
    for table in KINDS.values():
        sums = np.concatenate([[0], np.cumsum(table[texts.data], dtype=np.int64)])
        share = np.diff(sums[texts.offsets]) / size
        columns += [share, np.log(share + 1e-3)]
    length = np.concatenate([[0], np.cumsum(words.ends - words.begins)])
    columns += [np.log1p(n), np.minimum(np.diff(length[words.ptr]) / np.maximum(n, 1), 50.0),
                distinct_share(words.hashes, words.ptr), distinct_share(*windows(words, 5))]
    return np.array(columns).T


@dataclass
class QualityModel:
    """Feature weights and the rank at which good texts begin."""

    weights: np.ndarray
    cut: float

    def score(self, texts: Texts, at_cut: float = 0.7) -> np.ndarray:
        """Scores between 0 and 1; the cut gets ``at_cut``."""
        return sigmoid(features(texts) @ self.weights - self.cut + np.log(at_cut / (1 - at_cut)))


#: Classes of rank in a unit of it, and the rank beyond which they are not told apart: there a comparison is decided.
FINENESS, DECIDED = 16, 40
STEPS = 30
#: Cells in which ranks are counted to find a quantile.
CELLS = 1 << 14


def measure(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, f0, f1, ...): the features of each document."""
    n = features(next(text_slices(pa.array(["a"])))).shape[1]
    names = ["id", *(f"f{i}" for i in range(n))]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                columns = [pa.array(column) for column in features(texts).T]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, len(texts)), *columns], names)

    rows = docs.select(docs[id_column].alias("id"), docs[text_column])
    return rows.mapInArrow(found, f"id {rows.dtypes[0][1]}, " + ", ".join(f"{name} double" for name in names[1:]))


def weighted(weights: np.ndarray, middle: np.ndarray | None = None) -> Column:
    """The weighted sum of the columns f0, f1, ..., each less its ``middle``."""
    middle = np.zeros(len(weights)) if middle is None else middle
    return sum(((F.col(f"f{i}") - float(m)) * float(w) for i, (w, m) in enumerate(zip(weights, middle))), F.lit(0.0))


def compare_all(rows: DataFrame, weights: np.ndarray, middle: np.ndarray, spread: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean logistic loss of all pairs of a better and a worse text, and its slope, for weights of standardised features."""
    place = F.floor(F.greatest(F.least(weighted(weights / spread, middle), F.lit(DECIDED)), F.lit(-DECIDED)) * FINENESS)
    sums = [F.sum(f"f{i}").alias(f"f{i}") for i in range(len(weights))]
    found = rows.groupBy("label", place.alias("place")).agg(F.count("*").alias("n"), *sums).collect()  # one row for each class of rank
    sides = []
    for label in (1, 0):
        table = np.array([r[2:] for r in found if r.label == label], float)
        means = (table[:, 1:] / table[:, :1] - middle) / spread
        sides.append((table[:, 0] / table[:, 0].sum(), means, means @ weights))
    (good, x, rank_x), (bad, y, rank_y) = sides
    margin = rank_x[:, None] - rank_y
    share = good[:, None] * bad
    wrong = share * sigmoid(-margin)
    return float((share * np.logaddexp(0, -margin)).sum()), wrong.sum(0) @ y - wrong.sum(1) @ x


def fit_ranks(rows: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Feature weights from all labelled ``rows`` (label, f0, f1, ...), by quasi-Newton (BFGS) steps."""
    names = [c for c in rows.columns if c != "label"]
    n = len(names)
    moments = {r.label: r for r in rows.groupBy("label").agg(*(F.avg(c).alias(c) for c in names), *(F.stddev_pop(c).alias(f"s{c}") for c in names)).collect()}
    means = np.array([[moments[label][c] for c in names] for label in (1, 0)])
    middle = means.mean(0)
    spread = np.sqrt(np.mean([[moments[label][f"s{c}"] ** 2 for c in names] for label in (1, 0)], 0) + ((means[0] - means[1]) / 2) ** 2) + 1e-6

    def judged(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, slope = compare_all(rows, weights, middle, spread)
        return loss + penalty / 2 * float(weights @ weights), slope + penalty * weights

    weights, inverse = np.zeros(n), np.eye(n)
    loss, slope = judged(weights)
    size = 1.0
    for _ in range(STEPS):
        step = -size * (inverse @ slope)
        new_loss, new_slope = judged(weights + step)
        if new_loss > loss + 1e-4 * float(step @ slope):  # too far
            if size < 1e-3:
                break
            size /= 4
            continue
        change = new_slope - slope
        bend = float(step @ change)
        if bend > 1e-12:
            if np.array_equal(inverse, np.eye(n)):
                inverse *= bend / float(change @ change)
            left = np.eye(n) - np.outer(step, change) / bend
            inverse = left @ inverse @ left.T + np.outer(step, step) / bend
        done = loss - new_loss < 0.01 * new_loss
        weights, loss, slope, size = weights + step, new_loss, new_slope, 1.0
        if done:
            break
    return weights / spread


def cut_above(ranks: DataFrame, n: int) -> float:
    """A value between the ``n``-th smallest ``rank`` and the next larger one."""
    low, high = ranks.agg(F.min("rank"), F.max("rank")).first()
    for _ in range(3):
        width = (high - low) / CELLS
        if width <= 0:
            break
        cell = F.least(F.floor((F.col("rank") - low) / width), F.lit(CELLS - 1)).alias("cell")
        inside = ranks.where(F.col("rank").between(low, high)).groupBy(cell).agg(F.count("*").alias("n"), F.min("rank").alias("low"), F.max("rank").alias("high"))
        for row in sorted(inside.collect()):  # at most one row for each cell
            if n <= row.n:
                low, high = row.low, row.high
                break
            n -= row.n
    above = ranks.where(F.col("rank") > high).agg(F.min("rank")).first()[0]
    return high if above is None else (high + above) / 2


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
                  text_column: str = "text") -> QualityModel | None:
    """Learn from all labelled texts, the better (1) and the worse (0)."""
    spark = docs.sparkSession
    keys = labels.select(labels[id_column].alias("id"), labels[label].cast("int").alias("label")).where("label in (0, 1)").distinct()
    path = new_work_dir(spark, "quality")
    measure(docs, id_column, text_column).join(keys, "id").drop("id").write.parquet(path)  # texts stay where they are read
    rows = spark.read.parquet(path)
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    weights = fit_ranks(rows)
    return QualityModel(weights, cut_above(rows.select(weighted(weights).alias("rank")), counts[0]))


def score_quality(docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The id and quality score of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                scores = model.score(texts) if model else np.full(len(texts), 0.5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(scores)], [id_column, "score"])

    rows = docs.select(docs[id_column], docs[text_column])
    return rows.mapInArrow(score, f"`{id_column}` {dict(rows.dtypes)[id_column]}, score double")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of the ``documents`` table, learned from three of the four folds of its labels."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    labels = spark.read.parquet(table_path(tables, "labels"))
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = learn_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
