"""Identify the language of documents by hierarchical discrimination.

A first linear model chooses the language family; within it, linear support
vector machines for each pair of languages vote.  Their input is the relative
frequency of hashed byte trigrams of the lower-cased letters, so a text's margin
is the mean of its trigrams' weights and a whole column is scored at once.

Texts that are null or have no letter get ``und`` with score 0.  Repeated rows
get equal answers.  Without any labelled text every answer is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.llm.linear import fit, remainder, sample_classes, sigmoid
from cardtier.llm.words import Texts, text_slices
from cardtier.session import table_path

#: ISO 639-1 codes by family.  A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv", "finnic": "et fi", "celtic": "br cy ga gd", "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ur", "semitic": "am ar he mt", "austronesian": "id jv ms tl",
}
SLOTS = 4096
_LETTER = np.full(256, 32, np.uint32)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)


def family(language: str) -> str:
    """The family of a language code such as ``de`` or ``pt-BR``."""
    code = language.lower().split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), code)


def trigrams(texts: Texts) -> np.ndarray:
    """The slot of the trigram at each byte; ``SLOTS`` where none of this text begins or all is blank."""
    letters = np.concatenate([_LETTER[texts.data], np.full(2, 32, np.uint32)])
    code = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
    slots = (code * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int32)
    slots[code == 0x202020] = SLOTS
    ends = texts.offsets[1:][np.diff(texts.offsets) > 0]
    slots[ends - 1] = SLOTS
    slots[np.maximum(ends - 2, 0)] = SLOTS
    return slots


def mean_weights(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """For each text the mean of its trigrams' rows of ``weights``; zeros without trigrams."""
    slots, filled = trigrams(texts), np.diff(texts.offsets) > 0
    out = np.zeros((len(texts), weights.shape[1] + 1))
    if filled.any():
        table = np.vstack([np.hstack([weights, np.ones((SLOTS, 1))]), np.zeros((1, weights.shape[1] + 1))])
        for k in range(table.shape[1]):
            out[filled, k] = np.add.reduceat(np.ascontiguousarray(table[:, k])[slots], texts.offsets[:-1][filled])
    return out[:, :-1] / np.maximum(out[:, -1:], 1)


@dataclass
class LanguageModel:
    """Weights of one column for each family, then one for each pair of related languages."""

    families: list[str]
    languages: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text, and how sure both steps are of it."""
        margins = sigmoid(3 * (mean_weights(texts, self.weights) + self.bias))
        by_family = margins[:, :len(self.families)]
        chosen = by_family.argmax(1)
        votes = np.full((len(texts), len(self.languages)), -1.0)
        for k, language in enumerate(self.languages):
            own = [margins[:, len(self.families) + i] if a == language else 1 - margins[:, len(self.families) + i]
                   for i, (a, b) in enumerate(self.pairs) if language in (a, b)]
            inside = chosen == self.families.index(family(language))
            votes[inside, k] = np.mean(own, 0)[inside] if own else 1.0
        best = votes.argmax(1)
        return np.array(self.languages, object)[best], by_family.max(1) * votes.max(1)


def _lowered(text: Column) -> Column:
    return F.lower(text)


def learn_languages(docs: DataFrame, language: str = "lang", per_language: int = 600, id_column: str = "doc_id",
                    text_column: str = "text") -> LanguageModel | None:
    """Fit the model on a sample of about ``per_language`` labelled texts of each language."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
                counts = np.bincount(text * (SLOTS + 1) + trigrams(texts), minlength=len(texts) * (SLOTS + 1))
                counts = counts.reshape(len(texts), -1)[:, :SLOTS].astype(np.float32)
                counts /= np.maximum(counts.sum(1, keepdims=True), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array([row.tobytes() for row in counts])],
                    ["label", "features"])

    rows = docs.select(docs[id_column].alias("id"), docs[language].alias("label"), docs[text_column].alias("text"))
    sample = sample_classes(rows, "label", "id", per_language).select("label", _lowered(F.col("text")))
    found = sample.mapInArrow(frequencies, "label string, features binary").collect()
    if not found:
        return None
    labels = np.array([row.label for row in found], object)
    features = np.ones((len(found), SLOTS + 1), np.float32)  # filled and scaled in place to spare the driver's memory
    for own, row in zip(features, found):
        own[:-1] = np.frombuffer(row.features, np.float32)
    del found
    spread = features[:, :-1].std(0) + np.float32(1e-4)
    features[:, :-1] /= spread
    languages = sorted(set(labels))
    families = sorted({family(code) for code in languages})
    pairs = [(a, b) for a, b in combinations(languages, 2) if family(a) == family(b)]
    of = np.array([family(code) for code in labels], object)
    tasks = [(np.ones(len(labels), bool), of == name) for name in families]
    tasks += [((labels == a) | (labels == b), labels == a) for a, b in pairs]
    columns = []
    for rows_used, positive in tasks:
        sign = np.where(positive[rows_used], np.float32(1), np.float32(-1))[:, None]
        columns.append(fit(features[rows_used] * sign, "squared_hinge", penalty=0.3))
    columns = np.array(columns).T
    return LanguageModel(families, languages, pairs, columns[:-1] / spread[:, None], columns[-1])


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score`` added."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch]).drop_columns(["_lowered", "_letters"])
            lettered = np.array(batch.column("_letters").to_pylist(), bool)
            names, scores = np.full(len(batch), "und", object), np.zeros(len(batch))
            for texts in text_slices(batch.column("_lowered")) if model else ():
                own = slice(texts.first_row, texts.first_row + len(texts))
                names[own], scores[own] = model.predict(texts)
            names[~lettered], scores[~lettered] = "und", 0.0
            rows = rows.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(scores))
            yield from rows.to_batches()

    text = docs[text_column]
    rows = docs.drop("lang_pred", "score").withColumns(
        {"_lowered": _lowered(text), "_letters": F.coalesce(text.rlike(r"\p{L}"), F.lit(False))})
    kept = [f for f in rows.schema if f.name not in ("_lowered", "_letters")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "lang_pred string", "score double"])
    return rows.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from two of its three folds."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    held_out = remainder(F.col("doc_id"), 3) == 1
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
