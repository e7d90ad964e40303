"""Score the toxicity of documents with a weighted lexicon.

Entries are the beginnings of words, found in one pass by an Aho-Corasick
automaton.  Before that, texts are folded: lower case, look-alike letters of
other scripts and digits that stand for letters become Latin letters, and
everything else becomes a space.  The weights of the hits that lie in no
exception phrase are added and normalised by the text's length.

The lexicon is learned from labelled texts: a word beginning enters it if it is
so much more frequent in toxic texts that chance would not give one such entry
among all candidates.  Frequent clean continuations of an entry become
exceptions, and callers may add phrases of both kinds.  An entry that clean
texts also use now and then counts only where the text keeps coming back to it:
the learner compares both readings and marks such an entry with a ``+``.

Null and empty texts score 0.  Repeated rows get equal scores.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.llm.linear import remainder, sample_classes
from cardtier.session import table_path

#: Cyrillic and Greek letters that look like Latin ones, and what digits and signs stand for.
LOOK_ALIKE = dict(zip("асеорхуіјѕԁһкмтвнαεικνορτυχ", "aceopxyijsdhkmtbhaeiknoptux")) | dict(zip("0134578@$", "oieastbas"))
SHORTEST, LONGEST = 3, 10
#: A marked entry occurs at least twice, and at least once in as many characters.
DENSE = 2_000


def _frequent(hits: int, characters: int) -> bool:
    return hits >= 2 and hits * DENSE >= characters


class _Folding(dict):
    """Translation table that is filled as characters are met."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms
            letter = chr(code - 0xFEE0).lower()
        self[code] = folded = LOOK_ALIKE.get(letter, letter if letter.isalpha() else " ")
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The text in folded letters, with a space around it and for everything else."""
    return f" {text.lower().translate(_FOLDING)} "


@dataclass
class Lexicon:
    """Weights of word beginnings, and phrases in which hits do not count."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in self.weights:
            found.add_word(" " + term.rstrip("+"), (len(term.rstrip("+")) + 1, term))
        for phrase in self.exceptions:  # the longer phrase decides where it covers an entry
            found.add_word(" " + phrase, (len(phrase) + 1, ""))
        found.make_automaton()
        return found

    def weight(self, automaton: ahocorasick.Automaton, folded: str) -> float:
        """Sum of the weights of all hits that no exception covers."""
        places, spared = [], []
        for end, (size, term) in automaton.iter(folded):
            (places if term else spared).append((end - size + 1, end, term))
        spared.sort()
        starts = [start for start, _, _ in spared]
        reach = [-1, *accumulate((end for _, end, _ in spared), max)]  # how far the first phrases extend
        hits = Counter(term for start, _, term in places if reach[bisect_right(starts, start)] < start)
        return sum(n * self.weights[term] for term, n in hits.items()
                   if not term.endswith("+") or _frequent(n, len(folded)))


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 4_000,
                  id_column: str = "doc_id", text_column: str = "text") -> Lexicon:
    """Choose word beginnings of up to ``per_class`` toxic (1) and clean (0) texts each; copies count once."""

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_id, toxic, text in zip(*(column.to_pylist() for column in batch.columns)):
                folded = fold(text or "")
                counts = Counter(w[:n] for w in folded.split() for n in range(SHORTEST, min(len(w), LONGEST) + 1))
                dense = [term + "+" for term, n in counts.items() if _frequent(n, len(folded))]
                terms = pa.array([*counts, *dense], pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([text_id] * len(terms), pa.int64()),
                                                  pa.array([toxic] * len(terms), pa.int32()), terms], ["text", "toxic", "term"])

    keys = labels.select(labels[id_column].alias("id"), labels[label].cast("int").alias("toxic")).distinct()
    keys = F.broadcast(sample_classes(keys, "toxic", "id", per_class))  # two classes of a fixed size
    sample = docs.join(keys, docs[id_column] == F.col("id")).select(
        F.xxhash64(docs[text_column]).alias("text"), "toxic", docs[text_column].alias("words")).dropDuplicates(["text"])
    found = sample.mapInArrow(beginnings, "text long, toxic int, term string").persist()
    try:
        sizes = {r.toxic: r.texts for r in found.groupBy("toxic").agg(F.countDistinct("text").alias("texts")).collect()}
        toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
        terms = found.groupBy("term").agg(F.collect_list(F.when(F.col("toxic") == 1, F.col("text"))).alias("texts"),
                                          F.sum(1 - F.col("toxic")).alias("clean"))
        chance = 2 * np.log(max(terms.count(), 2))  # one entry by chance among all candidates
        share = toxic / max(toxic + clean, 1)
        likely = terms.where((F.size("texts") >= 3) & (F.size("texts") * (1 - share) > 8 * share * F.col("clean"))).collect()
        kept = choose_terms({r.term: (set(r.texts), r.clean) for r in likely}, share, chance)
        stems = F.col("term").rlike(f"^({'|'.join(term for term in kept if term[-1] != '+') or '-'})") if kept else F.lit(False)  # terms are letters only
        harmless = terms.where(stems & (F.col("clean") >= 3) & (F.size("texts") == 0)).where(~F.col("term").endswith("+")).select("term").collect()
    finally:
        found.unpersist()
    weights = {term: float(np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1))) for term, (t, c) in kept.items()}
    return Lexicon(weights, [r.term for r in harmless])


def choose_terms(terms: dict[str, tuple[set[int], int]], share: float, chance: float) -> dict[str, tuple[int, int]]:
    """Pick the fewest terms that explain the toxic texts, then others that are as frequent.

    ``terms`` has the toxic texts and the number of clean texts with each term.
    Explaining each text once keeps out the words that near copies of one toxic
    text have in common.  Of equally good beginnings the longest is taken.
    """

    def gain(texts: int, clean: int) -> float:
        total = texts + clean
        return 2 * sum(k * np.log(k / (total * part)) for k, part in ((texts, share), (clean, 1 - share)) if k)

    chosen: dict[str, tuple[int, int]] = {}
    left = {term: (set(texts), clean) for term, (texts, clean) in terms.items()}
    while left:
        worth = {term: len(texts) - 3 * clean for term, (texts, clean) in left.items()}
        best = max(worth, key=lambda term: (worth[term], term[-1] != "+", len(term), term))
        # A longer word beginning that says almost as much is less likely to hit other words.
        best = max((term for term in left if term.startswith(best.rstrip("+")) and worth[term] >= 0.97 * worth[best]),
                   key=lambda term: (len(term.rstrip("+")), term[-1] != "+"))
        texts, clean = left[best]
        if gain(len(texts), clean) <= chance:
            break
        chosen[best] = (len(terms[best][0]), terms[best][1])
        explained = set(texts)
        left = {term: (rest, c) for term, (own, c) in left.items()
                if not _related(term, best) and len(rest := own - explained) >= 3}
    usual = np.median([t for t, _ in chosen.values()]) if chosen else 0
    for term in sorted(terms, key=lambda term: (-len(terms[term][0]), -len(term), term)):
        texts, clean = terms[term]
        if len(texts) >= usual / 2 and clean == 0 and gain(len(texts), clean) > chance \
                and not any(_related(term, other) for other in chosen):
            chosen[term] = (len(texts), clean)
    return chosen


def _related(a: str, b: str) -> bool:
    a, b = a.rstrip("+"), b.rstrip("+")
    return a.startswith(b) or b.startswith(a)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, single_hit: float = 3.0, usual_words: int = 5_000,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and toxicity score of every document.

    The score is ``1 - exp(-weight / scale)``.  The scale is ``single_hit`` for
    short texts and doubles every ``usual_words`` words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton() if lexicon.weights else None
        for batch in batches:
            scores = []
            for text in batch.column(1):
                folded = fold(text.as_py() or "")
                weight = lexicon.weight(automaton, folded) if automaton else 0.0
                scale = single_hit * (1 + len(folded) / (6 * usual_words)) if weight else 1.0
                scores.append(1 - np.exp(-weight / scale))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_column, "score"])

    rows = docs.select(docs[id_column], docs[text_column])
    return rows.mapInArrow(score, f"`{id_column}` {dict(rows.dtypes)[id_column]}, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from three of the four folds of its labels."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    labels = spark.read.parquet(table_path(tables, "labels"))
    held_out = remainder(F.col("doc_id"), 4) == 2
    lexicon = learn_lexicon(docs, labels.where(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
