"""Drop documents that repeat themselves, found with a suffix array per document.

The suffixes of each text's words are sorted by prefix doubling, many texts at
once.  The longest common prefix of neighbouring suffixes gives the maximal
repeated word sequences; the union of their places gives the repeated share of
the text.  A document is kept if it is long enough, and neither that share nor
its longest single repeat is too large.

Null and empty texts have no words, are counted as zeros and are not kept.
Repeated rows are judged one by one; other columns than the id are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardtier.llm.words import Texts, Words, span_hashes, split_words, text_slices
from cardtier.session import table_path

#: Characters that mark tables, mark-up and noise rather than prose.
SYMBOLS = b"#*$%&|<>"
FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "longest_repeat long, base_failed boolean, kept boolean")


def repeat_lengths(words: Words) -> np.ndarray:
    """For each word, how many words from it on also stand elsewhere in its text.

    This is the larger common prefix with the two neighbours in the sorted order
    of the text's suffixes; 0 if the word itself occurs once.
    """
    n = len(words.hashes)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    text = words.text_of()
    order = np.lexsort((words.hashes, text))
    new = np.ones(n, bool)
    new[1:] = (np.diff(text[order]) != 0) | (words.hashes[order][1:] != words.hashes[order][:-1])
    heads = np.flatnonzero(new)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    stop = words.ptr[1:][text]
    levels, span = [rank], 1
    slots = _shared(new)
    tied = slots
    while len(slots):  # suffixes equal over `span` words are ordered by the next `span`
        places = order[slots]
        after = places + span
        following = np.where(after < stop[places], rank[np.minimum(after, n - 1)], -1)
        sort = np.lexsort((following, rank[places]))
        order[slots] = places = places[sort]
        following, before = following[sort], rank[places]
        new = np.ones(len(slots), bool)
        new[1:] = (before[1:] != before[:-1]) | (following[1:] != following[:-1])
        heads = np.flatnonzero(new)
        rank = rank.copy()
        rank[places] = np.repeat(slots[heads], np.diff(np.append(heads, len(slots))))
        levels.append(rank)
        slots = slots[_shared(new)]
        span *= 2
    right = tied[1:][levels[0][order[tied[1:]]] == levels[0][order[tied[:-1]]]]
    a, b = order[right - 1], order[right]
    common = np.zeros(len(right), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = (x < stop[a]) & (y < stop[b])
        same = inside & (levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)])
        common += same * (1 << level)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _shared(new: np.ndarray) -> np.ndarray:
    """Positions whose run (begun where ``new`` is true) has more than one member."""
    alone = new & np.append(new[1:], True)
    return np.flatnonzero(~alone)


def covered(words: Words, lengths: np.ndarray, at_least: int) -> np.ndarray:
    """Which words lie in a repeated sequence of ``at_least`` words or more."""
    begins = np.flatnonzero(lengths >= at_least)
    edges = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.subtract.at(edges, begins + lengths[begins], 1)
    return np.cumsum(edges[:-1]) > 0


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    """Per text: lines with at least one word that equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 10)
    begins = np.unique(np.concatenate([texts.offsets[:-1][np.diff(texts.offsets) > 0], breaks + 1]))
    begins = begins[begins < len(texts.data)]
    text = np.searchsorted(texts.offsets, begins, "right") - 1
    next_break = np.append(breaks, len(texts.data))[np.searchsorted(breaks, begins)]
    ends = np.minimum(next_break, texts.offsets[text + 1])
    filled = np.searchsorted(words.begins, ends) > np.searchsorted(words.begins, begins)
    begins, ends, text = begins[filled], ends[filled], text[filled]
    hashes = span_hashes(texts.data, begins, ends)
    order = np.lexsort((hashes, text))
    again = (np.diff(text[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])
    return np.bincount(text[order][1:][again], minlength=len(texts))


def measure(texts: Texts, window: int) -> dict[str, np.ndarray]:
    """The counts of each text that the rules need."""
    words = split_words(texts)
    lengths = repeat_lengths(words)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    letters = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=letters[1:])  # a code point has one such byte
    chars = letters[words.ends] - letters[words.begins]
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.text_of(), lengths)
    return {
        "n_words": words.counts(), "word_chars": _per_text(chars, words.ptr),
        "n_symbols": _per_text(symbol[texts.data], texts.offsets), "n_dup_lines": duplicate_lines(texts, words),
        "n_repeat_words": _per_text(covered(words, lengths, window), words.ptr), "longest_repeat": longest,
    }


def repetition_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 10,
                     window: int = 5, max_repeated: float = 0.2, max_longest: float = 0.1,
                     longest_floor: int = 50) -> DataFrame:
    """Repetition counts and the verdict for every document.

    A document fails the base rule with fewer than ``min_words`` words, or if
    repeats of ``window`` words or more cover over ``max_repeated`` of them.  It
    is not kept either if one repeat is longer than ``max_longest`` of its words
    and than ``longest_floor`` words.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                found = measure(texts, window)
                n = found["n_words"]
                failed = (n < min_words) | (found["n_repeat_words"] > max_repeated * n + 1e-9)
                long = found["longest_repeat"] > np.maximum(max_longest * n, longest_floor)
                columns = [*found.values(), failed, ~failed & ~long]
                ids = batch.column(0).slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names)

    rows = docs.select(docs[id_column], docs[text_column])
    names = [id_column, *(field.split()[0] for field in FIELDS.split(", "))]
    return rows.mapInArrow(judge, f"`{id_column}` {dict(rows.dtypes)[id_column]}, {FIELDS}")


def repetition_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition rules over the ``documents`` table."""
    return repetition_rules(spark.read.parquet(table_path(tables, "documents")))
