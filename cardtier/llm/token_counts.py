"""Count the tokens of whole texts without shuffling pre-tokens.

Lengths are looked up in two tiers.  A compact table of the frequent words'
lengths is built once and broadcast; each worker encodes the words that it lacks
and keeps their lengths in a bounded cache of its own.

A null text counts as empty: no bytes, no tokens.  Repeated rows are counted one
by one; other columns are ignored.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.llm.pieces import LONGEST_KEPT, PieceCache, load_tokenizer
from cardtier.session import table_path


def frequent_lengths(docs: DataFrame, tokenizer_path: str, text_column: str = "text", size: int = 20_000) -> dict[str, int]:
    """Token lengths of about the ``size`` most frequent words of all texts.

    Each task counts the words of its texts in a table of bounded size, which now
    and then drops its rarest words; Spark sums these tables.  The result only
    saves work: a word that it lacks is encoded by the worker that meets it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update((text or "").split(" ")[1:])
                if len(counts) > 20 * size:
                    counts = Counter(dict(counts.most_common(size)))
        found = [(word, n) for word, n in counts.most_common(size) if n > 1 and len(word) <= LONGEST_KEPT and word.isalpha()]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                                         ["word", "n"])

    words = docs.select(docs[text_column]).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    cache = PieceCache(load_tokenizer(tokenizer_path), len)
    return {row.word: len(cache.ids(" " + row.word)) for row in words.orderBy(F.desc("n"), "word").limit(size).collect()}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    Counts are those of the tokenizer without special tokens added, truncation
    or padding.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer_path, text_column))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = PieceCache(load_tokenizer(tokenizer_path), len, frequent.value)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            n_tokens = [sum(cache.parts(text)) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(text.encode()) for text in texts], pa.int64()),
                 pa.array(n_tokens, pa.int64()), pa.array([n > limit for n in n_tokens], pa.bool_())],
                [id_column, "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(docs[id_column], docs[text_column])
    return rows.mapInArrow(
        count, f"`{id_column}` {dict(rows.dtypes)[id_column]}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of the ``documents`` table by the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(table_path(tables, "documents")), tokenizer)
