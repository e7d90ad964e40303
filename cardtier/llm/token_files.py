"""Write documents as bit-packed token ids, and read them back.

A token file set is a folder of Parquet files.  Each row is a block of whole
documents: their ids one after another, each id in the fewest bits that hold the
vocabulary, and the offsets at which the documents end.  Equal widths let numpy
unpack any range of a block at once.  Blocks know their place in the whole
stream of ids, which follows the order of document ids, so a reader finds any
stretch of it by the blocks' first positions.

Parquet carries the blocks because Spark's writer commits each task's files
once, on every kind of storage, however often a task is repeated.

A null or empty text has only the end id.  Rows with equal document ids stand
next to each other, ordered by text.  An empty table gives an empty file set.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardtier.llm.pieces import PieceCache, load_tokenizer
from cardtier.session import new_work_dir, table_path

#: A block is closed after the document with which it has this many ids or more.
BLOCK_IDS = 1 << 17
BLOCK = ("part int, block int, first long, n_ids long, bits int, doc_ids array<long>, ends array<long>, "
         "packed binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Write each id in ``bits`` bits, the lowest first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits, dtype=ids.dtype) & 1).astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of a packed block."""
    data = np.frombuffer(packed + bytes(8), np.uint8)
    eight = np.lib.stride_tricks.as_strided(data.view(), (max(len(data) - 7, 0), 8), (1, 1))
    places = np.arange(start, stop, dtype=np.uint64) * np.uint64(bits)
    around = np.ascontiguousarray(eight[places >> np.uint64(3)]).view("<u8")[:, 0]
    return (around >> (places & np.uint64(7)) & np.uint64((1 << bits) - 1)).astype("<u4")


@lru_cache(maxsize=1)
def worker_cache(tokenizer_path: str, modified: float) -> PieceCache:
    """The ids of words as bytes, kept from task to task until the tokenizer's file changes."""
    return PieceCache(load_tokenizer(tokenizer_path), lambda ids: array("I", ids).tobytes(), limit=600_000)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts in ascending order of document id and write them to a new folder ``path``.

    ``end_id``, if given, follows each document.
    """
    bits = max(1, (load_tokenizer(tokenizer_path).get_vocab_size() - 1).bit_length())
    layout = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                        ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                        ("packed", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(tokenizer_path, os.path.getmtime(tokenizer_path))
        end = b"" if end_id is None else end_id.to_bytes(4, "little")
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, ends, held, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = [part, block, first, size, bits, doc_ids, ends, pack(ids, bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, layout)], schema=layout)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                own = b"".join(cache.parts(text.as_py() or "")) + end
                size += len(own) // 4
                held.append(own)
                doc_ids.append(doc_id.as_py())
                ends.append(size)
                if size >= BLOCK_IDS:
                    yield close()
                    block, first = block + 1, first + size
                    doc_ids, ends, held, size = [], [], [], 0
        if doc_ids:
            yield close()

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, BLOCK)
     .write.option("compression", "zstd").parquet(path))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file set, with ``start``: the ids of the whole stream before each.

    Only one sum per written file is ordered in a single task.  These sums are
    written, so that Spark knows how small they are and does not shuffle blocks.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")
    sums = new_work_dir(spark, "token-starts")
    parts.select("part", before.alias("before")).write.parquet(sums)
    return blocks.join(spark.read.parquet(sums), "part").withColumn("start", F.col("before") + F.col("first"))


def read_ids(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of the whole stream; only their blocks are read."""
    near = read_blocks(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))
    rows = near.select("start", "n_ids", "bits", "packed").orderBy("start").collect()
    pieces = [unpack(bytes(r.packed), r.bits, max(0, start - r.start), min(r.n_ids, stop - r.start)) for r in rows]
    return np.concatenate(pieces) if pieces else np.empty(0, "<u4")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file set: its place, its number of ids, and their checksum."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n_ids, bits, doc_ids, ends, packed in zip(*(c.to_pylist() for c in batch.columns)):
                ids = unpack(packed, bits, 0, n_ids)
                begins = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array([start + b for b in begins], pa.int64()),
                     pa.array([e - b for b, e in zip(begins, ends)], pa.int64()),
                     pa.array([zlib.crc32(ids[b:e].tobytes()) for b, e in zip(begins, ends)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = read_blocks(spark, path).select("start", "n_ids", "bits", "doc_ids", "ends", "packed")
    return blocks.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ``documents`` table as packed ids, each document ended by id 2, and index the files."""
    path = new_work_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(table_path(tables, "documents")), path, tokenizer, end_id=2)
    return token_index(spark, path)
