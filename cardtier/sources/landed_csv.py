"""CSV files of any size, read by many tasks.

Spark splits a text file into lines, wherever it cuts the file.  A quoted field may
hold line breaks, so whether a line begins a record depends on all lines before it.
Two passes settle that without reading a file in one task:

1. Each piece of a file tells whether it ends inside a quoted field, for both ways
   in which it may begin, and whether its bytes are valid UTF-8.
2. With one such row per piece, the beginning of every piece is known.  Each piece
   then parses its own records.  What belongs to a record that began in an earlier
   piece is handed on and joined to it.

Files are read as the sync reads an attachment: strict UTF-8 without a leading
byte-order mark, commas, double quotes, doubled quotes, quoted line breaks; empty
records are skipped and field 0 is kept.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.sources.mail import BOM, RECORD_BATCH, csv_first_fields

# The batch functions run on executors, which need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELD = rb'(?:"(?:[^"]|"")*+"[^,\r]*+|(?!")[^,\r]*+)'
_COMPLETE = re.compile(_FIELD + rb"(?:[,\r]" + _FIELD + rb")*+\Z")


class InvalidReport(ValueError):
    """A landed file is not valid UTF-8."""


def ends_inside(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is still open after ``line``, given whether one was open before it."""
    if b'"' not in line:
        return inside
    return _COMPLETE.match(b'"' + line if inside else line) is None


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[bytes]]]:
    """Each piece's (file, start) and its lines, without a file's leading byte-order mark."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for piece, lines in groupby(rows, lambda row: row[:2]):
        yield piece, (line.removeprefix(BOM) if n == 0 == piece[1] else line for n, (_, _, line) in enumerate(lines))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, start), lines in _pieces(batches):
        out, inside = False, True  # the state after each line for a beginning outside and inside of a quoted field
        passes, valid = True, True
        for line in lines:
            out, inside = ends_inside(line, out), ends_inside(line, inside)
            passes &= inside
            try:
                line.decode()
            except UnicodeDecodeError:
                valid = False
        found = {"file": file, "start": start, "open_after_out": out, "open_after_in": inside, "passes": passes, "valid": valid}
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in found.values()], list(found))


def open_records(pieces: list) -> dict[tuple[str, int], int]:
    """For each piece that begins inside a record: the start of the piece in which that record began."""
    found, file, record = {}, None, None
    for piece in sorted(pieces, key=lambda p: (p["file"], p["start"])):
        if piece["file"] != file:
            file, record = piece["file"], None
        if record is None:
            record = piece["start"] if piece["open_after_out"] else None
        else:
            found[file, piece["start"]] = record
            if not piece["passes"]:
                record = piece["start"] if piece["open_after_in"] else None
    return found


def _batch(file: str, values: list[str], record: int | None = None, start: int | None = None, text: bytes | None = None) -> pa.RecordBatch:
    n = max(len(values), 1)
    return pa.RecordBatch.from_arrays(
        [pa.array([file] * n), pa.array(values or [None], pa.string()), pa.array([record] * n, pa.int64()),
         pa.array([start] * n, pa.int64()), pa.array([text] * n, pa.binary())], ["file", "value", "record", "start", "text"])


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """``file, value``: field 0 of each record of the CSV files in a folder and its subfolders.

    Raises ``InvalidReport`` if any file is not valid UTF-8, before any record is read.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                        F.col("value").cast("binary").alias("line"))
    # One row for each piece that a task reads, like the driver's own list of tasks.
    pieces = lines.mapInArrow(
        _scan, "file string, start long, open_after_out boolean, open_after_in boolean, passes boolean, valid boolean").collect()
    if broken := sorted({piece["file"] for piece in pieces if not piece["valid"]}):
        raise InvalidReport(f"not valid UTF-8: {', '.join(broken)}")
    opened = spark.sparkContext.broadcast(open_records(pieces))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), rows in _pieces(batches):
            record = opened.value.get((file, start))
            inside, held, complete = record is not None, [], []
            for line in rows:
                inside = ends_inside(line, inside)
                held.append(line)
                if inside:
                    continue
                if record is not None:  # the end of a record that began in an earlier piece
                    yield _batch(file, [], record, start, b"\n".join(held))
                    record = None
                else:
                    complete += held
                held = []
                if len(complete) >= RECORD_BATCH:
                    yield _batch(file, list(csv_first_fields(b"\n".join(complete).decode())))
                    complete = []
            if held:
                yield _batch(file, [], start if record is None else record, start, b"\n".join(held))
            if complete:
                yield _batch(file, list(csv_first_fields(b"\n".join(complete).decode())))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, parts in zip(*(column.to_pylist() for column in batch.columns)):
                yield _batch(file, list(csv_first_fields(b"\n".join(part["text"] for part in parts).decode()))).select(["file", "value"])

    found = lines.mapInArrow(parse, "file string, value string, record long, start long, text binary")
    across = found.where("record is not null").groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("start", "text"))).alias("parts"))  # at most one part for each piece
    return (found.where("record is null and value is not null").select("file", "value")
            .union(across.select("file", "parts").mapInArrow(join, "file string, value string").where("value is not null")))
