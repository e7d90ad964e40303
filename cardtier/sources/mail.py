"""Raw mail: envelopes, MIME parts and CSV attachments.

MIME trees and RFC 2047 headers have no Spark built-in, so these steps run
the standard library's ``email`` and ``csv`` parsers inside ``mapInArrow``:
Spark partitions the messages, each task parses its own, and results go back
to the JVM as Arrow batches.  Everything after parsing (routing, choosing,
cleaning, aggregation) is plain DataFrame code.

A message is one cell of the source table, so one message is parsed by one
task; CSV records are emitted in bounded batches so a large attachment
streams out instead of being materialised whole.
"""

from __future__ import annotations

import csv
import email
import email.parser
import email.policy
import email.utils
import io
import re
import sys
from collections.abc import Iterator
from datetime import timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtier.sources.tables import REPORT_MAIL, read_table

# The batch functions below run on executors.  Pickling this module by value
# ships them with the task, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = b"\xef\xbb\xbf"
RECORD_BATCH = 8192

ENVELOPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("subject", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("date_header", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])

PARTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("payload_bytes", T.LongType()),
    T.StructField("is_csv", T.BooleanType()),
])

CSV_PART = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("has_csv", T.BooleanType()),
    T.StructField("filename", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("payload_bytes", T.LongType()),
    T.StructField("has_bom", T.BooleanType()),
    T.StructField("valid_utf8", T.BooleanType()),
    T.StructField("chars", T.LongType()),
])

RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("valid", T.BooleanType()),
])


# ---- per-message helpers (run on executors) --------------------------------

def _message(content: bytes, headers_only: bool = False, policy=email.policy.default):
    parser = email.parser.BytesHeaderParser if headers_only else email.parser.BytesParser
    return parser(policy=policy).parsebytes(content or b"")


def _header_text(msg, name: str) -> str | None:
    """A header's decoded value with folding line breaks removed."""
    try:
        value = msg.get(name, failobj=None)
    except Exception:
        value = None
    if value is None:
        return None
    return _FOLD.sub("", str(value))


_FOLD = re.compile(r"\r?\n(?=[ \t])|\r?\n$")


def envelope_of(content: bytes) -> tuple[str | None, str | None, object]:
    """Subject (unfolded, decoded), From address as written, Date as UTC."""
    msg = _message(content, headers_only=True)
    subject = _header_text(msg, "subject")
    try:
        raw_from = msg.get("from", failobj=None)
    except Exception:
        raw_from = _message(content, True, email.policy.compat32).get("from", failobj=None)
    from_address = email.utils.parseaddr(str(raw_from))[1] if raw_from is not None else None
    date_value = None
    raw_date = msg.get("date", failobj=None)
    if raw_date is not None:
        try:
            parsed = email.utils.parsedate_to_datetime(str(raw_date))
            if parsed is not None:
                # A "-0000" zone parses without tzinfo; it means UTC with no local zone.
                date_value = (parsed.replace(tzinfo=timezone.utc) if parsed.tzinfo is None
                              else parsed.astimezone(timezone.utc))
        except (TypeError, ValueError, IndexError, OverflowError):
            date_value = None
    return subject, from_address or None, date_value


def leaf_parts(content: bytes) -> list[tuple[str, str, bytes]]:
    """Depth-first leaf parts: (content type, file name or '', decoded payload).

    Malformed headers that the strict policy cannot read fall back to the
    permissive legacy parser, so one broken message never fails a job.
    """
    try:
        return _leaves(_message(content))
    except Exception:
        return _leaves(_message(content, policy=email.policy.compat32))


def _leaves(msg) -> list[tuple[str, str, bytes]]:
    out = []
    for part in msg.walk():
        if part.is_multipart():
            continue
        payload = part.get_payload(decode=True)
        out.append((part.get_content_type(), part.get_filename() or "", payload or b""))
    return out


def is_csv_part(content_type: str, filename: str) -> bool:
    return content_type == "text/csv" or filename.lower().endswith(".csv")


def first_csv(content: bytes) -> tuple[str, str, bytes] | None:
    for ctype, name, payload in leaf_parts(content):
        if is_csv_part(ctype, name):
            return ctype, name, payload
    return None


def decode_payload(payload: bytes) -> str | None:
    """Strict UTF-8 text minus one leading byte-order mark; None when invalid."""
    try:
        return payload.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None


def csv_first_fields(text: str) -> Iterator[str]:
    """Field 0 of every non-empty CSV record (comma, double quotes, quoted newlines)."""
    csv.field_size_limit(2**31 - 1)  # an unclosed quote can make one field of the whole report
    for row in csv.reader(io.StringIO(text, newline="")):
        if row:
            yield row[0]


# ---- Arrow batch functions -----------------------------------------------

def _envelopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Envelope columns after any further columns that the messages carry."""
    for b in batches:
        further = [f for f in b.schema if f.name not in ("seq", "received_at", "head", "size_bytes")]
        subjects, froms, dates = [], [], []
        for head in b.column("head").to_pylist():
            s, f, d = envelope_of(head)
            subjects.append(s)
            froms.append(f)
            dates.append(d)
        yield pa.RecordBatch.from_arrays([
            *[b.column(f.name) for f in further], b.column("seq"), b.column("received_at"),
            pa.array(subjects, pa.string()), pa.array(froms, pa.string()),
            pa.array(dates, pa.timestamp("us", tz="UTC")),
            b.column("size_bytes").cast(pa.int64()),
        ], schema=pa.schema([*further, *_arrow_schema(ENVELOPE)]))


def _messages(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes | None]]:
    """Number and content of each message, of which one at a time is copied out of the batch."""
    for seq, content in zip(batch.column("seq"), batch.column("content")):
        yield seq.as_py(), content.as_py()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        cols = {f.name: [] for f in PARTS.fields}
        for seq, content in _messages(b):
            for i, (ctype, name, payload) in enumerate(leaf_parts(content)):
                for k, v in zip(cols, (seq, i, ctype, name, len(payload), is_csv_part(ctype, name))):
                    cols[k].append(v)
        yield _batch(cols, PARTS)


def _csv_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        cols = {f.name: [] for f in CSV_PART.fields}
        for seq, content in _messages(b):
            found = first_csv(content)
            if found is None:
                row = (seq, False, None, None, None, None, None, None)
            else:
                ctype, name, payload = found
                text = decode_payload(payload)
                row = (seq, True, name, ctype, len(payload), payload.startswith(BOM),
                       text is not None, None if text is None else len(text))
            for k, v in zip(cols, row):
                cols[k].append(v)
        yield _batch(cols, CSV_PART)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for seq, content in _messages(b):
            found = first_csv(content)
            text = None if found is None else decode_payload(found[2])
            if found is not None and text is None:
                yield _batch({"seq": [seq], "record_no": [None], "value": [None], "valid": [False]}, RECORDS)
            if not text:
                continue
            seqs, nos, values = [], [], []
            for n, value in enumerate(csv_first_fields(text), start=1):
                seqs.append(seq)
                nos.append(n)
                values.append(value)
                if len(values) >= RECORD_BATCH:
                    yield _batch({"seq": seqs, "record_no": nos, "value": values, "valid": [True] * len(seqs)}, RECORDS)
                    seqs, nos, values = [], [], []
            if values:
                yield _batch({"seq": seqs, "record_no": nos, "value": values, "valid": [True] * len(seqs)}, RECORDS)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    kinds = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
             T.BooleanType: pa.bool_(), T.TimestampType: pa.timestamp("us", tz="UTC")}
    return pa.schema([pa.field(f.name, kinds[type(f.dataType)]) for f in schema.fields])


def _batch(cols: dict, schema: T.StructType) -> pa.RecordBatch:
    arrow = _arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(cols[f.name], f.type) for f in arrow], schema=arrow)


# ---- DataFrame API ---------------------------------------------------------

def read_report_mail(spark: SparkSession, base: str) -> DataFrame:
    """The raw mailbox table ``seq, received_at, content`` with its schema checked."""
    return read_table(spark, base, "report_mail", REPORT_MAIL)


def read_eml_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed ``.eml`` files as ``seq, received_at, content``.

    ``seq`` is the number at the start of the file name (mailbox position),
    which must be unique; ``received_at`` is the file's modification time.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.eml")
             .option("recursiveFileLookup", "true").load(path))
    name = F.regexp_extract(F.col("path"), r"([0-9]+)[^/]*$", 1)
    return files.select(name.cast("long").alias("seq"),
                        F.col("modificationTime").alias("received_at"),
                        F.col("content"))


def header_block(content: str = "content") -> Column:
    """The bytes before the first blank line (CR LF or LF): a message's headers.

    Cut in the JVM, byte for byte, so only headers travel to Python; the
    string view of the bytes is never validated or decoded.
    """
    text = F.col(content).cast("string")
    return F.substring_index(F.substring_index(text, "\r\n\r\n", 1), "\n\n", 1).cast("binary")


def outline(content: str = "content") -> Column:
    """A message in which each line of plain data is one letter: all that its tree of parts depends on.

    Lines that may be a header, continue one, separate parts or are blank stay as
    they are.  To the parser all others are alike, whatever they hold.  Cut in the
    JVM, so that attachments never travel to Python.
    """
    data_line = r"(?<![^\r\n])(?!--|From |[\x21-\x39\x3b-\x7e]*+:|[\t ])[^\r\n]++"
    return F.regexp_replace(F.col(content).cast("string"), data_line, "x").cast("binary")


def envelopes(mail: DataFrame, consumed: DataFrame | None = None, mailbox: tuple[str, ...] = ()) -> DataFrame:
    """``seq, received_at, subject, from_address, date_header, size_bytes``.

    Only the header block of each message is parsed in Python; the size is
    taken in the JVM.  Messages whose ``seq`` is in ``consumed`` are left out
    once their headers are cut, so that join never shuffles whole messages.
    The columns in ``mailbox``, if any, tell mailboxes apart that each have
    their own ``seq``; they come first in the result.
    """
    heads = mail.select(*mailbox, "seq", "received_at", header_block().alias("head"),
                        F.octet_length("content").cast("long").alias("size_bytes"))
    if consumed is not None:
        heads = heads.join(consumed.select(*mailbox, "seq"), [*mailbox, "seq"], "left_anti")
    return heads.mapInArrow(_envelopes, T.StructType([*[mail.schema[c] for c in mailbox], *ENVELOPE.fields]))


def mime_parts(mail: DataFrame) -> DataFrame:
    """One row per leaf MIME part, depth-first, with its decoded size."""
    return mail.select("seq", "content").mapInArrow(_parts, PARTS)


def csv_parts(mail: DataFrame) -> DataFrame:
    """Per message: its first CSV part, decoded size, BOM and UTF-8 validity."""
    return mail.select("seq", "content").mapInArrow(_csv_parts, CSV_PART)


def csv_flags(mail: DataFrame) -> DataFrame:
    """``seq, has_csv``: whether each message has a CSV part, told without its attachments."""
    return csv_parts(mail.select("seq", outline().alias("content"))).select("seq", "has_csv")


def checked_csv_records(mail: DataFrame) -> DataFrame:
    """``seq, record_no, value, valid``: field 0 of each CSV record.

    An attachment that is not valid UTF-8 gives one row without a record.
    """
    return mail.select("seq", "content").mapInArrow(_records, RECORDS)


def csv_records(mail: DataFrame) -> DataFrame:
    """``seq, record_no, value``: field 0 of each CSV record of valid attachments."""
    return checked_csv_records(mail).where("valid").drop("valid")
