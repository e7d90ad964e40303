"""Exactly-once micro-batch outputs.

Every streaming job here writes through ``foreachBatch`` into a versioned
table: batch ``n`` becomes version ``n`` (see ``operators.publish``).  A
batch that is replayed after a restart finds its version complete and writes
nothing, so output rows are neither lost nor repeated; a batch that fails
leaves no marker and its offsets stay uncommitted in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardtier.operators import publish as pub


def stream_table(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet") -> DataFrame:
    """Parquet files landing in ``folder`` (matching ``glob``) as a stream.

    The schema is explicit, as a streaming file source requires.  No
    per-trigger file limit is set, so one trigger takes everything pending.
    """
    return spark.readStream.schema(schema).option("pathGlobFilter", glob).parquet(folder)


def append_batch(out: pub.SnapshotLog, batch_id: int, parts: dict[str, DataFrame]) -> str:
    """Write one micro-batch's parts as version ``batch_id`` of the table that ``out`` follows."""
    return pub.publish_snapshot(out.spark, out.root, pub.version_name(batch_id), parts, out.done())


def stream_table_at(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A parquet table path as a stream, whether it is one file or a folder of parts.

    A single file is streamed from its folder with a file-name filter; a
    folder is streamed whole, so new part files landing in it are picked up.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    is_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])
    if is_file:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return stream_table(spark, folder, schema, name)
    return stream_table(spark, path, schema)


def read_all_batches(spark: SparkSession, root: str, part: str, schema: T.StructType) -> DataFrame:
    """Union of ``part`` over every committed batch (the table's contents)."""
    return read_attempts(spark, [a for _, a in pub.complete_versions(spark, root)], part, schema)


def read_attempts(spark: SparkSession, attempts: list[str], part: str, schema: T.StructType) -> DataFrame:
    """Union of ``part`` over the given attempt folders."""
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{a}/{part}" for a in attempts])


def read_newest_batch(spark: SparkSession, root: str, part: str, schema: T.StructType) -> DataFrame:
    return pub.read_part(spark, pub.newest_attempt(spark, root), part, schema)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``handler`` over ``stream`` with a checkpoint; wait when draining."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
