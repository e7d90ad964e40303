"""First-landing de-duplication of a message stream.

Redeliveries repeat a ``message_id`` with a later ``ingested_at``.  Each
micro-batch keeps, per id, its earliest landing, then drops ids that an earlier batch already wrote.

The state of seen ids is the committed output itself, kept per batch by the
versioned table in ``batches``: ids are read back only within the id range
of the current batch, so parquet min/max statistics skip the files of
batches whose ids cannot overlap.  Message ids grow with reception time, so
in practice only recent batches are read; correctness does not depend on it.
Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtier.operators import publish as pub
from cardtier.operators.triage import first_landing
from cardtier.streaming import batches


def new_first_landings(batch: DataFrame, out: pub.SnapshotLog, schema: T.StructType) -> DataFrame | None:
    """The batch's first landings whose id no committed batch holds yet."""
    spark = batch.sparkSession
    firsts = first_landing(batch)
    bounds = firsts.agg(F.min("message_id").alias("lo"), F.max("message_id").alias("hi")).first()
    if bounds["lo"] is None:
        return None
    seen = (batches.read_attempts(spark, list(out.done().values()), "rows", schema).select("message_id")
            .where(F.col("message_id").between(bounds["lo"], bounds["hi"])))
    return firsts.join(seen, "message_id", "left_anti")


def dedup_batch(batch: DataFrame, batch_id: int, out: pub.SnapshotLog, schema: T.StructType) -> None:
    """Append one micro-batch's new first landings as version ``batch_id``."""
    if pub.version_name(batch_id) in out.done():
        return
    fresh = new_first_landings(batch, out, schema)
    if fresh is not None:
        batches.append_batch(out, batch_id, {"rows": fresh.sortWithinPartitions("message_id")})
