"""Bursts of suspect mail from patron accounts that may have been taken over.

Mail from listed senders is marked Benign whatever the model says.  The stream sets
aside what the model called malicious all the same; bursts are read from these rows,
so a message that lands late extends a burst, or joins two, however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cardtier.operators import publish as pub
from cardtier.operators import triage as tri
from cardtier.streaming import batches

SUSPECT = T.StructType([
    T.StructField("sender_email", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("message_id", T.LongType()),
])


def suspect_stream(messages: DataFrame, lists_root: str, tiers: DataFrame, out_root: str,
                   checkpoint: str, available_now: bool = True):
    """Set aside mail of listed senders that the model calls malicious, batch by batch."""
    spark = messages.sparkSession
    published, out = pub.SnapshotLog(spark, lists_root), pub.SnapshotLog(spark, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lists = pub.read_part(spark, published.newest(), "lists", pub.LISTS)
        triaged = tri.triage(batch, lists, tiers, lists_resolved=True)
        suspect = triaged.where(F.col("tier").isNotNull() & (F.col("verdict") == "malicious"))
        batches.append_batch(out, batch_id, {"rows": suspect.select(*SUSPECT.names).distinct()})

    return batches.run(messages, handle, checkpoint, available_now)


def bursts(suspects: DataFrame, gap_seconds: int = 3_600) -> DataFrame:
    """Runs of a sender's messages in which each follows the one before by at most the gap.

    Times are first reduced to slots as long as the gap.  Messages of one slot always
    belong together, so only a sender's slots are put in order, never all of their mail.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    time = F.unix_micros("received_at")
    rows = suspects.withColumn("slot", time - F.pmod(time, gap))
    slots = rows.groupBy("sender_email", "slot").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    order = Window.partitionBy("sender_email").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = slots.withColumn("start", F.when(pause.isNull() | (pause > gap), F.col("first"))).select(
        "sender_email", "slot", F.last("start", ignorenulls=True).over(order).alias("started_at"))
    return (rows.join(starts, ["sender_email", "slot"]).groupBy("sender_email", "started_at")
            .agg(F.max_by("tier", "received_at").alias("tier"), F.max("received_at").alias("ended_at"),
                 F.count_distinct("message_id").alias("messages"))
            .select("sender_email", "tier", "started_at", "ended_at", "messages"))
