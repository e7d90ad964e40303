"""Ordered positions without a one-task window.

``row_number() over (partition by tier order by email)`` sorts a whole tier
in one task, and the largest tier can hold most addresses.  Here the rows are
range-partitioned and sorted across all tasks instead; each task's rows get a
position inside their (task, group) run, and a small table of per-task
counts turns those into positions inside the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardtier.session import work_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def sorted_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                     name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` ranking rows by ``order_cols`` inside each group.

    Ties get distinct consecutive positions.  The sorted, tagged rows are
    checkpointed to the shared checkpoint folder so both passes see the same
    partitioning and the lineage is cut.
    """
    work_root(df.sparkSession)
    keys = group_cols + order_cols
    tagged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _ROW_BITS)) \
                   .withColumn("_row", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    runs = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("_pid", *group_cols, "_first",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per (task, group): bounded by partitions x groups, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), ["_pid", *group_cols])
    pos = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    return out.withColumn(name, pos).drop("_mid", "_pid", "_row", "_first", "_offset")
