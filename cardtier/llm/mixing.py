"""Mix document sources to target weights by capped water-filling.

Every source has a weight.  A total number of words is shared by weight; no
source may be repeated more often than ``max_epochs`` times, and what a capped
source cannot give is shared again among the others by weight until no target
is above its cap.  Documents are then taken as often as their source's target
asks: all of them the same whole number of times, and those that come first in
a seeded order once more.

Everything is DataFrame operations.  Texts are never shuffled: the extra copies
of a source are the documents up to one point in the order of a hash, and that
point is found from sums over equal parts of the hash range.

A null or empty text has size 0.  Null is a source of its own.  Repeated rows
are decided alike, as the order depends on id and size only.  An empty table
gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardtier.session import new_work_dir, table_path

#: Equal parts of the hash range whose sizes are summed to find a source's last extra copy.
PARTS = 4096


def words_in(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.lit(list(map(float, weights))), (place % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, total: Column | None = None, max_epochs: float = 3.0) -> DataFrame:
    """Add each source's ``target`` words to (source, source_size, weight).

    ``total`` is the size of the mix, by default the size of all sources.  Caps
    are reached in the order of cap per weight.  With the sources in that order,
    the first one whose fair share of what the earlier caps leave is below its
    cap fixes the level for itself and all later ones, which is the same result
    as clamping and sharing again, round by round.
    """
    everything = Window.partitionBy()
    order = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return (sources.withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("_fill", F.col("_cap") / F.col("weight"))
            .withColumn("_total", (total if total is not None else F.sum("source_size").over(everything)).cast("double"))
            .withColumn("_level", level)
            .withColumn("_place", F.row_number().over(order))
            .withColumn("_first", F.min(F.when(F.col("_level") <= F.col("_fill"), F.struct("_place", "_level"))).over(everything))
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_first._level") * F.col("weight"), F.col("_cap"))))
            .select("source", "source_size", "weight", "target"))


def _place(key: Column, size: Column, seed: int) -> Column:
    """A document's seeded place in its source's order."""
    return F.xxhash64(F.lit(seed), key, size)


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3.0, seed: int = 17,
                id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and per source how many copies to take of which.

    The second table has one row per source: ``whole`` copies of every document
    and one more of those whose place is at most ``last_extra``, or of none if
    that is null.  Both are written, so that Spark knows how small the plan is
    and joins it without a shuffle by source.
    """
    sized = docs.select(docs[id_column].alias("doc_id"), docs[source_column].alias("source"),
                        words_in(docs[text_column]).alias("size"))
    sized = sized.withColumn("place", _place(F.col("doc_id"), F.col("size"), seed))
    spark = docs.sparkSession
    path = new_work_dir(spark, "mixing")
    sized.write.parquet(path)
    sized = spark.read.parquet(path)
    part = F.shiftright("place", 64 - PARTS.bit_length() + 1)
    parts = sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("part_size"))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = water_fill(cyclic_weights(sources, weights), max_epochs=max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(epochs + 1e-9)
    targets = (targets.withColumn("whole", whole.cast("int"))
               .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    running = Window.partitionBy("source").orderBy("part")
    crossing = (parts.withColumn("before", F.sum("part_size").over(running) - F.col("part_size")).alias("s")
                .join(targets.alias("t"), same_source)
                .where((F.col("rest") > 0) & (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("part_size")))
                .select("s.source", "s.part", "before", "rest"))
    # Only the documents of the part in which the rest runs out need an order of their own.
    within = Window.partitionBy("source", "part").orderBy("place")
    inner = (sized.withColumn("part", part).alias("s")
             .join(crossing.alias("t"), same_source & (F.col("s.part") == F.col("t.part")))
             .select("s.source", "s.part", "place", "size", "before", "rest")
             .groupBy("source", "part", "place", "before", "rest").agg(F.sum("size").alias("size"))
             .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2))
    cuts = inner.groupBy("source", "part").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("cut"))
    # Without a document before the middle mark, the extra copies end with the part before; the first part has none.
    part_before = F.when(F.col("part") > -PARTS // 2, F.shiftleft("part", 64 - PARTS.bit_length() + 1) - 1)
    ends = cuts.withColumn("last_extra", F.coalesce("cut", part_before))
    plan = (targets.alias("t").join(ends.alias("s"), same_source, "left")
            .select("t.source", "source_size", "weight", "target", "whole", "last_extra"))
    path = new_work_dir(spark, "mixing-plan")
    plan.write.parquet(path)
    return sized, spark.read.parquet(path)


def copies(place: Column, whole: Column, last_extra: Column) -> Column:
    """How often a document is taken, given its source's row of the plan."""
    return whole + F.coalesce((place <= last_extra).cast("int"), F.lit(0))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3.0,
                seed: int = 17) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the plan takes it."""
    _, plan = mixing_plan(docs, weights, max_epochs, seed)
    place = _place(docs["doc_id"], words_in(docs["text"]), seed)
    times = copies(place, plan["whole"], plan["last_extra"])
    taken = docs.join(plan, docs["source"].eqNullSafe(plan["source"])).where(times > 0)
    return taken.select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), times)).alias("_copy")).drop("_copy")


def mixed_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Mix the whole ``documents`` table: per document, how many words the mix takes."""
    sized, plan = mixing_plan(spark.read.parquet(table_path(tables, "documents")))
    return (sized.alias("s").join(plan.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("place"), F.col("whole"), F.col("last_extra"))).alias("taken")))
