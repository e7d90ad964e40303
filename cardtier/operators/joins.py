"""A salted join for hot keys.

In a shuffle join the keys that are hot on the probe side are salted, and rows
without a key are spread, so no single task receives a third of all rows.  The hot
keys are measured once and broadcast, so that rows get their salt where they are
read and are shuffled only once, by key and salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtier.session import new_work_dir

# A key whose probe side holds at least this many rows is split across
# ceil(rows / HOT_KEY_ROWS) tasks.
HOT_KEY_ROWS = 1_000_000

# Fraction of the probe side sampled to find hot keys.  With
# HOT_KEY_ROWS rows a key is seen ~10,000 times in the sample, so its count
# is estimated within about 1%.
HOT_KEY_SAMPLE = 0.01


def hot_keys(keys: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS, scale: float = 1.0) -> DataFrame:
    """``key, _salts`` for keys with at least ``hot_rows`` rows.

    ``keys`` holds the key column of the probe side, or of a sample of it
    taken with fraction ``1 / scale``; counts are scaled back up.  The result
    has at most ``rows / hot_rows`` entries.
    """
    counts = keys.where(F.col(key).isNotNull()).groupBy(key).agg((F.count(F.lit(1)) * F.lit(scale)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(hot_rows))
            .select(F.col(key), F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts")))


def measured(hot: DataFrame) -> DataFrame:
    """Hot keys written and read back, so that both sides of a join use one measurement."""
    path = new_work_dir(hot.sparkSession, "hot-keys")
    hot.write.parquet(path)
    return hot.sparkSession.read.parquet(path)


def spread_of(*columns: Column | str) -> Column:
    """A number from a hash of ``columns`` that spreads rows without a join key."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**31 - 1)).cast("int")


def salted_join(left: DataFrame, right: DataFrame, key: str, salt_by: list[Column | str],
                how: str = "left", hot_rows: int = HOT_KEY_ROWS, hot: DataFrame | None = None,
                within: Column | None = None) -> DataFrame:
    """Equi-join on ``key`` that splits hot left-side keys over several tasks.

    Keys holding at least ``hot_rows`` left rows are hot (``hot`` may be
    given, e.g. estimated from a sample; see ``hot_keys``).  Their left rows
    get a deterministic salt in ``[0, n)`` from a hash of ``salt_by`` (so a
    retried task reproduces the same split), and their right rows are
    replicated ``n`` times, ``n = ceil(rows / hot_rows)``.  Every other key
    has salt 0 and joins as usual; left rows without a key match nothing and
    are spread by their hash.  Which keys are hot only changes how rows
    are spread over tasks, never the result.  ``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti``.  ``within`` is a further condition over
    columns of both sides, whose names must then differ.
    """
    hot = hot if hot is not None else measured(hot_keys(left.select(key), key, hot_rows))
    hot = F.broadcast(hot)  # at most one key for every ``hot_rows`` rows
    salted_left = (left.join(hot, key, "left")
                   .withColumn("_salt", F.when(F.col(key).isNull(), spread_of(*salt_by))
                               .when(F.col("_salts").isNull(), F.lit(0))
                               .otherwise(F.pmod(F.xxhash64(*salt_by), F.col("_salts")).cast("int")))
                   .drop("_salts"))
    salted_right = (right.join(hot, key, "left")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                    .drop("_salts"))
    if within is None:
        return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")
    salted_right = salted_right.withColumnsRenamed({key: "_other_key", "_salt": "_other_salt"})
    same = (F.col(key) == F.col("_other_key")) & (F.col("_salt") == F.col("_other_salt"))
    return salted_left.join(salted_right, same & within, how).drop("_salt", "_other_key", "_other_salt")
