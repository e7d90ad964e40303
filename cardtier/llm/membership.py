"""A filter of fixed size that tells which hashes cannot be in a set (a Bloom filter).

It keeps rows without a partner out of a shuffle.  The larger the set, the fuller
the filter and the fewer rows it keeps out; it never drops a member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 25


def member_filter(rows: DataFrame, column: str) -> np.ndarray:
    """``2 ** FILTER_BITS`` bits in which two places are set for each 64-bit hash in ``column``."""
    first = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    second = F.col(column).bitwiseAND(F.lit(2**FILTER_BITS - 1))
    places = rows.select(F.explode(F.array(first, second)).alias("place"))
    groups = places.groupBy(F.shiftright("place", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits"))
    bits = np.zeros(2**FILTER_BITS // 32, "<u4")
    found = groups.toArrow()  # at most one row for each 32 bits of the filter
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint8)


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that may be members."""
    left = np.arange(len(hashes))
    for place in (hashes >> np.uint64(64 - FILTER_BITS), hashes & np.uint64(2**FILTER_BITS - 1)):
        place = place[left].astype(np.int64)
        left = left[bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0]
    return left


def texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row of (node, text) for each of ``nodes``; few other texts are shuffled."""
    bits = texts.sparkSession.sparkContext.broadcast(member_filter(nodes, "node"))  # of fixed size

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(may_contain(bits.value, batch.column(0).to_numpy().view(np.uint64))))

    return texts.mapInArrow(likely, "node long, text string").join(nodes, "node").dropDuplicates(["node"])


def split_by_member(rows: DataFrame, column: str, members: DataFrame, member_column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose hash in ``column`` may be among ``members``, and those for which it cannot."""
    bits = rows.sparkSession.sparkContext.broadcast(member_filter(members, member_column))  # of fixed size
    place = rows.columns.index(column)

    def part(wanted: bool) -> DataFrame:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.zeros(batch.num_rows, bool)
                found[may_contain(bits.value, batch.column(place).to_numpy().view(np.uint64))] = True
                yield batch.filter(pa.array(found == wanted))

        return rows.mapInArrow(choose, rows.schema)

    return part(True), part(False)
