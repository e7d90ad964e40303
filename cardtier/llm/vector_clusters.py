"""Cluster vectors around centroids through a vector approximation file.

Each vector is kept twice: whole, as integers, and as a few-bit cell per
component.  For the nearest centroid a table lookup per component gives the
distance from each centroid to the middle of the vector's cells.  The
vector's own distance lies in an interval around it, whose width follows from
how far the vector is from that middle.  A centroid whose interval ends before
all others begin is the nearest; only where intervals overlap are distances
taken from the whole vector.  The result is exactly that of comparing every
vector with every centroid.

All arithmetic that decides is on integers, so reruns and other partitionings
agree.  Only sums per centroid reach the driver.

Vectors of another length, with a null or with a component that is not finite are
left out.  A component beyond ``LIMIT`` after scaling counts as ``LIMIT``, which
keeps distances within a long.  Repeated rows are clustered one by one.  With
fewer vectors than centroids, each vector starts one; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.session import new_work_dir, table_path

LIMIT = 1 << 20
#: Sixty-four cells for each component leave two to three centroids of forty to compare exactly.
CELL_BITS = 6
#: Vectors compared at once; keeps temporary arrays at a few dozen MB.
ROWS = 1024


def usable(vector: str, size: int):
    """Whether an array column has exactly ``size`` components, none of them null or non-finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def scaled(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component as an integer within ``LIMIT``."""
    return np.clip(np.floor(scale * values.astype(np.float64)), -LIMIT, LIMIT).astype(np.int32)


@dataclass
class Grid:
    """Equal cells around each component's middle; values beyond the outer cells belong to these."""

    low: np.ndarray
    width: float

    @classmethod
    def over(cls, vectors: np.ndarray) -> Grid:
        """A grid that suits some vectors; it changes how often whole vectors are needed, never a result."""
        middle = vectors.mean(0)
        reach = max(3 * float((vectors - middle).std()), 1.0)
        return cls(middle - reach, 2 * reach / (1 << CELL_BITS))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self.low) // self.width, 0, (1 << CELL_BITS) - 1).astype(np.uint8)

    def middles(self) -> np.ndarray:
        """Value at the middle of each cell: one row per component."""
        return self.low[:, None] + self.width * (np.arange(1 << CELL_BITS) + 0.5)


class Intervals:
    """Finds each vector's nearest centroid from cells first, then from whole vectors."""

    def __init__(self, grid: Grid, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        # What all centroids share cancels out, so they are taken relative to their mean.
        apart = centroids - centroids.mean(0)
        self.tables = -2 * grid.middles()[:, :, None] * apart.T[:, None, :]  # component, cell, centroid
        self.own = (self.centroids**2).sum(1).astype(np.float64)
        self.reach = 2 * np.sqrt((apart**2).sum(1))

    def nearest(self, cells: np.ndarray, off_middle: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (ties: the smaller) and whether the cells alone told it."""
        middle = np.repeat(self.own[None, :], len(cells), 0)
        for table, cell in zip(self.tables, cells.T):
            middle += table[cell]
        reach = off_middle[:, None] * self.reach + 1e-9 * (np.abs(middle) + 1)
        near = middle - reach <= (middle + reach).min(1)[:, None]
        sizes = near.sum(1)
        best = near.argmax(1)
        open_rows = np.flatnonzero(sizes > 1)
        if len(open_rows):
            row, centroid = np.nonzero(near[open_rows])
            distances = ((vectors[open_rows[row]] - self.centroids[centroid])**2).sum(1)
            starts = np.cumsum(sizes[open_rows]) - sizes[open_rows]
            least = np.repeat(np.minimum.reduceat(distances, starts), sizes[open_rows])
            first = np.flatnonzero(distances == least)
            best[open_rows] = centroid[first[np.searchsorted(first, starts)]]
        return best, sizes == 1


def _matrix(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def approximation_file(rows: DataFrame, path: str, grid: Grid, size: int, scale: int) -> None:
    """Write (id, cells, off_middle, whole) of each usable vector (id, vector) to the new folder ``path``."""
    middles = grid.middles()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = scaled(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size), scale)
            cells = grid.cells(vectors)
            off = np.sqrt(((vectors - middles[np.arange(size), cells])**2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in cells], pa.binary()), pa.array(off, pa.float64()),
                 pa.array([row.tobytes() for row in vectors], pa.binary())], ["id", "cells", "off_middle", "whole"])

    kind = dict(rows.dtypes)["id"]
    rows.mapInArrow(encode, f"id {kind}, cells binary, off_middle double, whole binary").write.parquet(path)


def cluster_vectors(rows: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each usable vector's id, ``cluster``, squared ``distance`` to its centroid, and the fit of the clusters.

    Components are scaled and rounded down to integers.  The first centroids are
    the vectors with the smallest SHA-256 of ``<seed>:<id>``.  Each round assigns
    every vector to its nearest centroid and moves each centroid to its vectors'
    mean, rounded down; a centroid without vectors stays.  ``cluster_inertia`` and
    ``inertia`` sum the distances over the cluster and over all vectors, and
    ``centroid_sha256`` names the cluster's last centroid.
    """
    spark = rows.sparkSession
    kept = rows.where(usable(vector_column, size)).select(rows[id_column].alias("id"), rows[vector_column].alias("vector"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(hashed, "vector").limit(clusters).collect()
    result = f"`{id_column}` {dict(kept.dtypes)['id']}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], result + ", cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = scaled(np.array([row.vector for row in first]), scale).astype(np.int64)
    grid = Grid.over(centroids)
    folder = new_work_dir(spark, "vector-clusters")
    approximation_file(kept, f"{folder}/vectors", grid, size, scale)
    vectors = spark.read.parquet(f"{folder}/vectors")

    def assigned(batches: Iterator[pa.RecordBatch], search: Intervals) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                whole = _matrix(part.column(3), "<i4", size).astype(np.int64)
                cells = _matrix(part.column(1), "u1", size)
                yield part.column(0), whole, search.nearest(cells, part.column(2).to_numpy(), whole)[0]

    def moved(centroids: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # The last place of each centroid's row counts its vectors.
            totals = np.zeros((len(centroids), size + 1), np.int64)
            for _, whole, cluster in assigned(batches, Intervals(grid, centroids)):
                order = np.argsort(cluster, kind="stable")
                used, starts = np.unique(cluster[order], return_index=True)
                totals[used, :size] += np.add.reduceat(whole[order], starts)
                totals[:, size] += np.bincount(cluster, minlength=len(centroids))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"])

        found = vectors.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        totals = np.zeros(len(centroids) * (size + 1), np.int64)
        for row in found.collect():  # one row for each component of each centroid
            totals[row.place] = row.total
        totals = totals.reshape(len(centroids), size + 1)
        counts = totals[:, size:]
        return np.where(counts > 0, totals[:, :size] // np.maximum(counts, 1), centroids)

    for _ in range(rounds):
        centroids = moved(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, whole, cluster in assigned(batches, Intervals(grid, centroids)):
            distance = ((whole - centroids[cluster])**2).sum(1)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             [id_column, "cluster", "distance"])

    vectors.mapInArrow(measure, result).write.parquet(f"{folder}/clusters")
    found = spark.read.parquet(f"{folder}/clusters")
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    fit = spark.createDataFrame([(c, total, sum(inertia.values()), names[c]) for c, total in inertia.items()],
                                "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(fit), "cluster")  # one row for each centroid
            .select(id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Clusters of the ``embeddings`` table."""
    return cluster_vectors(spark.read.parquet(table_path(tables, "embeddings")))
