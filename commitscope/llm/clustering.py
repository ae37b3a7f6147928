"""Clusters of vectors around centroids, found by walking sorted lists of centroid values."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.storage import keep

_STEP = 2048
_FAR = np.iinfo(np.int64).max


class Clusters(NamedTuple):
    """``members`` holds ``<id>, cluster, distance``; ``centroids`` the components of each cluster's centre."""

    members: DataFrame
    centroids: list[list[int]]


class CentroidLists:
    """For each dimension, the centroids in the order of their values."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, np.int64)
        self.order = np.argsort(self.centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(self.centroids, self.order, axis=0)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each point and its squared distance; the smaller number wins ties.

        Each list is walked outward from the point's value, and the centroids met are measured exactly.  One not met
        yet is in every dimension at least as far as the last value reached, so the walk
        ends once these distances together exceed the best exact one.
        """
        count = len(self.centroids)
        best, label = np.full(len(points), _FAR), np.full(len(points), count, np.int64)
        above = np.stack([np.searchsorted(v, x, "right") for v, x in zip(self.values.T, points.T)], axis=1)
        below = above - 1
        met = np.zeros((len(points), count), bool)
        walking = np.arange(len(points))
        column = np.arange(points.shape[1])
        while len(walking):
            x, low, high = points[walking], below[walking], above[walking]
            down = np.where(low >= 0, x - self.values[np.maximum(low, 0), column], _FAR)
            up = np.where(high < count, self.values[np.minimum(high, count - 1), column] - x, _FAR)
            lower = down <= up
            reached = self.order[np.where(lower, low, high), column]
            below[walking], above[walking] = low - lower, high + ~lower
            fresh = np.zeros((len(walking), count), bool)
            fresh[np.arange(len(walking))[:, None], reached] = True
            fresh &= ~met[walking]
            met[walking] |= fresh
            for number in np.flatnonzero(fresh.any(axis=0)):
                rows = walking[fresh[:, number]]
                apart = points[rows] - self.centroids[number]
                distance = np.einsum("ij,ij->i", apart, apart)
                nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < label[rows]))
                best[rows[nearer]], label[rows[nearer]] = distance[nearer], number
            frontier = np.minimum(down, up)
            beyond = np.einsum("ij,ij->i", frontier, frontier)
            walking = walking[(beyond <= best[walking]) & ~met[walking].all(axis=1)]
        return label, best


def centroid_clusters(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    length: int = 64,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> Clusters:
    """Assign vectors to ``clusters`` centroids and move each to its vectors' mean, ``rounds`` times.

    Components become whole numbers, ``floor(scale * x)``, and means are rounded down, so every run gives
    the same result however the rows are spread.  The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``; an empty cluster keeps its centroid.  With fewer vectors than ``clusters`` there
    are as many clusters as vectors.

    Vectors of another length, null ones, and those with null or non-finite components are left
    out, and so are components so large that a squared distance could exceed 64 bits.  Rows with repeated or null
    ids are clustered like others.  An empty table gives no members and no centroids.

    Each round reads the stored vectors once; a task returns one sum per cluster.
    """
    largest = int((2**62 / length) ** 0.5) // 2
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest / scale))
    good = rows.where(F.size("vector") == length).where(usable)
    points = keep(
        good.select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("bigint")).alias("point")), "cluster-points"
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = [list(r["point"]) for r in points.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).collect()]
    totals = F.array(*[F.sum(F.col("total")[i]) for i in range(length)]).alias("total")
    for _ in range(rounds if centroids else 0):
        sums = points.select("point").mapInArrow(_summed(centroids), "cluster int, n bigint, total array<bigint>")
        for row in sums.groupBy("cluster").agg(F.sum("n").alias("n"), totals).collect():
            centroids[row["cluster"]] = [total // row["n"] for total in row["total"]]
    id_type = points.schema["id"].dataType.simpleString()
    members = points.mapInArrow(_labelled(centroids), f"id {id_type}, cluster int, distance bigint")
    return Clusters(members.withColumnRenamed("id", id_col), centroids)


def _matrices(points: pa.Array) -> Iterator[np.ndarray]:
    """The points in blocks of rows that keep the walk's arrays small."""
    for start in range(0, len(points), _STEP):
        part = points.slice(start, _STEP)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _summed(centroids: list[list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        totals, counts = np.zeros_like(lists.centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for points in _matrices(batch.column("point")):
                label, _ = lists.nearest(points)
                np.add.at(totals, label, points)
                counts += np.bincount(label, minlength=len(counts))
        filled = np.flatnonzero(counts)
        sums = pa.array(totals[filled].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()), pa.array(counts[filled]), sums], names=["cluster", "n", "total"]
        )

    return run


def _labelled(centroids: list[list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids) if centroids else None
        for batch in batches:
            if batch.num_rows:
                found = [lists.nearest(points) for points in _matrices(batch.column("point"))]
                label, distance = (np.concatenate(part) for part in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(label, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"]
                )

    return run
