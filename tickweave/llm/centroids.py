"""Exact integer k-means, with most centroids ruled out by a rotation onto principal axes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.session import checkpoint_root

#: Leading rotated coordinates stored with each vector.
AXES = 12
#: Components become integers in steps of 1 / STEPS, and must stay below LARGEST, so that distances fit a long.
STEPS = 256
LARGEST = 1 << 26
#: Vectors compared at once.
BLOCK_ROWS = 1 << 13

STORED = "vec_id long, point array<int>, leading array<double>, rest double"


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, all of them finite numbers."""
    return F.coalesce((F.size(vector) == size)
                      & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def totals(rows: DataFrame, key: str) -> dict[int, np.ndarray]:
    """The sum of the arrays ``parts (key, values)`` of each key, added up by Spark: one array for each key."""
    sums = (rows.select(key, F.posexplode("values").alias("place", "value")).groupBy(key, "place")
            .agg(F.sum("value").alias("value")).groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("values")))
    return {row[0]: np.array([value for _, value in row[1]]) for row in sums.collect()}


def principal_axes(points: DataFrame, size: int) -> np.ndarray:
    """The ``AXES`` directions in which ``points (point)`` spread most, as orthonormal columns."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((size + 1, size + 1))
        for batch in batches:
            points = np.column_stack([matrix(batch.column(0)), np.ones(len(batch))]).astype(float)
            moments += points.T @ points
        yield pa.RecordBatch.from_pydict({"line": pa.array(range(size + 1), pa.int32()), "values": list(moments)})

    found = totals(points.select("point").mapInArrow(products, "line int, values array<double>"), "line")
    moments = np.array([found.get(line, np.zeros(size + 1)) for line in range(size + 1)])
    mean = moments[-1, :-1] / max(moments[-1, -1], 1)
    spread = moments[:-1, :-1] / max(moments[-1, -1], 1) - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :AXES]


def rotated(points: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates along ``axes``, and the length of what they leave out."""
    leading = points @ axes
    return leading, np.sqrt(np.maximum((points * points).sum(axis=1) - (leading * leading).sum(axis=1), 0))


def nearest(points: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each point; of equals, the smallest number.

    The distance of the leading coordinates plus the squared difference of
    the rests is a lower bound of the squared distance.  The centroid of the
    least bound is measured first; only those whose bound doesn't exceed that
    distance are measured too, all in integers.
    """
    middle, middle_rest = rotated(centroids.astype(float), axes)
    bounds = ((leading * leading).sum(axis=1)[:, None] + (middle * middle).sum(axis=1) - 2 * leading @ middle.T
              + (rest[:, None] - middle_rest) ** 2)
    # Rounding errors are far smaller than this share of the squared lengths.
    scale = (leading * leading).sum(axis=1) + rest * rest
    bounds -= 1e-9 * (scale[:, None] + (middle * middle).sum(axis=1) + middle_rest * middle_rest) + 1e-6

    def measured(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        apart = points[rows] - centroids[numbers]
        return np.einsum("ij,ij->i", apart, apart)

    every = np.arange(len(points))
    best = bounds.argmin(axis=1)
    distance = measured(every, best)
    bounds[every, best] = np.inf
    rows, numbers = np.nonzero(bounds <= distance[:, None])
    others = measured(rows, numbers)
    order = np.lexsort((numbers, others, rows))
    rows, numbers, others = rows[order], numbers[order], others[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    rows, numbers, others = rows[first], numbers[first], others[first]
    closer = (others < distance[rows]) | ((others == distance[rows]) & (numbers < best[rows]))
    best[rows[closer]], distance[rows[closer]] = numbers[closer], others[closer]
    return best, distance


def assigned(batch: pa.RecordBatch, centroids: np.ndarray, axes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(points, cluster, distance)`` for the rows of ``STORED``, some thousands at a time."""
    for start in range(0, len(batch), BLOCK_ROWS):
        part = batch.slice(start, BLOCK_ROWS)
        points = matrix(part["point"]).astype(np.int64)
        yield points, *nearest(points, matrix(part["leading"]), part["rest"].to_numpy(), centroids, axes)


def moved(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of each one's vectors, rounded down; without vectors it stays."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for points, cluster, _ in assigned(batch, centroids, axes):
                # Products of this few numbers of under 2**27 are exact.
                member = (np.arange(len(centroids))[:, None] == cluster).astype(float)
                sums += (member @ np.column_stack([points, np.ones(len(points))])).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(sums)), pa.int32()), "values": list(sums)})

    result = centroids.copy()
    for cluster, sums in totals(stored.mapInArrow(add, "cluster int, values array<long>"), "cluster").items():
        if sums[-1]:
            result[cluster] = sums[:-1] // sums[-1]
    return result


def cluster(vectors: DataFrame, clusters: int, rounds: int, seed: int, size: int = 64) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for each usable row of ``vectors (vec_id, embedding)``, and the centroids.

    Components count as ``floor(256 * x)``.  The first centroids are the
    vectors whose ids, with the seed, have the smallest SHA-256.  Each round
    assigns every vector to its nearest centroid and moves the centroids to
    the means, rounded down; after the last, vectors are assigned once more.
    Distances are squared.

    Vectors of another length and those with nulls or infinite components
    are left out; one with a component beyond ``LARGEST`` steps raises an
    error.  Rows without an id are clustered, but start no centroid.  Repeated
    rows count each time.  With fewer vectors than ``clusters``, each starts
    a centroid.  The vectors are stored once, in the shared checkpoint
    folder, as integers with their leading rotated coordinates.
    """
    place = f"{checkpoint_root(vectors.sparkSession).rstrip('/')}/centroids-{uuid.uuid4().hex}"
    steps = F.transform("embedding", lambda x: F.floor(F.lit(STEPS) * x.cast("double")))
    fits = F.forall("point", lambda x: F.abs(x) < LARGEST)
    points = (vectors.filter(usable(F.col("embedding"), size))
              .select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("point"))
              .select("vec_id", F.when(fits, F.col("point").cast("array<int>"))
                      .otherwise(F.raise_error(F.lit("a vector component is too large to cluster"))).alias("point")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.filter("vec_id is not null").orderBy(drawn, "point").limit(clusters).select("point").collect()
    centroids = np.array([point for point, in first], np.int64).reshape(-1, size)
    if not len(centroids):
        none = points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0)
        return none, centroids
    axes = principal_axes(points, size)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = rotated(matrix(batch["point"]).astype(float), axes)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["point"], pa.array(list(leading), pa.list_(pa.float64())), pa.array(rest)],
                names=["vec_id", "point", "leading", "rest"])

    points.mapInArrow(store, STORED).write.parquet(place)
    stored = vectors.sparkSession.read.parquet(place)
    for _ in range(rounds):
        centroids = moved(stored, centroids, axes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for points, numbers, distances in assigned(batch, centroids, axes):
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].slice(done, len(points)), pa.array(numbers.astype(np.int32)), pa.array(distances)],
                    names=["vec_id", "cluster", "distance"])
                done += len(points)

    return stored.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint(), centroids
