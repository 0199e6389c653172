"""k-means over whole-number vectors, exact, with few distance computations after the first round.

Every vector keeps a lower bound on its distance to all centroids but its own. When
centroids have moved, the bound is loosened and the distance to the own centroid is
computed; only vectors for which the two meet are compared with every centroid.

How much a bound must be loosened follows from planar geometry. The vectors of a
cluster lie in a sphere around its centroid. Whatever the number of dimensions,
how much nearer another centroid can come to a vector of the sphere by its move is
decided in the plane through the sphere's centre and the line of the move. There the
gain at a point is at most the length of the move times the cosine of the angle between
the move and the direction from its middle to the point, so only a sphere that the move
heads for loses the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Workspace, ship_package
from .tables import read_table

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
UNITS = 256

# Components beyond this count as the bound itself, so that squared distances fit in 64 bits.
_LIMIT = 2**27
# Up to this size, products of vectors are exact as floating-point numbers.
_EXACT = 2**22
# Allowance for rounding in bounds, relative to their size.
_SLACK = 1e-6

STATE = "vec_id long, vector binary, cluster int, distance long, bound double"
_TOTALS = "cluster int, n long, farthest long, total array<long>"


def _pack(vectors: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in vectors.astype("<i4")]


def _unpack(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dimensions).astype(np.int64)


def _whole_vectors(dimensions: int, units: int):
    """Keep vectors of ``dimensions`` finite components, as whole numbers of 1/``units``."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = pa.compute.equal(pa.compute.list_value_length(batch.column(1)), dimensions)
            batch = batch.filter(full)
            values = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            finite = np.isfinite(values).all(axis=1)
            with np.errstate(over="ignore"):
                vectors = np.clip(np.floor(values[finite] * units), -_LIMIT, _LIMIT)
            n = len(vectors)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).filter(pa.array(finite)).cast(pa.int64()),
                    pa.array(_pack(vectors), pa.binary()),
                    pa.array(np.zeros(n, np.int32)),
                    pa.array(np.zeros(n, np.int64)),
                    pa.array(np.zeros(n)),  # a bound of 0 has the first round compare every centroid
                ],
                ["vec_id", "vector", "cluster", "distance", "bound"],
            )

    return convert


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, and the distance of the next one.

    Of equally near centroids the smallest number wins.
    """
    exact = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT
    v, c = (x.astype(np.float64 if exact else np.int64) for x in (vectors, centroids))
    squares = (v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)
    rows = np.arange(len(vectors))
    cluster = squares.argmin(axis=1)
    distance = squares[rows, cluster].astype(np.int64)
    if len(centroids) == 1:
        return cluster, distance, np.full(len(vectors), np.inf)
    squares[rows, cluster] = squares.max() + 1
    return cluster, distance, np.sqrt(squares.min(axis=1).astype(np.float64))


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster, how much nearer any other centroid's move can bring it to a vector of the cluster.

    ``radius`` is the largest distance of a cluster's vectors from its centroid in ``before``.
    """
    before, after = before.astype(np.float64), after.astype(np.float64)
    moves = after - before
    length = np.linalg.norm(moves, axis=1)
    to_sphere = before[:, None, :] - (before + after)[None, :, :] / 2
    away = np.linalg.norm(to_sphere, axis=2)
    along = np.einsum("ajd,jd->aj", to_sphere, moves)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(along / (away * length), -1, 1))
        half_width = np.arcsin(np.clip(radius[:, None] / away, 0, 1))
        gain = np.cos(np.maximum(angle - half_width, 0))
    gain = np.where(radius[:, None] * (1 + _SLACK) >= away, 1, np.clip(gain + _SLACK, 0, 1)) * length
    gain[:, length == 0] = 0
    np.fill_diagonal(gain, 0)
    return gain.max(axis=1)


def _assign(centroids: np.ndarray, loosened: np.ndarray):
    """Give every vector its nearest centroid, comparing all of them only where the bounds leave it open."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unpack(batch.column(1), centroids.shape[1])
            cluster = batch.column(2).to_numpy().copy()
            bound = batch.column(4).to_numpy()
            bound = bound - loosened[cluster] - _SLACK * (bound + 1)
            apart = vectors - centroids[cluster]
            distance = (apart * apart).sum(axis=1)
            unsure = np.sqrt(distance) >= bound
            if unsure.any():
                cluster[unsure], distance[unsure], bound[unsure] = nearest(vectors[unsure], centroids)
            columns = [batch.column(0), batch.column(1), pa.array(cluster), pa.array(distance), pa.array(bound)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return assign


def _add_up(dimensions: int):
    """One row per cluster and task: number, sum and largest squared distance of its vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            vectors = _unpack(batch.column(1), dimensions)
            cluster, distance = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            for c in np.unique(cluster).tolist():
                own = cluster == c
                n, farthest, total = sums.get(c, (0, 0, 0))
                sums[c] = [n + int(own.sum()), max(farthest, int(distance[own].max())), total + vectors[own].sum(axis=0)]
        rows = [{"cluster": c, "n": n, "farthest": far, "total": total.tolist()} for c, (n, far, total) in sums.items()]
        schema = [("cluster", pa.int32()), ("n", pa.int64()), ("farthest", pa.int64()), ("total", pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(schema))

    return add


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The floored means of all clusters, empty ones staying, and each cluster's radius before the move."""
    k, dimensions = centroids.shape
    sums = [F.sum(F.get("total", F.lit(i))) for i in range(dimensions)]
    after, radius = centroids.copy(), np.zeros(k)
    totals = state.mapInArrow(_add_up(dimensions), _TOTALS).groupBy("cluster")
    for row in totals.agg(F.sum("n"), F.max("farthest"), *sums).collect():  # a row per cluster
        cluster, n, farthest, *total = row
        after[cluster] = [x // n for x in total]
        radius[cluster] = np.sqrt(farthest)
    return after, radius


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    units: int = UNITS,
    salt: str = "2:",
) -> tuple[DataFrame, np.ndarray]:
    """Cluster a table of (vec_id, embedding); return (vec_id, cluster, distance) and the final centroids.

    Vectors with another number of components than ``dimensions``, or with a null or
    non-finite one, are left out; so are other columns. The first centroids are the vectors with the
    smallest hashes of ``salt`` and id. With fewer vectors than ``clusters`` there are
    as many centroids as vectors, and none for an empty table. Equal vectors always
    share a cluster; of centroids that are equal, all but the first stay empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    tables = Workspace(spark, "clustering")
    start = vectors.select("vec_id", "embedding").mapInArrow(_whole_vectors(dimensions, units), STATE)
    state = tables.keep(start, "round_0")
    order = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    seeds = state.orderBy(order, "vector").select("vector").limit(clusters).collect()
    centroids = _unpack(pa.array([bytes(s.vector) for s in seeds], pa.binary()), dimensions)
    loosened = np.zeros(max(len(seeds), 1))
    for i in range(1, rounds + 2 if seeds else 0):
        state = tables.keep(state.mapInArrow(_assign(centroids, loosened), STATE), f"round_{i}")
        tables.drop(f"round_{i - 1}")
        if i <= rounds:
            after, radius = _moved(state, centroids)
            loosened, centroids = loosening(centroids, after, radius), after
    return state.select("vec_id", "cluster", "distance"), centroids


def corpus_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings, with the summed distances and a digest of each centroid."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    spread = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("spread")).collect()
    total = sum(row.spread for row in spread)
    rows = [(row.cluster, row.spread, total, ",".join(map(str, centroids[row.cluster]))) for row in spread]
    # a row per cluster, so always small enough to send to every executor
    summary = spark.createDataFrame(rows, "cluster int, spread decimal(38,0), total decimal(38,0), centroid string").select(
        "cluster",
        F.col("spread").try_cast("long").alias("cluster_inertia"),
        F.col("total").try_cast("long").alias("inertia"),
        F.sha2("centroid", 256).alias("centroid_sha256"),
    )
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", *summary.columns[1:])
