"""K-means clustering of embeddings (Lloyd's algorithm), using integer arithmetic for determinism.

The vectors are quantized and materialized once, along with their distances to fixed pivots. Each
iteration reads that table, finds the nearest centroids with :mod:`slotlake.llm.pivots`, and
shuffles only one partial sum per task and cluster. Vectors are never shuffled, so a very large
cluster does not cause data skew.

The table uses binary columns because Spark would convert arrays element by element on every
iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.llm.pivots import ClusterAssignment, PivotIndex, to_overflow_safe_dtype
from slotlake.session import materialize

_MAX_LONG = 2**63 - 1
_MEMBER_SCHEMA = "vec_id long, cluster int, distance long"
_CLUSTER_SCHEMA = "cluster int, centroid array<long>, size long, inertia long"


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for fitting ``clusters`` centroids to vectors of length ``dimensions``.

    Training runs for at most ``rounds`` iterations. Each component x is quantized to
    ``floor(scale * x)``. The initial centroids are the vectors with the lowest SHA-256 of
    ``<seed>:<vec_id>``, in hash order. The ``pivots`` are the centroids of a preliminary run on the
    first ``pivot_sample`` vectors in that order, because distance bounds are tightest for centroids
    near a pivot. Neither ``pivots`` nor ``pivot_sample`` affects the resulting clusters.
    """

    dimensions: int
    clusters: int = 8
    rounds: int = 10
    scale: int = 1024
    seed: int = 0
    pivots: int = 8
    pivot_sample: int = 4096

    def __post_init__(self) -> None:
        if min(self.dimensions, self.clusters, self.pivots) < 1:
            raise ValueError("There must be at least one dimension, cluster and pivot")


@dataclass(frozen=True)
class ClusteringResult:
    """The result of :func:`cluster_vectors`.

    ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance``. ``clusters`` has
    one row per ``cluster`` with its ``centroid``, ``size`` and ``inertia``, the sum of those
    distances. ``ruled_out`` is the fraction of distance computations pruned during training.
    """

    members: DataFrame
    clusters: DataFrame
    inertia: int | None
    ruled_out: float


def cluster_vectors(embeddings: DataFrame, config: KMeansConfig) -> ClusteringResult:
    """Run k-means on ``embeddings``, reading only the ``vec_id`` and ``embedding`` columns.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are
    dropped. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest
    index, and updates each centroid to the floor of its cluster's mean. Empty clusters keep their
    centroid. A final assignment follows the last iteration.

    Duplicate rows are all counted and returned. Vectors with a null id are clustered, but rank last
    as initial centroids. With fewer vectors than clusters, each vector initializes one cluster;
    with no vectors, both output DataFrames are empty. Quantized components are clamped to the
    64-bit range, and a distance or inertia that overflows it is null.
    """
    spark = embeddings.sparkSession
    vectors = _quantize_embeddings(embeddings, config)
    sample_table = _sample_by_hash(vectors, embeddings.count(), config)
    if not sample_table.num_rows:
        empty_dfs = (
            spark.createDataFrame([], schema)
            for schema in (_MEMBER_SCHEMA, _CLUSTER_SCHEMA)
        )
        return ClusteringResult(*empty_dfs, inertia=0, ruled_out=0.0)

    sample = _to_matrix(sample_table["vector"].combine_chunks())
    pivots = _fit_pivots(sample, config)
    cached_df = materialize(_with_pivot_distances(vectors, pivots), "pivot-distances")
    centroids = sample[: config.clusters]
    num_computed = 0
    num_possible = 0
    for _ in range(config.rounds):
        totals = _aggregate_cluster_sums(cached_df, pivots, centroids)
        num_computed += totals[:, -1].sum()
        num_possible += totals[:, -2].sum() * len(centroids)
        prev_centroids = centroids
        centroids = _update_centroids(centroids, totals)
        if np.array_equal(prev_centroids, centroids):
            break

    members = materialize(
        _assign_clusters(cached_df, pivots, centroids), "cluster-members"
    )
    sizes, inertias = _compute_cluster_stats(members, len(centroids))
    cluster_rows = zip(range(len(centroids)), centroids.tolist(), sizes, inertias)
    inertia = None if None in inertias else _to_long_or_none(sum(inertias))
    clusters = spark.createDataFrame(list(cluster_rows), _CLUSTER_SCHEMA)
    return ClusteringResult(
        members,
        clusters,
        inertia,
        1 - num_computed / num_possible if num_possible else 0.0,
    )


def _quantize_embeddings(embeddings: DataFrame, config: KMeansConfig) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this check also rejects NaN.
    all_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(components, lambda x: F.floor(x * config.scale))
    valid_df = embeddings.where((F.size("embedding") == config.dimensions) & all_finite)
    return valid_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def _sample_by_hash(vectors: DataFrame, at_most: int, config: KMeansConfig) -> pa.Table:
    """Return the lowest-hash vectors, used to initialize the centroids and pivots.

    ``at_most`` is an upper bound on the input row count. A plain sort and limit would make every
    task send its own top rows, so the input is first filtered by a hash threshold, which is raised
    until enough rows pass.
    """
    sample_size = max(config.clusters, config.pivot_sample)
    id_hash = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    fraction = 2 * sample_size / max(at_most, 1)
    while True:
        candidates = (
            vectors.where(id_hash < f"{int(fraction * 2**64):016x}")
            if fraction < 1
            else vectors
        )
        sample = (
            candidates.orderBy(id_hash.asc_nulls_last(), "vector")
            .limit(sample_size)
            .toArrow()
        )
        if fraction >= 1 or sample.num_rows == sample_size:
            return sample
        fraction *= 16


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _fit_pivots(sample: np.ndarray, config: KMeansConfig) -> PivotIndex:
    centroids = sample[: config.pivots]
    initial_index = PivotIndex(centroids)
    pivot_distances = initial_index.distances(sample)
    for _ in range(config.rounds):
        assignment = initial_index.nearest(sample, pivot_distances, centroids)
        centroids = _update_centroids(
            centroids, _compute_cluster_sums(sample, assignment, len(centroids))
        )
    return PivotIndex(centroids)


def _with_pivot_distances(vectors: DataFrame, pivots: PivotIndex) -> DataFrame:
    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"])
            columns = [
                batch["vec_id"],
                _pack_rows(matrix),
                _pack_rows(pivots.distances(matrix)),
            ]
            yield pa.record_batch(columns, names=["vec_id", "vector", "cached"])

    return vectors.mapInArrow(
        compute_distances, "vec_id long, vector binary, cached binary"
    )


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to little-endian bytes."""
    rows = np.ascontiguousarray(matrix, matrix.dtype.newbyteorder("<"))
    fixed_binary = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
    )
    return fixed_binary.cast(pa.binary())


def _unpack_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Deserialize a batch, yielding its vectors and then their pivot distances."""
    for rows, dtype in ((batch["vector"], "<i8"), (batch["cached"], "<f8")):
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays([0, len(rows)], rows), b""
        )
        yield np.frombuffer(concatenated[0].as_py(), dtype).reshape(len(rows), -1)


def _compute_cluster_sums(
    vectors: np.ndarray, assignment: ClusterAssignment, num_clusters: int
) -> np.ndarray:
    """Return one row per cluster with its component sums followed by its vector count.

    An extra last column holds the number of distances computed, stored in the first row.
    """
    vectors, sums = to_overflow_safe_dtype(vectors), np.zeros(
        (num_clusters, vectors.shape[1] + 2), object
    )
    for cluster_id in np.unique(assignment.cluster):
        members = vectors[assignment.cluster == cluster_id]
        sums[cluster_id, :-1] = [*members.sum(axis=0).tolist(), len(members)]
    sums[0, -1] = assignment.computed
    return sums


def _update_centroids(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    sizes = sums[:, [-2]]
    return np.where(sizes > 0, sums[:, :-2] // np.maximum(sizes, 1), centroids).astype(
        np.int64
    )


def _aggregate_cluster_sums(
    cached_df: DataFrame, pivots: PivotIndex, centroids: np.ndarray
) -> np.ndarray:
    """Aggregate :func:`_compute_cluster_sums` across all partitions.

    Only one value per matrix cell is collected to the driver.
    """
    shape = (len(centroids), centroids.shape[1] + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for batch in batches:
            vectors, distances = _unpack_batch(batch)
            sums += _compute_cluster_sums(
                vectors, pivots.nearest(vectors, distances, centroids), len(centroids)
            )
        cells = np.flatnonzero(sums)
        values = pa.array(sums.ravel()[cells].tolist(), pa.decimal128(38))
        yield pa.record_batch({"cell": cells, "value": values})

    partial_sums = cached_df.select("vector", "cached").mapInArrow(
        sum_partition, "cell long, value decimal(38,0)"
    )
    totals = np.zeros(shape, object)
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        totals.flat[cell] = int(value)
    return totals


def _assign_clusters(
    cached_df: DataFrame, pivots: PivotIndex, centroids: np.ndarray
) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignment = pivots.nearest(*_unpack_batch(batch), centroids)
            clipped = np.minimum(assignment.distance, _MAX_LONG).astype(np.int64)
            distance = pa.array(clipped, mask=assignment.distance > _MAX_LONG)
            columns = [batch["vec_id"], assignment.cluster.astype(np.int32), distance]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

    return cached_df.mapInArrow(assign_partition, _MEMBER_SCHEMA)


def _compute_cluster_stats(
    members: DataFrame, num_clusters: int
) -> tuple[list[int], list[int | None]]:
    """Return the size and inertia of each cluster."""
    sizes = [0] * num_clusters
    inertias = [0] * num_clusters
    distance_sum = F.sum(F.col("distance").cast("decimal(38,0)"))
    stats_df = members.groupBy("cluster").agg(
        F.count("*"), F.count("distance"), distance_sum
    )
    for cluster, size, non_null_count, inertia in stats_df.collect():
        sizes[cluster], inertias[cluster] = size, (
            _to_long_or_none(int(inertia)) if non_null_count == size else None
        )
    return sizes, inertias


def _to_long_or_none(value: int) -> int | None:
    return value if value <= _MAX_LONG else None
