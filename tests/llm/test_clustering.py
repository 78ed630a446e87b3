"""Check clustering against a brute-force Python implementation of Lloyd's algorithm."""

import hashlib
import math
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from slotlake.llm import queries
from slotlake.llm.clustering import KMeansConfig, cluster_vectors
from slotlake.llm.pivots import PivotIndex
from tests.llm.corpus import (
    assert_same_multiset,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import values

ASSIGNMENT_COLUMNS = ["vec_id", "cluster", "distance"]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(vector, centroids):
    squared_distances = (
        sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids
    )
    return min(
        (distance, cluster_id) for cluster_id, distance in enumerate(squared_distances)
    )[::-1]


def brute_force(rows, config):
    valid_rows = [
        (id, [math.floor(config.scale * x) for x in vector])
        for id, vector in rows
        if len(vector or []) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    init_candidates = sorted(
        (id is None, sha256(f"{config.seed}:{id}"), vector) for id, vector in valid_rows
    )
    centroids = [vector for *_, vector in init_candidates[: config.clusters]]
    for _ in range(config.rounds):
        assignments = [nearest(vector, centroids)[0] for _, vector in valid_rows]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), cluster in zip(valid_rows, assignments)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [(id, *nearest(vector, centroids)) for id, vector in valid_rows], centroids


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@pytest.mark.parametrize(
    ("reach", "dimensions"),
    [(2, 1), (3, 2), (500, 64), (23_170, 1), (25_000, 1), (2**29, 1), (2**62, 3)],
)
def test_lower_bounds_hold_and_ties_resolve_to_first_centroid(reach, dimensions):
    # On a line or a small grid, Ptolemy's inequality is often an equality, and ties are common.
    vectors = np.random.default_rng(0).integers(-reach, reach, (300, dimensions))
    pivot_index = PivotIndex(vectors[:6])
    centroids = vectors[3:12]
    pivot_distances = pivot_index.distances(vectors)
    diffs = vectors.astype(object)[:, None] - centroids.astype(object)
    assert (
        pivot_index.lower_bounds(pivot_distances, centroids).astype(object)
        <= (diffs**2).sum(axis=2)
    ).all()
    result = pivot_index.nearest(vectors, pivot_distances, centroids)
    expected = [nearest(vector, centroids.tolist()) for vector in vectors.tolist()]
    assert list(zip(result.cluster.tolist(), result.distance.tolist())) == expected


def test_pivots_prune_most_distance_computations_without_changing_results(spark):
    random = Random(0)
    centers = [[random.uniform(-1, 1) for _ in range(16)] for _ in range(8)]
    rows = [
        (id, [random.gauss(x, 0.1) for x in random.choice(centers)])
        for id in range(600)
    ]
    rows += [(id, centers[0]) for id in range(600, 900)]
    config = KMeansConfig(dimensions=16, rounds=4, pivot_sample=200)
    pruning_rates = []
    members, centroids = brute_force(rows, config)
    for num_pivots in (1, 8):
        embeddings_df = make_embeddings_df(spark, rows).repartition(num_pivots)
        result = cluster_vectors(embeddings_df, replace(config, pivots=num_pivots))
        assert values(result.members, *ASSIGNMENT_COLUMNS, order="vec_id") == members
        assert values(result.clusters, "centroid", order="cluster") == centroids
        pruning_rates.append(result.ruled_out)
    assert pruning_rates[0] == 0 and pruning_rates[1] > 0.5


def test_sample_embeddings_match_brute_force(spark, test_data):
    table = read_sample_table(test_data, "embeddings").sort_by("vec_id")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    members, centroids = brute_force(rows, KMeansConfig(dimensions=64, seed=3))
    inertias = [
        sum(row[2] for row in members if row[1] == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    result_df = queries.embedding_clusters(spark, str(test_data / "sf0.01"))
    assert values(result_df, *result_df.columns, order="vec_id") == expected
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[(10, [0.5, -0.0001])] * 3,
        (10, [2.0, 2.0]),
        (None, [9.0, 1.0]),
    ]
    config = KMeansConfig(dimensions=2)
    result = cluster_vectors(
        add_conflicting_columns(make_embeddings_df(spark, rows), "vector", "cluster"),
        config,
    )
    members, centroids = brute_force(rows, config)
    assert_same_multiset(values(result.members, *ASSIGNMENT_COLUMNS), members)
    assert values(result.clusters, "centroid", "size") == list(
        zip(centroids, [3, 0, 0, 1, 1])
    )


def test_distance_is_null_on_int64_overflow(spark):
    rows = [(1, [-1e12]), (2, [1e12]), (3, [0.0])]
    result = cluster_vectors(
        make_embeddings_df(spark, rows), KMeansConfig(dimensions=1, clusters=1)
    )
    assert values(result.members, "distance", order="vec_id") == [None, None, 0]
    assert result.inertia is None


def test_handles_empty_input(spark):
    result = cluster_vectors(make_embeddings_df(spark, []), KMeansConfig(dimensions=2))
    assert result.members.isEmpty() and result.clusters.isEmpty()
