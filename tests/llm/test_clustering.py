"""Compare k-means clustering with a brute-force reference that uses Python's arbitrary-precision integers."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from screenlens.llm import jobs
from screenlens.llm.clustering import (
    assign_clusters,
    fit_centroids,
    quantise,
    with_inertia,
)
from screenlens.llm.jobs_sql import CLUSTERS_SQL
from screenlens.llm.nearest_centroid import find_nearest_centroids
from tests.llm.documents import query
from tests.support.compare import assert_same_rows

COMPONENTS = (
    st.integers(-2, 2)
    | st.integers(2**53 - 2, 2**53 + 2)
    | st.sampled_from([-(2**63), 2**63 - 1])
)


def reference_nearest_centroid(vector, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), n)
        for n, centroid in enumerate(centroids)
    )


def reference_clusters(rows, n_dims, n_clusters):
    def null_on_overflow(value):
        return value if value < 2**63 else None

    vectors = [
        (vec_id, [math.floor(64 * x) for x in values])
        for vec_id, values in rows
        if len(values or []) == n_dims
        and all(x is not None and abs(64 * x) < 2**63 for x in values)
    ]
    hash_ordered = sorted(
        (vec_id is None, sha256(f"1:{vec_id}".encode()).hexdigest(), vector)
        for vec_id, vector in vectors
    )
    centroids = [vector for *_, vector in hash_ordered[:n_clusters]]
    for _ in range(3):
        labels = [
            reference_nearest_centroid(vector, centroids)[1] for _, vector in vectors
        ]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(vectors, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [
        reference_nearest_centroid(vector, centroids) for _, vector in vectors
    ]
    return [
        {"vec_id": vec_id, "cluster": cluster, "distance": null_on_overflow(distance)}
        | {
            "cluster_inertia": null_on_overflow(
                sum(d for d, label in assignments if label == cluster)
            )
        }
        | {"inertia": null_on_overflow(sum(d for d, _ in assignments))}
        for (vec_id, _), (distance, cluster) in zip(vectors, assignments)
    ]


def edge_case_embeddings():
    rng = random.Random(2)
    rows = [
        (n, [rng.choice([-0.02, 0.0, -0.0, 0.016, 0.5]) for _ in range(3)])
        for n in range(150)
    ]
    invalid = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 2.0],
        [math.nan] * 3,
        [0.0, -math.inf, 0.0],
        [1e300] * 3,
    ]
    return [
        *rows,
        *rows[:40],
        (3, [0.25] * 3),
        (None, [1e4] * 3),
        *enumerate(invalid, 500),
    ]


@given(st.data(), st.sampled_from([st.integers(-2, 2), COMPONENTS]))
def test_finds_nearest_centroid_and_breaks_ties_by_index(data, components):
    matrices = st.lists(
        st.lists(components, min_size=3, max_size=3), min_size=1, max_size=12
    )
    vectors = data.draw(matrices)
    centroids = data.draw(matrices)
    result = find_nearest_centroids(np.array(vectors), np.array(centroids))
    assert list(zip(result.distance, result.cluster)) == [
        reference_nearest_centroid(vector, centroids) for vector in vectors
    ]


@pytest.mark.parametrize(
    "shape", [[1, 1, 1, 1], [1, -1, 1, -1]], ids=["by mean", "by deviation"]
)
def test_each_bound_prunes_distance_computations(shape):
    rng = np.random.default_rng(1)
    centroids = rng.permutation(64)[:, None] * 100 * np.array(shape)
    vectors = np.repeat(centroids, 10, axis=0) + rng.integers(-5, 6, (640, 4))
    result = find_nearest_centroids(vectors, centroids)
    assert (
        result.cluster == np.arange(640) // 10
    ).all() and result.n_measured.mean() < 8


@pytest.mark.parametrize(
    ("rows", "n_clusters"),
    [
        (edge_case_embeddings(), 16),
        ([(n, [0.5] * 3) for n in range(5)], 16),
        ([(n, [(-1) ** n * 1e17, n * 1e16, 1.0]) for n in range(9)], 2),
        ([], 16),
    ],
    ids=["odd rows", "few equal vectors", "beyond 64 bits", "no rows"],
)
def test_kmeans_matches_reference(spark, rows, n_clusters):
    embeddings = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    vectors = quantise(
        embeddings.selectExpr("*", "1 AS vector", "2 AS cluster", "3 AS x"), width=3
    )
    result = with_inertia(assign_clusters(vectors, fit_centroids(vectors, n_clusters)))
    assert_same_rows(result, reference_clusters(rows, 3, n_clusters))


def test_job_matches_reference_sql(spark, sample):
    result = jobs.embedding_clusters(spark, sample.folder)
    expected = query(sample, CLUSTERS_SQL)
    assert result.dtypes == list(
        zip(expected[0], ["bigint", "int", "bigint", "bigint", "bigint", "string"])
    )
    assert_same_rows(result, expected)
