import math
import random
import tracemalloc
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from indexwake.llm import jobs
from indexwake.llm.centroid_clustering import cluster_vectors
from indexwake.llm.hadamard_search import (
    find_candidate_centroids,
    find_nearest_centroids,
    hadamard_transform,
)
from tests.builders import table, tuples
from tests.llm.corpus import row_multiset

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_clustering(rows, clusters=8, rounds=10, seed=3, dimensions=64):
    """Run naive k-means and return each valid row's (id, cluster, distance) and the centroids."""
    valid_rows = [
        (vec_id, [math.floor(Fraction(x) * 1024) for x in vector])
        for vec_id, vector in rows
        if vector and len(vector) == dimensions
        if all(x is not None and math.isfinite(x) for x in vector)
    ]

    def hash_row_id(row):
        return sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest()

    def find_nearest(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [vector for _, vector in sorted(valid_rows, key=hash_row_id)[:clusters]]
    for _ in range(rounds):
        labels = [find_nearest(vector)[0] for _, vector in valid_rows]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(valid_rows, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return [(vec_id, *find_nearest(vector)) for vec_id, vector in valid_rows], centroids


@pytest.mark.parametrize("size", [1, 2, 64])
def test_hadamard_transform_is_orthogonal_and_sequency_ordered(size):
    basis = hadamard_transform(np.eye(size, dtype=np.int64))
    assert np.array_equal(hadamard_transform(basis), size * np.eye(size))
    assert np.count_nonzero(np.diff(basis, axis=0), axis=0).tolist() == list(
        range(size)
    )


@pytest.mark.parametrize("size", [2, 8, 64])
def test_search_matches_brute_force_and_breaks_ties_by_lowest_index(size):
    vectors = np.random.default_rng(size).integers(-1, 2, (2_000, size))
    distances = ((vectors[:, None] - vectors[None, :12]) ** 2).sum(axis=2)
    labels, min_distances = find_nearest_centroids(
        hadamard_transform(vectors), hadamard_transform(vectors[:12])
    )
    assert np.array_equal(labels, distances.argmin(axis=1))
    assert np.array_equal(min_distances, distances.min(axis=1))


def test_prunes_most_centroids_for_smooth_vectors():
    spectra = hadamard_transform(
        np.random.default_rng(0).integers(-9, 10, (500, 64)).cumsum(axis=1)
    )
    assert len(find_candidate_centroids(spectra, spectra[:16])[0]) < 2 * len(spectra)


def test_fully_evaluated_centroid_tightens_pruning_bound():
    # Alternating signs cancel out in the coarsest band, so the first centroid is the initial best.
    centroids = hadamard_transform(np.outer([9, 1, 5, 1, 3], [1, -1] * 32))
    origin = np.zeros((1, 64), np.int64)
    assert find_candidate_centroids(origin, centroids)[1].tolist() == [0, 1, 3]
    assert [array.tolist() for array in find_nearest_centroids(origin, centroids)] == [
        [1],
        [64],
    ]


def test_peak_memory_is_bounded_per_vector_centroid_pair():
    spectra = hadamard_transform(
        np.random.default_rng(0).integers(-999, 999, (1_000, 64))
    )
    tracemalloc.start()
    labels, _ = find_nearest_centroids(spectra, spectra[:256])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        labels[:256].tolist() == list(range(256)) and peak_bytes < 4 * 8 * 1_000 * 256
    )


def test_job_matches_reference_k_means(spark, tiny_market):
    embeddings = pq.read_table(f"{tiny_market}/embeddings.parquet").to_pydict()
    members, centroids = reference_clustering(
        zip(embeddings["vec_id"], embeddings["embedding"])
    )
    inertias = [
        sum(row[2] for row in members if row[1] == cluster) for cluster in range(8)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assert row_multiset(jobs.embedding_clusters(spark, tiny_market)) == Counter(
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    )


@pytest.mark.parametrize("session, largest", [("spark", 3e5), ("strained", 1e308)])
def test_invalid_and_extreme_vectors_match_reference_k_means(session, largest, request):
    rng = random.Random(0)
    valid_rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(40)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 9,
        *([0.0] * 7 + [x] for x in (None, math.nan, -math.inf)),
    ]
    extreme_vectors = [[largest] * 8, [largest / 3] * 8, [-largest, 0.5] * 4]
    rows = [
        *valid_rows,
        *valid_rows[:15],
        *enumerate(invalid_vectors + extreme_vectors, 100),
        (None, [-1e-9] * 8),
    ]
    vectors_df = table(request.getfixturevalue(session), SCHEMA, rows).repartition(3)
    vectors_df = vectors_df.selectExpr(
        "*", *[f"'mine' AS {name}" for name in ("cluster", "spectrum", "`a.b`")]
    )

    params = {"clusters": 4, "rounds": 3, "seed": 1, "dimensions": 8}
    result = cluster_vectors(
        vectors_df, keep=vectors_df.drop("embedding").columns, **params
    )
    members, centroids = reference_clustering(rows, **params)
    assert row_multiset(result.members) == Counter(
        (vec_id, "mine", "mine", cluster, distance if distance < 2**63 else None)
        for vec_id, cluster, distance in members
    )
    inertia = sum(row[2] for row in members)
    assert tuples(result.clusters, "cluster", "inertia", "centroid") == [
        (cluster, inertia if inertia < 2**63 else None, list(map(str, centroid)))
        for cluster, centroid in enumerate(centroids)
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_than_k_identical_vectors_are_assigned_to_first_centroid(spark, count):
    result = cluster_vectors(
        table(spark, SCHEMA, [(i, [0.5] * 64) for i in range(count)])
    )
    assert tuples(result.members) == [(i, 0, 0) for i in range(count)]
    assert (
        tuples(result.clusters, "cluster", "size") == [(0, 3), (1, 0), (2, 0)][:count]
    )
