"""Exact integer k-means for embeddings, deterministic across partitionings and retries.

Vectors are transformed once and stored as spectra (see :mod:`.hadamard_search`). Each iteration
scans the spectra once, with every task computing partial sums by nearest centroid. Only these sums
are shuffled, and since the transform is linear, their totals give the new centroids.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from indexwake.functions.sql import alias_expressions, quoted
from indexwake.llm.batches import split_batches_by_bytes, map_texts
from indexwake.llm.documents import nest_documents, get_passthrough_columns
from indexwake.llm.hadamard_search import find_nearest_centroids, hadamard_transform
from indexwake.scratch import release_scratch_tables, scratch_table

# Coefficients below this limit fit in int32, and the distances between them fit in int64.
_INT64_SAFE_LIMIT = 2**30
# Byte width of larger coefficients, enough for the largest double times any typical scale.
_WIDE_INT_BYTES = 160
# Arbitrary-precision sums are shuffled as limbs of this many bits, each stored in a long.
_LIMB_BITS = 62
_INT64_MAX = 2**63 - 1

_SUMMARY_TYPE = pa.struct(
    {
        "cluster": pa.int32(),
        **dict.fromkeys(("size", "cluster_inertia", "inertia"), pa.int64()),
        "centroid": pa.list_(pa.string()),
    }
)


class ClusteringResult(NamedTuple):
    """The result of :func:`cluster_vectors`.

    Attributes:
        members: Per vector: the passthrough columns, its ``cluster`` and its squared ``distance``.
        clusters: Per ``cluster``: its ``size``, its ``centroid`` as decimal integers, and the sum
            of squared distances within it (``cluster_inertia``) and overall (``inertia``).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 0,
    dimensions: int = 64,
    scale: int = 1024,
    keep: Sequence[str] = ("vec_id",),
) -> ClusteringResult:
    """Cluster rows by ``embedding``, quantizing each component ``x`` to ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration updates a centroid to the floored mean of its vectors, or leaves it unchanged if its
    cluster is empty. Iteration stops early only on exact convergence, which does not affect the
    result. Distance ties go to the first centroid.

    A row is dropped if its embedding is null, has the wrong length, or has a null or non-finite
    component. Duplicate rows are counted and retained. A null id hashes as an empty string, and
    equal ids are ordered by spectrum during initialization. With fewer rows than ``clusters``
    there is one centroid per row, and empty input produces empty results. Components of any
    magnitude are exact, but a distance or inertia that overflows a long is null. Result columns
    replace passthrough columns of the same name.
    """
    if min(clusters, scale) < 1 or rounds < 0 or dimensions.bit_count() != 1:
        raise ValueError("Sizes must be positive, and the dimension a power of two")
    keep = get_passthrough_columns(keep, ["cluster", "distance"])
    spectra = scratch_table(_compute_spectra(vectors, dimensions, scale, keep))
    sample_key = expr(f"sha2(concat('{seed}:', coalesce(string(vec_id), '')), 256)")
    initial_rows = (
        spectra.orderBy(sample_key, "spectrum").select("spectrum").take(clusters)
    )
    centroids = _unpack_spectra(
        [row.spectrum for row in initial_rows], dimensions
    ).astype(object)
    for _ in range(rounds):
        previous_centroids = centroids
        centroids = _update_centroids(spectra, centroids)
        if np.array_equal(previous_centroids, centroids):
            break
    assignments = scratch_table(_assign_clusters(spectra, centroids))
    release_scratch_tables(spectra)
    passthrough = [f"document.{quoted(name)}" for name in keep]
    return ClusteringResult(
        assignments.select(*passthrough, "cluster", "distance"),
        _summarize_clusters(assignments, centroids),
    )


def _compute_spectra(
    vectors: DataFrame, dimensions: int, scale: int, keep: Sequence[str]
) -> DataFrame:
    def encode_wide_spectrum(vector: np.ndarray) -> bytes:
        quantized = np.array(
            [[math.floor(Fraction(x) * scale) for x in vector.tolist()]], object
        )
        return b"".join(
            c.to_bytes(_WIDE_INT_BYTES, "little", signed=True)
            for c in hadamard_transform(quantized)[0]
        )

    @arrow_udf("binary")
    def encode_spectra(embeddings: pa.Array) -> pa.Array:
        values = embeddings.flatten().to_numpy().reshape(-1, dimensions)
        is_narrow = (
            np.abs(values).max(axis=1) < (_INT64_SAFE_LIMIT // dimensions - 1) / scale
        )
        quantized = np.floor(np.where(is_narrow[:, None], values, 0) * scale).astype(
            "<i4"
        )
        rows = zip(is_narrow, hadamard_transform(quantized), values)
        return pa.array(
            [
                spectrum.tobytes() if fits else encode_wide_spectrum(x)
                for fits, spectrum, x in rows
            ],
            pa.binary(),
        )

    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    embedding_sql = "CAST(embedding AS array<double>) AS embedding"
    return (
        nest_documents(vectors, "vec_id", embedding_sql, keep=keep or ["vec_id"])
        .filter(f"array_size(embedding) = {dimensions} AND {is_finite}")
        .select("document", "vec_id", encode_spectra("embedding").alias("spectrum"))
    )


def _unpack_spectra(spectra: Sequence[bytes], dimensions: int) -> np.ndarray:
    data = b"".join(spectra)
    if len(data) == 4 * dimensions * len(spectra):
        return np.frombuffer(data, "<i4").reshape(-1, dimensions).astype(np.int64)
    byte_matrices = (
        np.frombuffer(spectrum, np.uint8).reshape(dimensions, -1)
        for spectrum in spectra
    )
    rows = [
        [int.from_bytes(value, "little", signed=True) for value in matrix]
        for matrix in byte_matrices
    ]
    return np.array(rows, object)


def _downcast_if_safe(centroids: np.ndarray) -> np.ndarray:
    """Downcast spectra to ``int64`` if the underlying vectors are small enough."""
    return (
        centroids.astype(np.int64)
        if (abs(hadamard_transform(centroids)) < _INT64_SAFE_LIMIT).all()
        else centroids
    )


def _update_centroids(spectra: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroid spectra.

    The driver collects only a few values per coefficient.
    """
    num_clusters, dimensions = centroids.shape
    shape = (num_clusters, dimensions + 1)
    search_centroids = _downcast_if_safe(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in split_batches_by_bytes(batches, "spectrum"):
            batch_spectra = _unpack_spectra(
                batch["spectrum"].to_numpy(zero_copy_only=False), dimensions
            )
            labels, _ = find_nearest_centroids(batch_spectra, search_centroids)
            for cluster in np.unique(labels):
                members = batch_spectra[labels == cluster]
                totals[cluster] += np.array(
                    [*members.sum(axis=0).tolist(), len(members)], object
                )
        signs = np.sign(totals.ravel())
        remaining = abs(totals.ravel())
        shift = 0
        while remaining.any():
            limbs = (signs * (remaining % 2**_LIMB_BITS)).astype(np.int64)
            columns = [np.arange(len(limbs)), np.full(len(limbs), shift), limbs]
            yield pa.record_batch(columns, ["place", "shift", "limb"])
            remaining = remaining >> _LIMB_BITS
            shift = shift + _LIMB_BITS

    sums = (
        spectra.select("spectrum")
        .mapInArrow(compute_partial_sums, "place long, shift long, limb long")
        .groupBy("place", "shift")
        .agg(*alias_expressions(total="sum(CAST(limb AS decimal(38, 0)))"))
    )
    totals = np.zeros(shape, object)
    for index, shift, total in sums.collect():
        totals.flat[index] += int(total) << shift
    sizes = totals[:, -1:]
    means = hadamard_transform(totals[:, :-1]) // (dimensions * np.maximum(sizes, 1))
    return np.where(sizes > 0, hadamard_transform(means), centroids)


def _assign_clusters(spectra: DataFrame, centroids: np.ndarray) -> DataFrame:
    search_centroids = _downcast_if_safe(centroids)

    def assign_batch(packed: list[bytes]) -> list[list]:
        labels, distances = find_nearest_centroids(
            _unpack_spectra(packed, search_centroids.shape[1]), search_centroids
        )
        return [labels.tolist(), list(map(_to_long_or_none, distances.tolist()))]

    return map_texts(
        spectra, assign_batch, "cluster int, distance long", ["document"], "spectrum"
    )


def _summarize_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    inertia_sql = f"sum(coalesce(CAST(distance AS decimal(38, 0)), {_INT64_MAX + 1}))"
    cluster_rows = (
        assignments.groupBy("cluster")
        .agg(*alias_expressions(size="count(*)", total=inertia_sql))
        .collect()
    )
    stats = {
        row.cluster: (row.size, _to_long_or_none(int(row.total)))
        for row in cluster_rows
    }
    inertia = _to_long_or_none(sum(int(row.total) for row in cluster_rows))
    vectors = (hadamard_transform(centroids) // centroids.shape[1]).tolist()
    rows = [
        (n, *stats.get(n, (0, 0)), inertia, list(map(str, v)))
        for n, v in enumerate(vectors)
    ]
    # Unlike a list of rows, an Arrow table is read without starting additional Python workers.
    summary = pa.Table.from_struct_array(pa.array(rows, _SUMMARY_TYPE))
    return assignments.sparkSession.createDataFrame(summary)


def _to_long_or_none(value: int) -> int | None:
    return value if value <= _INT64_MAX else None
