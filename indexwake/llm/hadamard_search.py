"""Coarse-to-fine nearest-centroid search for integer vectors in the Walsh-Hadamard domain.

The transform uses only addition and subtraction, and scales squared distances by the dimension. A
partial distance over the first few coefficients is therefore an exact lower bound, which tightens
quickly for smooth vectors. Arrays hold ``int64``, or Python integers where that would overflow.
"""

import numpy as np

_COARSEST_BAND = 4


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Return each row's Walsh-Hadamard spectrum in sequency order (fewest sign changes first).

    The dimension must be a power of two. Transforming twice scales a vector by its dimension.
    """
    num_rows, dim = vectors.shape
    num_bits = dim.bit_length() - 1
    for bit in range(num_bits):
        halves = vectors.reshape(num_rows, 1 << bit, 2, dim >> bit + 1)
        low, high = halves[:, :, 0], halves[:, :, 1]
        vectors = np.stack([low + high, low - high], axis=2).reshape(num_rows, dim)
    gray_codes = (f"{sequency ^ sequency >> 1:0{num_bits}b}" for sequency in range(dim))
    return vectors[:, [int(code[::-1], 2) for code in gray_codes]]


def find_candidate_centroids(
    spectra: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row indices, centroid ids and squared spectral distances of all unpruned pairs.

    A row's initial upper bound is its full distance to the nearest centroid in the coarsest band.
    Distances to other centroids accumulate over bands of doubling width, and a pair is pruned once
    it strictly exceeds the bound. Centroids are processed sequentially, so each fully evaluated
    pair tightens the bound for the remaining centroids.
    """
    coefficients = np.ascontiguousarray(spectra.T, np.result_type(spectra, centroids))
    coarse_band = slice(_COARSEST_BAND)
    coarse_distances = np.array(
        [
            _sum_of_squares(coefficients[coarse_band] - c[coarse_band, None])
            for c in centroids
        ]
    )
    initial_ids = coarse_distances.argmin(axis=0)
    bounds = _sum_of_squares(coefficients - centroids.T.take(initial_ids, axis=1))
    candidates = [(np.arange(len(spectra)), initial_ids, bounds.copy())]
    for centroid_id, centroid in enumerate(centroids):
        rows = np.flatnonzero(
            (coarse_distances[centroid_id] <= bounds) & (initial_ids != centroid_id)
        )
        distances = coarse_distances[centroid_id, rows]
        band_start = _COARSEST_BAND
        while band_start < len(coefficients) and len(rows):
            band = slice(band_start, 2 * band_start)
            band_start = 2 * band_start
            differences = coefficients[band].take(rows, axis=1)
            differences -= centroid[band, None]
            distances += _sum_of_squares(differences)
            within_bound = distances <= bounds[rows]
            rows = rows[within_bound]
            distances = distances[within_bound]
        bounds[rows] = distances
        candidates.append((rows, np.full(len(rows), centroid_id), distances))
    return tuple(map(np.concatenate, zip(*candidates)))


def find_nearest_centroids(
    spectra: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centroid and squared distance, breaking ties by lowest index.

    Both arguments are spectra, but distances are returned in the original vector space.
    """
    rows, centroid_ids, distances = find_candidate_centroids(spectra, centroids)
    min_distances = np.empty(len(spectra), distances.dtype)
    nearest_ids = np.full(len(spectra), len(centroids))
    min_distances[rows] = distances
    np.minimum.at(min_distances, rows, distances)
    is_nearest = distances == min_distances[rows]
    np.minimum.at(nearest_ids, rows[is_nearest], centroid_ids[is_nearest])
    return nearest_ids, min_distances // spectra.shape[1]


def _sum_of_squares(differences: np.ndarray) -> np.ndarray:
    """Return the sum of squares of each column."""
    return np.einsum("ij,ij->j", differences, differences)
