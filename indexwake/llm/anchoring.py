"""Split texts into segments that can be sharded while keeping identical windows together.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer; Roberts et al.,
2004). Identical windows share an anchor, as do long runs of adjacent windows. A segment is the byte
range covered by such a run.
"""

from typing import NamedTuple

import numpy as np

MIN_ANCHOR_LENGTH = 8

_WINDOWS_PER_STEP = 1 << 15


class Segments(NamedTuple):
    """Parallel arrays of each segment's anchor, first window offset and window count."""

    anchor: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def split_into_segments(
    data: bytes, bounds: np.ndarray, window: int, anchor_length: int
) -> Segments:
    """Assign each window of the texts ``data[bounds[i]:bounds[i + 1]]`` to exactly one segment."""
    anchors = [np.zeros(0, np.uint64)]
    run_starts = [np.zeros(0, np.intp)]
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + window - 1]
        chunk_anchors = _compute_window_anchors(chunk, window, anchor_length)
        continues_run = chunk_start > 0 and chunk_anchors[0] == anchors[-1][-1]
        change_indices = np.flatnonzero(
            np.r_[not continues_run, chunk_anchors[1:] != chunk_anchors[:-1]]
        )
        if len(change_indices):
            anchors.append(chunk_anchors[change_indices])
            run_starts.append(chunk_start + change_indices)
    anchors = np.concatenate(anchors)
    run_starts = np.concatenate(run_starts)

    # Exclude windows that cross a text boundary.
    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = np.sort(
        np.concatenate([run_starts, bounds, start_limits]), kind="stable"
    )
    starts = split_points[:-1]
    lengths = np.diff(split_points)
    starts = starts[lengths > 0]
    lengths = lengths[lengths > 0]
    in_bounds = starts < start_limits[np.searchsorted(bounds, starts, "right") - 1]
    starts = starts[in_bounds]
    lengths = lengths[in_bounds]

    # Periodic text never changes anchor. Cap the segment length so it deduplicates like copies do.
    split_counts = -(-lengths // window)
    offsets = window * (
        np.arange(split_counts.sum())
        - np.repeat(np.cumsum(split_counts) - split_counts, split_counts)
    )
    starts = starts.repeat(split_counts) + offsets
    lengths = lengths.repeat(split_counts) - offsets
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return Segments(anchors, starts, np.minimum(lengths, window))


def _compute_window_anchors(data: bytes, window: int, anchor_length: int) -> np.ndarray:
    """Compute each window's anchor, doubling the span of the hashes and minima at each step."""
    hashes = np.ndarray(
        len(data) - MIN_ANCHOR_LENGTH + 1, "<u8", data, strides=1
    ).copy()
    for step in _get_doubling_steps(MIN_ANCHOR_LENGTH, anchor_length):
        mixed = hashes[:-step] * 0x9E3779B97F4A7C15
        mixed ^= mixed >> 29
        hashes = np.add(mixed, hashes[step:], out=mixed)
    for step in _get_doubling_steps(1, window - anchor_length + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def _get_doubling_steps(reach: int, target: int) -> list[int]:
    """Return the increments that grow ``reach`` to ``target``, at most doubling it each time."""
    steps = []
    while reach < target:
        steps.append(min(reach, target - reach))
        reach += steps[-1]
    return steps
