"""Hamming distance search over 64-bit fingerprints, using a hierarchical index in Gray order.

Neighbours in Gray order share many bits. Each index node stores the bits common to all of its
fingerprints, and a node pair is pruned if those bits already exceed the distance threshold
(based on Tang et al., 2015). Spark sorts the fingerprints into subtrees of bounded size and
prunes subtree pairs by their roots; tasks then traverse the remaining pairs.

To limit comparisons between subtrees, there is one ordering for each of ``distance + 1`` bit
rotations. Matching fingerprints have an identical leading block in at least one rotation, so each
ordering only has to find pairs that share that block.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from indexwake.functions.sql import alias_expressions
from indexwake.limits import get_max_rows_per_task
from indexwake.scratch import scratch_table
from indexwake.sources.files import LARGE_ROW_OPTIONS

_FAN_OUT = 4
_PAIRS_PER_STEP = 1 << 14


class IndexLevel(NamedTuple):
    """Per node: a bit ``pattern`` and a ``mask`` of the bits shared by all its descendants."""

    pattern: np.ndarray
    mask: np.ndarray


def find_hamming_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the connected components of similar fingerprints.

    Two fingerprints are adjacent if they differ in at most ``distance`` bits. ``fingerprints``
    must hold distinct longs in ``fingerprint`` and is scanned several times. A group of mutually
    close fingerprints yields a spanning forest rather than all of its pairs.
    """
    if not 0 <= distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits")
    block_bits = 64 // (distance + 1)

    def search_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, *sides in zip(*batch.columns):
                left, right = (side.values.to_numpy().view(np.uint64) for side in sides)
                edges = find_spanning_edges(
                    left, right if len(right) else left, distance, block_bits
                )
                edges = (edges >> rotation.as_py()) | (
                    edges << (64 - rotation.as_py()) % 64
                )
                yield pa.record_batch(list(edges.view(np.int64)), ["one", "other"])

    subtrees = _build_subtrees(fingerprints, distance + 1, block_bits)
    self_pairs = subtrees.selectExpr(
        "turn", "codes", "CAST(array() AS array<long>) AS other_codes"
    )
    return (
        self_pairs.unionByName(_find_candidate_subtree_pairs(subtrees, distance))
        .repartition(expr("hash(turn, codes[0], get(other_codes, 0))"))
        .mapInArrow(search_subtrees, "one long, other long")
    )


def _build_subtrees(
    fingerprints: DataFrame, rotations: int, block_bits: int
) -> DataFrame:
    """Build Gray-ordered runs of rotated ``codes``, each with its root and leading block range."""
    ranked = fingerprints.selectExpr(
        "fingerprint",
        f"explode(sequence(0, {(rotations - 1) * block_bits}, {block_bits})) AS turn",
    ).selectExpr(
        "turn",
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS code",
    )
    ranked = ranked.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )

    num_codes = rotations * fingerprints.count()
    num_partitions = max(
        math.ceil(num_codes / get_max_rows_per_task(fingerprints.sparkSession)), 1
    )
    # Range boundaries are sampled, so materialize the runs to keep them stable across task retries.
    partitioned = scratch_table(
        ranked.repartitionByRange(num_partitions, "turn", "rank").withColumn(
            "run", spark_partition_id()
        )
    )
    aggregations = alias_expressions(
        pattern="bit_and(code)",
        mask="~(bit_and(code) ^ bit_or(code))",
        first_block=f"shiftright(min(rank), {64 - block_bits})",
        last_block=f"shiftright(max(rank), {64 - block_bits})",
        codes="sort_array(collect_list(struct(rank, code))).code",
    )
    return scratch_table(
        partitioned.groupBy("turn", "run").agg(*aggregations), LARGE_ROW_OPTIONS
    )


def _find_candidate_subtree_pairs(subtrees: DataFrame, distance: int) -> DataFrame:
    """Return subtree pairs that share a leading block and whose roots are within ``distance``."""
    join_condition = f"""
        a.turn = b.turn AND a.last_block = b.first_block AND a.run < b.run
        AND bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {distance}
    """
    other_subtrees = subtrees.selectExpr(
        "turn", "run AS other_run", "codes AS other_codes"
    )
    return (
        subtrees.alias("a")
        .join(subtrees.alias("b"), expr(join_condition))
        .selectExpr("a.turn", "a.run", "b.run AS other_run")
        .join(subtrees, ["turn", "run"])
        .join(other_subtrees, ["turn", "other_run"])
        .select("turn", "codes", "other_codes")
    )


def build_levels(codes: np.ndarray, height: int) -> list[IndexLevel]:
    """Build the index over Gray-ordered ``codes``: the leaves, then ``height`` parent levels."""
    levels = [IndexLevel(codes, np.full(len(codes), 2**64 - 1, np.uint64))]
    and_bits = or_bits = codes
    for _ in range(height):
        starts = np.arange(0, len(and_bits), _FAN_OUT)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
        levels.append(IndexLevel(and_bits, ~(and_bits ^ or_bits)))
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, distance: int, block_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of code pairs that share a leading block and are within ``distance``.

    Both trees are traversed together. A child's mask is a superset of its parent's, so the
    distance between a pair of nodes never decreases with depth.
    """
    height = 1 + math.ceil(math.log(max(len(left), len(right)), _FAN_OUT))
    left_levels = build_levels(left, height)
    right_levels = build_levels(right, height)
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    suffix_mask = np.uint64(2 ** (64 - block_bits) - 1)

    def descend(level: int, a: np.ndarray, b: np.ndarray):
        left_nodes = left_levels[level]
        right_nodes = right_levels[level]
        a = (a[:, None] * _FAN_OUT + left_offsets).ravel()
        b = (b[:, None] * _FAN_OUT + right_offsets).ravel()
        is_valid = (
            (a < len(left_nodes.mask))
            & (b < len(right_nodes.mask))
            & ((a <= b) | (left is not right))
        )
        a, b = a[is_valid], b[is_valid]
        diff_bits = (
            (left_nodes.pattern[a] ^ right_nodes.pattern[b])
            & left_nodes.mask[a]
            & right_nodes.mask[b]
        )
        is_close = (np.bitwise_count(diff_bits) <= distance) & (
            diff_bits <= suffix_mask
        )
        a, b = a[is_close], b[is_close]
        if level == 0:
            yield a, b
            return
        for start in range(0, len(a), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            yield from descend(level - 1, a[chunk], b[chunk])

    root = np.zeros(1, np.int64)
    return descend(height - 1, root, root)


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, distance: int, block_bits: int
) -> np.ndarray:
    """Run union-find over the pairs from :func:`find_close_pairs`.

    Return a two-row array: the non-root codes, and the root code of each one's component.
    """
    codes, offset = (
        (left, 0) if left is right else (np.concatenate([left, right]), len(left))
    )
    roots = np.arange(len(codes))
    for a, b in find_close_pairs(left, right, distance, block_bits):
        a, b = roots[a], roots[b + offset]
        while (needs_merge := a != b).any():
            a, b = a[needs_merge], b[needs_merge]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            a, b = roots[a], roots[b]
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    return np.stack([codes[non_roots], codes[roots[non_roots]]])
