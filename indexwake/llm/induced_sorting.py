"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and their LCP arrays.

A text is an array of integer symbols terminated by a unique zero sentinel.
"""

import numpy as np

_PENDING = -1
_SHORT_SPAN_LENGTH = 64


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text)

    is_s_type = _classify_suffixes(text)
    is_lms = np.r_[False, is_s_type[1:] & ~is_s_type[:-1]]
    lms_positions = np.flatnonzero(is_lms)
    buckets = _SuffixBuckets(text, is_s_type, counts)

    # Inducing from leftmost S-type (LMS) suffixes in any order sorts the LMS substrings. Their
    # ranks form a reduced text of at most half the length, whose suffix array sorts the LMS suffixes.
    initial_order = buckets.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    return buckets.induce(
        lms_positions[
            build_suffix_array(_name_lms_substrings(text, lms_positions, lms_order))
        ]
    )


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``suffix_array`` and their LCP length, in text order.

    When both suffixes follow the same symbol, their longest common prefix (LCP) is one shorter than
    at the previous position. Only the remaining pairs are compared directly (Kärkkäinen, Manzini
    and Puglisi, 2009).
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols[predecessors])
    positions = np.arange(len(text))
    match_ends = positions.copy()
    match_ends[irreducible] += _compute_lcp_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return predecessors, np.maximum.accumulate(match_ends) - positions


class _SuffixBuckets:
    """Suffixes bucketed by first symbol, with L-type (larger) before S-type (smaller) in each."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray):
        self.text, self.ends = text, np.cumsum(counts)
        self.starts = self.ends - counts
        l_type_counts = np.bincount(text[~is_s_type], minlength=len(counts))
        sub_bucket_sizes = np.column_stack(
            [l_type_counts, counts - l_type_counts]
        ).ravel()
        self.is_larger_slot = np.tile([True, False], len(counts)).repeat(
            sub_bucket_sizes
        )
        # The preceding symbol if it starts an L-type or S-type suffix respectively, otherwise zero.
        self.larger_before = np.roll(text * ~is_s_type, 1)
        self.smaller_before = np.roll(text * is_s_type, 1)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Place the LMS suffixes at their bucket ends and induce the order of all other suffixes."""
        symbols = self.text[lms_positions]
        end_offsets = np.cumsum(np.bincount(symbols))[symbols] - np.arange(
            len(lms_positions)
        )
        order = self.is_larger_slot * np.int32(_PENDING)
        order[self.ends[symbols] - end_offsets] = lms_positions
        _scan(order, self.starts.copy(), self.larger_before)

        reversed_order = np.where(self.is_larger_slot, order, np.int32(_PENDING))[
            ::-1
        ].copy()
        reversed_order[-1] = order[0]
        _scan(reversed_order, len(order) - self.ends, self.smaller_before)
        return reversed_order[::-1]


def _scan(order: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray) -> None:
    """Scan ``order`` in place, inserting each entry's preceding suffix at its bucket head.

    Slots before the next pending one are final, so each such span is processed in one vectorized
    step. Spans too short to justify the NumPy call overhead fall back to a scalar loop.
    """
    order_view, heads_view, symbols_view = map(memoryview, (order, heads, prev_symbols))
    position, span_length = 0, 0
    while position < len(order):
        lookahead = order[position : position + 2 * span_length + 1024]
        first_gap = lookahead.argmin()
        span_length = first_gap if lookahead[first_gap] == _PENDING else len(lookahead)
        if span_length < _SHORT_SPAN_LENGTH:
            for suffix in order_view[position : position + _SHORT_SPAN_LENGTH]:
                if symbol := symbols_view[suffix]:
                    order_view[heads_view[symbol]] = suffix - 1
                    heads_view[symbol] += 1
            position += _SHORT_SPAN_LENGTH
            continue
        position += span_length

        symbols = prev_symbols.take(lookahead[:span_length])
        source_indices = symbols.nonzero()[0]
        source_indices = source_indices.take(
            symbols.take(source_indices).argsort(kind="stable")
        )
        symbols = symbols.take(source_indices).astype(np.intp)
        # Suffixes in the same bucket get consecutive slots; the last write sets the new head.
        ranks = np.arange(1, len(symbols) + 1)
        group_starts = ranks - 1
        group_starts[1:] *= symbols[1:] != symbols[:-1]
        new_heads = heads.take(symbols) + ranks - np.maximum.accumulate(group_starts)
        order[new_heads - 1] = lookahead.take(source_indices) - 1
        heads[symbols] = new_heads


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). Runs of equal symbols share the last's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type_run = (text[:-1] < text[1:])[run_ends]
    return np.r_[is_s_type_run.repeat(np.diff(run_ends, prepend=-1)), True]


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to LMS substrings given their sort order. Equal substrings share a rank."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    lcp_lengths = _compute_lcp_lengths(
        text, starts[same_length], starts[same_length + 1], lengths[same_length]
    )
    is_new = np.ones(len(lms_order), bool)
    is_new[same_length + 1] = lcp_lengths < lengths[same_length]
    ranks = np.empty(len(lms_order), np.min_scalar_type(is_new.sum()))
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks


def _compute_lcp_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_lengths: np.ndarray | None = None,
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions, capped at ``max_lengths``."""
    lengths = np.zeros(len(left), np.intp)
    matching, depth = np.arange(len(left)), 0
    while len(matching):
        shifted = text[depth:]
        matching = matching[
            shifted.take(left.take(matching)) == shifted.take(right.take(matching))
        ]
        depth += 1
        lengths[matching] = depth
        if max_lengths is not None:
            matching = matching[max_lengths.take(matching) > depth]
    return lengths
