import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexwake.llm import anchoring, jobs
from indexwake.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from indexwake.llm.substring_dedup import _find_repeated_runs, remove_repeats
from tests.llm.corpus import row_multiset, make_documents, generate_text, read_texts


def reference_substring_dedup(
    texts: list[str], window_size: int
) -> list[tuple[np.ndarray, bytes]]:
    """Return a mask of the removed bytes and the remaining bytes for each text."""
    texts = [text.encode() for text in texts]
    windows = [
        [text[pos : pos + window_size] for pos in range(len(text) - window_size + 1)]
        for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for text, doc_windows in zip(texts, windows):
        removed_mask = np.zeros(len(text), bool)
        for pos in (
            pos for pos, window in enumerate(doc_windows) if window_counts[window] > 1
        ):
            removed_mask[pos : pos + window_size] = True
        results.append(
            (removed_mask, np.frombuffer(text, np.uint8)[~removed_mask].tobytes())
        )
    return results


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
def test_suffix_array_and_lcp_match_naive_sort(symbols, repeats):
    symbols = [*symbols * repeats, 0]
    text = np.array(symbols, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )
    predecessors, plcp = compute_permuted_lcp(text, suffix_array)
    assert predecessors[suffix_array[1:]].tolist() == suffix_array[:-1].tolist()
    for pos in suffix_array[1:]:
        assert plcp[pos] == len(
            os.path.commonprefix([symbols[pos:], symbols[predecessors[pos] :]])
        )


def test_segments_cover_every_window_once_and_equal_windows_share_an_anchor(
    monkeypatch,
):
    monkeypatch.setattr(anchoring, "_WINDOWS_PER_STEP", 50)
    texts = [
        text.encode()
        for text in (
            generate_text(1),
            "",
            "ab" * 200,
            "short",
            generate_text(2) + generate_text(1),
        )
    ]
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    covered_positions, anchor_by_window = [], {}
    for anchor, start, n_windows in zip(
        *anchoring.split_into_segments(data, offsets, 30, 11)
    ):
        for pos in range(start, start + n_windows):
            covered_positions.append(pos)
            assert anchor_by_window.setdefault(data[pos : pos + 30], anchor) == anchor
    assert covered_positions == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - 29)
    ]


@pytest.mark.parametrize("corpus", ["odd_corpus", "tiny_market"])
def test_substring_dedup_matches_reference(spark, corpus, request):
    corpus_dir = request.getfixturevalue(corpus)
    doc_ids, texts = zip(*read_texts(corpus_dir))
    expected = Counter()
    for doc_id, (removed_mask, remaining) in zip(
        doc_ids, reference_substring_dedup(texts, 200)
    ):
        n_spans = np.count_nonzero(np.diff(removed_mask, prepend=False) & removed_mask)
        expected[
            doc_id,
            len(removed_mask),
            removed_mask.sum(),
            n_spans,
            sha256(remaining).hexdigest(),
        ] += 1
    assert row_multiset(jobs.repeated_substring_removal(spark, corpus_dir)) == expected


def test_handles_skewed_anchors_overlaps_and_boundary_lengths(spark):
    rng = random.Random(0)
    passage = "a passage that a great many texts have"

    def generate_noise(length):
        return "".join(rng.choices("xy", k=length))

    texts = [generate_noise(12) + passage + generate_noise(12) for _ in range(80)]
    texts += [
        "z" * 40,
        "q" * 41,
        "abc" * 14,
        "uvw" * 15,
        generate_text(1)[:39],
        generate_text(1)[:39],
    ]
    texts += ["0123456789" * 3, "ABCDEFGHIJ" * 3, "0123456789" * 3 + "ABCDEFGHIJ" * 3]
    actual_df = remove_repeats(
        make_documents(spark, texts), min_bytes=40, shard_bytes=300
    )
    expected = [remaining for _, remaining in reference_substring_dedup(texts, 40)]
    assert row_multiset(actual_df, "document.doc_id", "kept") == Counter(
        enumerate(expected)
    )


def test_duplicates_with_skewed_anchors_yield_one_run_per_segment(spark):
    passage = generate_text(1)[:120]
    texts = [passage] * 20 + [
        f"{passage[:pos]}#{passage[pos + 1 :]}" for pos in range(120)
    ]
    docs_df = make_documents(spark, texts).selectExpr(
        "doc_id major", "0L minor", "binary(text) text"
    )
    runs_df = _find_repeated_runs(
        docs_df, window=40, anchor_lengths=[13, 35, 40], shard_bytes=300
    )
    data = passage.encode()
    _, starts, n_windows = anchoring.split_into_segments(
        data, np.array([0, len(data)]), 40, 13
    )
    expected = dict.fromkeys(
        zip(starts.tolist(), (starts + n_windows - 1).tolist()), 20
    )
    assert row_multiset(runs_df.filter("major < 20"), "first", "last") == Counter(
        expected
    )
