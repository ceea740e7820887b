import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from indexwake.llm import jobs
from indexwake.llm.documents import read_table
from indexwake.llm.gray_index import find_hamming_edges
from indexwake.llm.simhash import drop_near_duplicates
from tests.llm.corpus import row_multiset, read_texts


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_groups(fingerprints, max_distance: int) -> dict:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def reference_simhash_groups(corpus_dir: str) -> list[tuple]:
    rows = [
        (doc_id, reference_simhash(text)) for doc_id, text in read_texts(corpus_dir)
    ]
    components = brute_force_groups({fingerprint for _, fingerprint in rows}, 2)

    def get_min_doc_id(fingerprint):
        return min(
            (i for i, fp in rows if fp in components[fingerprint] and i is not None),
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    ]


@pytest.mark.parametrize("corpus", ["odd_corpus", "tiny_market"])
def test_components_match_brute_force(spark, corpus, request):
    corpus_dir = request.getfixturevalue(corpus)
    assert row_multiset(jobs.simhash_components(spark, corpus_dir)) == Counter(
        reference_simhash_groups(corpus_dir)
    )


@pytest.mark.parametrize("distance", [2, 5])
def test_preserves_connectivity_across_subtrees_of_oversized_block(strained, distance):
    rng = np.random.default_rng(distance)
    fingerprints = [0, 2**64 - 1, *rng.integers(0, 2**64, 4, np.uint64).tolist()]
    for _ in range(900):
        flips = rng.choice(64, rng.integers(1, distance + 3), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(min(len(fingerprints), 20))]
            ^ sum(1 << bit for bit in flips)
        )
    fingerprints = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())

    fingerprints_df = strained.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance).collect()
    assert reference_connected_components(fingerprints, edges) == brute_force_groups(
        fingerprints, distance
    )


def test_deduplication_keeps_one_unmodified_row_per_component(spark, odd_corpus):
    docs_df = read_table(spark, odd_corpus)
    deduplicated_rows = row_multiset(drop_near_duplicates(docs_df))
    assert deduplicated_rows <= row_multiset(docs_df)
    component_ids = {
        component_id for *_, component_id in reference_simhash_groups(odd_corpus)
    }
    # Two unrelated documents share doc_id 6000, and each represents a separate component.
    assert Counter(row[0] for row in deduplicated_rows.elements()) == Counter(
        [*component_ids, 6000]
    )
