import random
import string
from collections import Counter
from itertools import combinations

import pytest
import regex
from xxhash import xxh64_intdigest

from indexwake.llm.documents import read_table
from indexwake.llm.order_minhash import (
    CHARACTER_PATTERN,
    SUBWORD_PATTERN,
    WORD_PATTERN,
    fingerprint_documents,
    fingerprint_similarity,
    order_minhash,
)
from tests.llm.corpus import row_multiset, generate_text, read_texts


def compute_similarities(spark, pairs, **options) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = pairs_df.selectExpr(
        *[f"{order_minhash(column, **options)} AS {column}" for column in "ab"]
    )
    return [
        row[0]
        for row in fingerprints_df.selectExpr(
            fingerprint_similarity("a", "b")
        ).collect()
    ]


def reference_collision_probability(left_text: str, right_text: str) -> float:
    """Return the fraction of word-occurrence pairs that appear in both texts in the same order."""

    def index_occurrences(text):
        counts, positions = Counter(), {}
        for pos, word in enumerate(text.split()):
            counts[word] += 1
            positions[word, counts[word]] = pos
        return positions

    left = index_occurrences(left_text)
    right = index_occurrences(right_text)
    shared_pairs = combinations(left.keys() & right.keys(), 2)
    n_concordant = sum(
        (left[a] < left[b]) == (right[a] < right[b]) for a, b in shared_pairs
    )
    return 2 * n_concordant / len(left | right) / (len(left | right) - 1)


def xxhash64_longs(*values: int) -> int:
    """Compute Spark's ``xxhash64`` over long values."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value.to_bytes(8, "little"), state)
    return state


def reference_order_minhash(text: str) -> list[list[int]]:
    """Return the two smallest k-mer occurrence hashes, in text order, for each of 64 permutations."""
    token_hashes = [
        xxh64_intdigest(token, 42) for token in regex.findall(SUBWORD_PATTERN, text)
    ]
    counts, kmer_hashes = Counter(), []
    for pos in range(max(len(token_hashes) - 1, 1)):
        kmer = xxhash64_longs(*token_hashes[pos : pos + 2]) >> 28 << 28
        repeat_hash = xxh64_intdigest(
            counts[kmer].to_bytes(4, "little"), xxhash64_longs(kmer)
        )
        kmer_hashes.append((repeat_hash if counts[kmer] else kmer) >> 28)
        counts[kmer] += 1

    def select_min_hashes(origin: int) -> list[int]:
        order = sorted(
            range(len(kmer_hashes)), key=lambda pos: (kmer_hashes[pos] - origin) % 2**36
        )
        return [kmer_hashes[pos] >> 1 for pos in sorted(order[:2])]

    return [select_min_hashes((entry - 32) << 30) for entry in range(64)]


def test_fingerprints_match_reference(spark, odd_corpus):
    reference_rows = [
        (doc_id, reference_order_minhash(text))
        for doc_id, text in read_texts(odd_corpus)
    ]
    expected_df = spark.createDataFrame(
        reference_rows, "doc_id long, tuples array<array<long>>"
    ).selectExpr("doc_id", "string(transform(tuples, own -> hash(own)))")
    actual_df = fingerprint_documents(read_table(spark, odd_corpus))
    assert row_multiset(
        actual_df.selectExpr("doc_id", "string(fingerprint)")
    ) == row_multiset(expected_df)


def test_similarity_separates_single_edits_from_unrelated_texts_across_scripts(spark):
    rng = random.Random(0)
    chinese = list(map(chr, range(0x4E00, 0x5A00)))
    thai = list(map(chr, range(0x0E01, 0x0E3B)))
    alphabets = [chinese, thai, string.ascii_lowercase, "ACGT", string.digits]
    texts, unrelated = (
        ["".join(rng.choices(alphabet, k=2000)) for alphabet in alphabets]
        for _ in range(2)
    )
    with_substitution = [text[:1000] + "x" + text[1001:] for text in texts]
    with_insertion = [text[:300] + text[299:] for text in texts]
    assert (
        min(
            compute_similarities(
                spark, list(zip(texts, with_substitution)), entries=256
            )
        )
        > 0.9
    )
    assert (
        min(compute_similarities(spark, list(zip(texts, with_insertion)), entries=256))
        > 0.85
    )
    assert max(compute_similarities(spark, list(zip(texts, unrelated)))) < 0.2

    sentence = "the quick brown fox jumps over the lazy dog"
    pairs = [
        (sentence, sentence.replace("jumps", "bumps")),
        (generate_text(1, 500), generate_text(2, 500)),
    ]
    edited_similarity, unrelated_similarity = compute_similarities(spark, pairs)
    assert edited_similarity > 0.1 > unrelated_similarity


def test_similarity_approximates_exact_collision_probability(spark):
    words = [f"w{i}" for i in range(1000)]
    text = " ".join(words)
    pairs = [
        (text, text),
        (text, " ".join(reversed(words))),
        (text, " ".join(words[500:] + words[:500])),
        (text, " ".join(words[:700])),
        ("x " * 1000, "x " * 500),
        ("x " * 500 + "y " * 500, "y " * 500 + "x " * 500),
    ]
    expected = [reference_collision_probability(*pair) for pair in pairs]
    actual = compute_similarities(spark, pairs, k=1, entries=1000, token=WORD_PATTERN)
    assert actual == pytest.approx(expected, abs=0.07)


@pytest.mark.parametrize(
    "options",
    [
        {"token": WORD_PATTERN, "k": 5},
        {"token": CHARACTER_PATTERN, "k": 20, "tuple_size": 3},
    ],
)
def test_similarity_decreases_with_edit_count(spark, options):
    words = generate_text(0, 1000).split()

    def apply_edits(n_edits):
        edit_positions = set(random.Random(1).sample(range(len(words)), n_edits))
        return " ".join(
            "EDIT" if pos in edit_positions else word for pos, word in enumerate(words)
        )

    scores = compute_similarities(
        spark, [(apply_edits(0), apply_edits(n)) for n in (0, 15, 60, 600)], **options
    )
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] == 0


def test_fingerprints_match_for_identical_words_and_differ_for_unrelated_texts(
    spark, odd_corpus
):
    docs_df = read_table(spark, odd_corpus)
    fingerprints_df = fingerprint_documents(
        docs_df, keep=docs_df.columns, token=WORD_PATTERN, k=5
    )
    rows = fingerprints_df.collect()
    assert len(rows) == len(read_texts(odd_corpus))
    pairs = {
        (tuple((row.text or "").encode().split()), tuple(row.fingerprint))
        for row in rows
    }
    assert len(pairs) == len(dict(pairs))
    # Only near-duplicates, which have a common prefix in this corpus, may share a fingerprint.
    prefixes = {(fingerprint, words[:10]) for words, fingerprint in pairs}
    assert len(prefixes) == len(dict(prefixes))

    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
