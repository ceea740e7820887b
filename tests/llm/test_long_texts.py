"""Tests for a single document that exceeds every operator's batch or chunk size."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from indexwake.llm import jobs
from indexwake.llm.documents import read_table
from indexwake.llm.order_minhash import fingerprint_documents
from indexwake.llm.tokenization import pack_ids
from tests.builders import index_rows_by
from tests.llm.corpus import generate_text, write_corpus
from tests.llm.test_tokens import reference_token_ids

PASSAGE = generate_text(0, 100)


@pytest.fixture(scope="module")
def text() -> str:
    return "\n".join([*(generate_text(seed, 1_000) for seed in range(1, 400)), PASSAGE])


@pytest.fixture(scope="module")
def folder(text, tmp_path_factory) -> str:
    rows = [(0, "short", None), (1, text, None), (2, PASSAGE, None), (3, "", None)]
    return write_corpus(tmp_path_factory.mktemp("long-corpus"), rows)


def test_long_text_round_trips_without_truncation(spark, folder, text):
    decoded_sha256 = index_rows_by(jobs.byte_bpe_round_trip(spark, folder), "doc_id")[
        1
    ].decoded_sha256
    assert len(text) > 2_000_000 and decoded_sha256 == sha256(text.encode()).hexdigest()
    stored_row = index_rows_by(jobs.token_file_round_trip(spark, folder), "doc_id")[1]
    assert stored_row.ids_crc32 == zlib.crc32(
        pack_ids(reference_token_ids(text, end_id=1))
    )


def test_removes_repeated_substring_at_end_of_long_text(spark, folder):
    row = index_rows_by(jobs.repeated_substring_removal(spark, folder), "doc_id")[1]
    assert (row.n_removed, row.n_spans) == (len(PASSAGE.encode()), 1)


def test_simhash_uses_all_shingles_of_long_text(spark, folder, text):
    words = text.split()
    shingles = map(" ".join, zip(words, words[1:], words[2:]))
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    expected = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    assert (
        index_rows_by(jobs.simhash_components(spark, folder), "doc_id")[1].fingerprint
        == f"{expected:016x}"
    )


def test_long_text_gets_word_count_quality_score_and_fingerprint(spark, folder, text):
    verdict = index_rows_by(jobs.host_quality_verdicts(spark, folder), "doc_id")[1]
    assert verdict.n_words == len(text.split()) and verdict.kept
    assert 0 < index_rows_by(jobs.quality_scores(spark, folder), "doc_id")[1].score < 1
    fingerprints = index_rows_by(
        fingerprint_documents(read_table(spark, folder)), "doc_id"
    )
    assert len(set(fingerprints[1].fingerprint)) == 64
