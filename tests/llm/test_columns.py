"""Tests for name collisions between passthrough columns and an operator's own columns."""

import pytest

from indexwake.llm import jobs, order_minhash, simhash
from indexwake.llm.byte_bpe import ByteBpeTokenizer
from indexwake.llm.documents import read_table
from indexwake.llm.host_rules import judge_documents
from indexwake.llm.text_statistics import text_statistics
from indexwake.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import COLLIDING_COLUMNS, row_multiset


def encode(docs, keep):
    return ByteBpeTokenizer(resolve_tokenizer_path(jobs.BYTE_RANKS)).encode(docs, keep)


def round_trip(docs, keep):
    return ByteBpeTokenizer(resolve_tokenizer_path(jobs.BYTE_RANKS)).round_trip(
        docs, keep
    )


def decode(docs, keep):
    return ByteBpeTokenizer(resolve_tokenizer_path(jobs.BYTE_RANKS)).decode(
        encode(docs, keep), keep
    )


@pytest.mark.parametrize(
    "operator, replaced",
    [
        (order_minhash.fingerprint_documents, {"fingerprint"}),
        (simhash.fingerprint_documents, {"fingerprint"}),
        (text_statistics, {"n_words"}),
        (judge_documents, {"host", "n_words", "kept"}),
        (encode, {"ids"}),
        (decode, {"ids", "decoded"}),
        (round_trip, {"ids", "decoded"}),
    ],
)
def test_outputs_overwrite_colliding_columns_and_preserve_others(
    spark, odd_corpus, operator, replaced
):
    docs = read_table(spark, odd_corpus)
    result_df = operator(docs, keep=docs.columns)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert row_multiset(result_df, "doc_id", "text", "source") == row_multiset(
        docs, "doc_id", "text", "source"
    )
    row = result_df.first()
    assert {name for name in COLLIDING_COLUMNS if row[name] != "mine"} == replaced
    assert operator(docs.limit(0), keep=docs.columns).isEmpty()
