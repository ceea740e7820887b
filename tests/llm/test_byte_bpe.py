from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from indexwake.llm import jobs
from indexwake.llm.byte_bpe import (
    PRE_TOKEN_PATTERN,
    ByteBpeTokenizer,
    Codec,
    PreTokenCache,
    read_ranks,
    serialize_model,
)
from indexwake.llm.tokenization import pack_ids, resolve_tokenizer_path
from tests.llm.corpus import row_multiset, make_documents, read_texts

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0▁　'.0", "'s", "'ll", "aa", "the", "😀", "漢"]
)


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(resolve_tokenizer_path(jobs.BYTE_RANKS))


@pytest.fixture(scope="module")
def codec(tokens):
    return Codec(serialize_model(tokens), PRE_TOKEN_PATTERN)


@pytest.fixture(scope="module")
def library(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join))
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, library, text):
    ids = codec.encode(text.encode())
    assert ids == pack_ids(library.encode_ordinary(text))
    assert codec.decode(ids) == text.encode()


def test_tokenization_matches_tiktoken_for_every_code_point(codec, library):
    for start in range(0, 0x110000, 0x800):
        if start != 0xD800:
            text = "".join(
                f"{c}'s{c}e {c}1 " for c in map(chr, range(start, start + 0x800))
            )
            ids_match = codec.encode(text.encode()) == pack_ids(
                library.encode_ordinary(text)
            )
            assert ids_match, f"from U+{start:04X}"


@pytest.mark.parametrize("corpus", ["odd_corpus", "tiny_market"])
def test_documents_match_tiktoken_and_round_trip(spark, library, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    expected = Counter()
    for doc_id, text in read_texts(data_dir):
        ids = library.encode_ordinary(text)
        digests = (sha256(data).hexdigest() for data in (pack_ids(ids), text.encode()))
        expected[doc_id, len(ids), *digests] += 1
    assert row_multiset(jobs.byte_bpe_round_trip(spark, data_dir)) == expected


def test_encode_and_decode_round_trip_as_separate_steps(spark):
    tokenizer = ByteBpeTokenizer(resolve_tokenizer_path(jobs.BYTE_RANKS))
    decoded_df = tokenizer.decode(
        tokenizer.encode(make_documents(spark, ["Grüße  aus\nKöln", None]))
    )
    assert row_multiset(decoded_df) == {
        (0, "Grüße  aus\nKöln".encode()): 1,
        (1, b""): 1,
    }


def test_token_unreachable_by_merges_only_matches_whole_pre_token():
    codec = Codec(
        serialize_model([*(bytes([byte]) for byte in range(256)), b"abc"]),
        PRE_TOKEN_PATTERN,
    )
    assert codec.encode(b"abc") == pack_ids([256])
    assert codec.encode(b"abcd") == pack_ids(b"abcd")


def test_pre_token_cache_does_not_exceed_capacity(monkeypatch):
    monkeypatch.setattr(PreTokenCache, "CAPACITY", 8)
    monkeypatch.setattr(PreTokenCache, "WORDS_PER_JOIN", 30)
    cache = PreTokenCache(str.encode)
    words = [f"w{i}" for i in range(100)]
    assert cache.joined(words) == "".join(words).encode()
    assert len(cache) <= 8
