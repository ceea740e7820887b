"""Tests for tokenization, packing and token storage, using the tokenizers library as reference."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from indexwake.errors import DataQualityError
from indexwake.llm import jobs, word_table
from indexwake.llm.documents import read_table
from indexwake.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from indexwake.llm.range_coder import MAX_ID, decode_block, encode_block
from indexwake.llm.token_files import read_token_files, write_token_files
from indexwake.llm.tokenization import (
    DocumentTokenizer,
    pack_ids,
    resolve_tokenizer_path,
)
from tests.llm.corpus import row_multiset, make_documents, generate_text, read_texts

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\x0b\x1c\xa0́̌'.,!7JÉßİΣ×", "'s", "The", "<|endoftext|>"]
)


@cache
def library(name: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@cache
def tokenizer(name: str = jobs.WORD_TOKENIZER) -> DocumentTokenizer:
    return DocumentTokenizer.from_file(resolve_tokenizer_path(name), end_id=2)


def reference_token_ids(
    text: str, end_id: int = 2, name: str = jobs.WORD_TOKENIZER
) -> list[int]:
    return [*library(name).encode(text, add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(max_codepoint=0x17F)).map("".join)
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    actual = tokenizer(name).load()([text.encode() for text in texts])
    assert actual == [pack_ids(reference_token_ids(text, name=name)) for text in texts]


@pytest.mark.parametrize("capacity", [4, 100, 10_000])
def test_word_table_handles_chunk_boundaries_and_overflow(monkeypatch, capacity):
    monkeypatch.setattr(word_table, "_STEP_BYTES", 100)
    similar_words = [
        b"a" * length + end for length in range(20, 28) for end in (b"", b"\0", b"b")
    ]
    texts = [
        b"",
        generate_text(1, 2000).encode(),
        b" " * 300,
        b"\n".join(similar_words * 2),
        b"",
    ]
    encode_calls = Counter()
    table = word_table.WordTable(
        lambda word: encode_calls.update([word]) or word + b"|", capacity
    )
    assert table.encode(texts) == [
        b"".join(word + b"|" for word in t.split()) for t in texts
    ]
    assert (encode_calls[b"an"] == 1) == (capacity == 10_000)


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(length=10, limit=2)

    def place_piece(length):
        closed = packer.place(Piece(0, 0, length, length, b""))
        return [[piece.length for piece in window.pieces] for window in closed]

    assert [place_piece(length) for length in (5, 7, 2, 6, 4)] == [
        [],
        [],
        [],
        [[7, 2]],
        [[6, 4]],
    ]


@pytest.mark.parametrize("corpus", ["odd_corpus", "tiny_market"])
def test_packs_every_token_once_with_bounded_padding(spark, corpus, request):
    corpus_dir = request.getfixturevalue(corpus)
    pieces = jobs.packed_pieces(spark, corpus_dir).collect()

    expected = Counter()
    for doc_id, text in read_texts(corpus_dir):
        ids = reference_token_ids(text)
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected[
                doc_id, start, len(chunk), zlib.crc32(pack_ids(chunk)), len(ids)
            ] += 1
    assert Counter(piece[:5] for piece in pieces) == expected

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 4096 + 1


def reference_packing(
    pieces: list[tuple], length: int, max_open: int
) -> tuple[list, list]:
    """Pack (size, id) pieces by best fit and return the closed and open windows.

    Open windows are ordered from least to most recently used.
    """
    closed_windows, open_windows = [], []

    def count_tokens(window: list) -> int:
        return sum(size for size, _ in window)

    for piece in pieces:
        candidates = [
            window
            for window in open_windows
            if count_tokens(window) + piece[0] <= length
        ]
        best_fit = max(candidates, key=count_tokens, default=[])
        open_windows = [window for window in open_windows if window is not best_fit]
        if count_tokens(best_fit) + piece[0] == length:
            closed_windows.append([*best_fit, piece])
            continue
        if len(open_windows) == max_open:
            closed_windows.append(max(open_windows, key=count_tokens))
            open_windows.remove(closed_windows[-1])
        open_windows.append([*best_fit, piece])
    return closed_windows, open_windows


def test_packing_tie_breaks_and_leftover_merge_match_reference(spark):
    docs = spark.range(100, 400, numPartitions=3).selectExpr(
        "id AS doc_id", "repeat('a ', int(id * id % 17 % 10)) AS text"
    )
    pieces = [(1 + doc_id * doc_id % 17 % 10, doc_id) for doc_id in range(100, 400)]
    sequences, leftovers = [], []
    for start in range(0, 300, 100):
        closed_windows, open_windows = reference_packing(
            pieces[start : start + 100], 16, 3
        )
        sequences += closed_windows
        leftovers += [piece for window in open_windows for piece in window]
    leftovers.sort(key=lambda piece: (-piece[0], piece[1]))
    sequences += sum(reference_packing(leftovers, 16, 24), [])

    actual = defaultdict(list)
    for row in (
        pack_documents(docs, tokenizer(), 16, open_windows=3)
        .orderBy("offset")
        .collect()
    ):
        actual[row.sequence_id].append((row.length, row.doc_id))
    assert sorted(actual.values()) == sorted(sequences)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    texts = ["the " * 6, "cat " * 3, "a " * 5, "dog"]
    pieces = pack_documents(make_documents(spark, texts), tokenizer(), length=8)
    assert row_multiset(
        assemble_sequences(pieces, length=8, pad_id=300), "n_tokens", "ids"
    ) == {
        (7, pack_ids([*reference_token_ids(texts[0]), 300])): 1,
        (8, pack_ids(reference_token_ids(texts[2]) + reference_token_ids(texts[3]))): 1,
        (4, pack_ids(reference_token_ids(texts[1]))): 1,
    }


@pytest.mark.parametrize(
    "size, largest", [(0, 0), (1, 0), (513, 1), (5000, MAX_ID), (70_001, 300)]
)
def test_block_round_trip_is_lossless(size, largest):
    ids = np.random.default_rng(size).integers(0, largest + 1, size).astype("<u4")
    ids[size // 2 : 3 * size // 4] = largest
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_range_coder_compresses_patterns_of_each_context_order():
    def bits_per_id(ids):
        block = encode_block(np.array(ids, "<u4"))
        assert decode_block(block).tolist() == list(ids)
        return 8 * len(block) / len(ids)

    second_order_ids = [1, 2]
    while len(second_order_ids) < 100_000:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 31)
    assert bits_per_id(np.random.default_rng(0).choice([5, 40_000], 100_000)) < 1.4
    assert bits_per_id(np.arange(100_000) * 7 % 1009) < 1
    assert bits_per_id(second_order_ids) < 1


def test_decode_detects_corruption_at_any_offset():
    # Deliberately corrupt the block at each offset by truncating it or flipping a bit.
    block = encode_block(np.arange(40, dtype="<u4"))
    for pos in range(len(block)):
        for corrupted in (
            block[:pos],
            block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :],
        ):
            with pytest.raises(DataQualityError):
                decode_block(corrupted)


def assert_stored_in_order(rows):
    rows = sorted(rows, key=lambda row: row.start)
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    sort_keys = [-np.inf if row.doc_id is None else row.doc_id for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_token_files_round_trip_in_doc_id_order(spark, tiny_market):
    rows = jobs.token_file_round_trip(spark, tiny_market).collect()
    assert_stored_in_order(rows)
    assert {row.doc_id: row.ids_crc32 for row in rows} == {
        doc_id: zlib.crc32(pack_ids(reference_token_ids(text, 1)))
        for doc_id, text in read_texts(tiny_market)
    }


def test_edge_case_documents_round_trip_with_small_blocks(
    strained, odd_corpus, tmp_path
):
    write_token_files(
        read_table(strained, odd_corpus), tmp_path / "ids", tokenizer(), 2000
    )
    rows = read_token_files(strained, tmp_path / "ids").collect()
    assert_stored_in_order(rows)
    expected = [
        (doc_id, pack_ids(reference_token_ids(text)))
        for doc_id, text in read_texts(odd_corpus)
    ]
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(expected)


def test_duplicate_doc_ids_are_ordered_by_text_hash(spark, tmp_path):
    texts = [generate_text(seed, 5) for seed in range(8)]
    docs = make_documents(spark, texts).selectExpr("1 AS doc_id", "text")
    write_token_files(docs, tmp_path / "ids", tokenizer())
    texts.sort(key=lambda text: int.from_bytes(xxh64_digest(text, 42), signed=True))
    rows = read_token_files(spark, tmp_path / "ids").orderBy("start").collect()
    assert [row.ids for row in rows] == [
        pack_ids(reference_token_ids(text)) for text in texts
    ]
