"""Byte-level BPE tokenization using a SentencePiece model built from a token rank file.

SentencePiece merges the adjacent pair with the highest score, while a rank file merges the pair
with the lowest rank. Mapping each byte to one printable character and scoring each piece by its
negative rank makes the two equivalent, so no training is needed.
"""

import base64
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from indexwake.llm.batches import map_texts, cache_per_worker
from indexwake.llm.pre_tokens import PreTokenizer
from indexwake.llm.tokenization import ID_TYPE, pack_ids
from indexwake.sources.files import Location

# The split pattern of the public 50k rank files. Tokens never cross a match boundary.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Printable ASCII maps to itself, and every other byte is offset by 256 code points.
_BYTE_TO_CHAR = {
    byte: byte if 0x21 <= byte <= 0x7E else byte + 0x100 for byte in range(256)
}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# SentencePiece requires a piece for unknown input. No bytes map to this one.
_UNKNOWN_PIECE = "\N{REPLACEMENT CHARACTER}"


class ByteBpeTokenizer:
    """Encodes and decodes columns. Ids are packed as little-endian unsigned 32-bit integers.

    There are no special tokens. Null or empty text encodes to no ids, and null or empty ids decode
    to empty bytes. Invalid UTF-8 is read as U+FFFD. An out-of-vocabulary id fails the job. Each
    input row, including duplicates, produces one output row without truncation, and empty input
    produces empty output. Result columns replace passthrough columns of the same name.
    """

    def __init__(self, ranks_file: Location, split_pattern: str = PRE_TOKEN_PATTERN):
        self.model = serialize_model(read_ranks(ranks_file))
        self.pre_token = split_pattern

    def encode(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and the token ``ids`` of each row's text."""
        return map_texts(docs, lambda texts: [self._encoded(texts)], "ids binary", keep)

    def decode(
        self, encoded: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns and the ``decoded`` bytes of each row's ``ids``."""
        return map_texts(
            encoded,
            lambda ids: [self._decoded(ids)],
            "decoded binary",
            keep,
            "nvl(ids, X'')",
        )

    def round_trip(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode` in one pass, returning both results."""

        def encode_and_decode(texts: list[bytes]) -> list[list[bytes]]:
            ids = self._encoded(texts)
            return [ids, self._decoded(ids)]

        return map_texts(docs, encode_and_decode, "ids binary, decoded binary", keep)

    def _encoded(self, texts: list[bytes]) -> list[bytes]:
        return list(map(self._codec().encode, texts))

    def _decoded(self, ids: list[bytes]) -> list[bytes]:
        return list(map(self._codec().decode, ids))

    def _codec(self) -> "Codec":
        return cache_per_worker(
            (self.model, self.pre_token), lambda: Codec(self.model, self.pre_token)
        )


class PreTokenCache(dict):
    """A bounded cache of packed ids by pre-token, populated on first access."""

    CAPACITY, LONGEST_WORD, WORDS_PER_JOIN = 600_000, 32, 1 << 16

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) >= self.CAPACITY:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(self.CAPACITY // 4):
                self.popitem()
        if len(word) <= self.LONGEST_WORD:
            self[word] = ids
        return ids

    def joined(self, words: Sequence[str]) -> bytes:
        """Return the concatenated packed ids of ``words``."""
        if len(words) <= self.WORDS_PER_JOIN:
            return b"".join(map(self.__getitem__, words))
        # Join in chunks, since bytes.join needs 80 bytes of temporary memory per word.
        starts = range(0, len(words), self.WORDS_PER_JOIN)
        return b"".join(
            self.joined(words[start : start + self.WORDS_PER_JOIN]) for start in starts
        )


class Codec:
    """Encodes and decodes individual texts with a loaded model."""

    def __init__(self, model: bytes, split_pattern: str):
        self._model = SentencePieceProcessor(model_proto=model)
        self._split = PreTokenizer(split_pattern).split
        self._memo = PreTokenCache(self._encode_pre_token)
        pieces = self._model.id_to_piece(list(range(self._model.unk_id())))
        self._ranks = {piece: rank for rank, piece in enumerate(pieces)}
        tokens = [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
        self._tokens = pa.array(tokens, pa.binary())

    def encode(self, text: bytes) -> bytes:
        """Encode a text as packed ids."""
        return self._memo.joined(self._split(text.decode(errors="replace")))

    def decode(self, ids: bytes) -> bytes:
        """Decode packed ids to bytes."""
        tokens = self._tokens.take(np.frombuffer(ids, ID_TYPE))
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def _encode_pre_token(self, pre_token: str) -> bytes:
        piece = pre_token.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
        # A pre-token in the vocabulary encodes as one token, even if no merges produce it.
        return pack_ids(
            [self._ranks[piece]] if piece in self._ranks else self._model.encode(piece)
        )


def read_ranks(ranks_file: Location) -> list[bytes]:
    """Read a file of ``<base64 token> <rank>`` lines and return the tokens in rank order."""
    lines = filter(None, map(bytes.split, Path(ranks_file).read_bytes().splitlines()))
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(
            f"The ranks in {ranks_file} must count up from zero without gaps"
        )
    if len({token for token in tokens.values() if len(token) == 1}) < 256:
        raise ValueError(f"{ranks_file} must have a token for every single byte")
    return [tokens[rank] for rank in range(len(tokens))]


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize a SentencePiece BPE model in which each token's id is its index in ``tokens``.

    Field numbers and enum values come from SentencePiece's ``ModelProto`` message.
    """
    normal, unknown, bpe = 1, 2, 2

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, piece_type),
        )

    pieces = [
        encode_piece(
            token.decode("latin-1").translate(_BYTE_TO_CHAR), float(-rank), normal
        )
        for rank, token in enumerate(tokens)
    ]
    trainer = _encode_field(3, bpe) + _encode_field(4, len(tokens) + 1)
    # No dummy prefix, and whitespace is neither collapsed nor escaped.
    normalizer = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    specs = [_encode_field(2, trainer), _encode_field(3, normalizer)]
    return b"".join([*pieces, encode_piece(_UNKNOWN_PIECE, 0.0, unknown), *specs])


def _encode_field(number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
