"""Tokenize text with a ``tokenizers`` file and pack the ids as little-endian uint32 values."""

import json
import os
import re
import string
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

from tokenizers import Tokenizer

from indexwake.llm.batches import cache_per_worker
from indexwake.llm.word_table import WordTable
from indexwake.sources.files import Location

ID_TYPE = "<u4"
ID_BYTES = 4

Encoder = Callable[[list[bytes]], list[bytes]]

# Preprocessing used by tokenizers with an end-of-word suffix. It drops whitespace and uses no
# context across whitespace or from a letter to a following punctuation mark or digit.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# The steps above only lowercase and byte-encode each of these letters, and split off punctuation.
_LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_TRAILING_PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer definition, serialized with each task, and the end-of-document token id.

    No other special tokens are added, and special token strings in the input are encoded as plain
    text. Null or empty text yields only the end id. Invalid UTF-8 is decoded as U+FFFD.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: Location, end_id: int) -> Self:
        """Read a ``tokenizer.json``. The file does not need to exist on the executors."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def load(self) -> Encoder:
        """Return a function that encodes UTF-8 texts to packed ids, for use within a task."""
        encode = cache_per_worker(
            self.definition, lambda: _build_encoder(self.definition)
        )
        packed_end_id = pack_ids([self.end_id])
        return lambda texts: [ids + packed_end_id for ids in encode(texts)]


def resolve_tokenizer_path(name: str, folder: Location | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids for a binary column. Unpack with ``numpy.frombuffer(packed, ID_TYPE)``."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_encoder(definition: str) -> Encoder:
    """Build a cached word-level encoder if known to be equivalent, or else a full-text encoder."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        encoding = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_ids(encoding.ids)

    if not _supports_word_level_encoding(json.loads(definition)):
        return lambda texts: list(map(encode, texts))

    tokenize = tokenizer.model.tokenize
    byte_level_map = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter.lower())[0][0]
        for letter in filter(_LATIN_LETTERS.fullmatch, map(chr, range(256)))
    }
    encode_punctuation = lru_cache(1024)(encode)

    def encode_word(word: bytes) -> bytes:
        if word.isalpha():
            return pack_ids([token.id for token in tokenize(word.lower().decode())])
        stem = word.rstrip(_TRAILING_PUNCTUATION)
        if not _LATIN_LETTERS.fullmatch(letters := stem.decode(errors="replace")):
            return encode(word)
        ids = [token.id for token in tokenize(letters.translate(byte_level_map))]
        return pack_ids(ids) + encode_punctuation(word[len(stem) :])

    word_cache = WordTable(encode_word)
    return lambda texts: word_cache.encode(list(map(_normalize_case, texts)))


def _normalize_case(text: bytes) -> bytes:
    """Lowercase for more cache hits, unless combining accents could make the ids depend on case."""
    return text if b"\xcc" in text or b"\xcd" in text else text.lower()


def _supports_word_level_encoding(config: dict) -> bool:
    return (
        all(config[step] == expected for step, expected in _WORD_LEVEL_STEPS.items())
        and all(token["special"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )
