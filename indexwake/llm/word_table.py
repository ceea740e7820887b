"""Cache token ids by word, so that each distinct word is tokenized only once.

Lookups in a dict of millions of words are dominated by memory latency. This hash table uses flat,
fixed-size arrays and vectorizes the lookups for each 256 KiB chunk of text.
"""

import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

_STEP_BYTES = 1 << 18
_POOL_BYTES_PER_WORD = 32
_WHITESPACE_PATTERN = re.compile(rb"\s")

# A word's key is its bytes, each XORed with 0x20 (space), zero-padded to a fixed width.
_KEY_BYTES = 24
_KEY_DTYPE = f"V{_KEY_BYTES}"
_KEY_MASKS = (
    (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(_KEY_DTYPE).ravel()
)


class WordTable:
    """A hash table that encodes texts word by word, caching the results of ``encode_word``.

    Words are split at ASCII whitespace, and where one of ``!`` to ``?`` follows ``a`` to ``z``.
    Words longer than 24 bytes are not cached. The table is cleared when it is full.
    """

    def __init__(self, encode_word: Callable[[bytes], bytes], capacity: int = 1 << 21):
        self._encode_word = encode_word
        self._capacity = capacity
        self._start_afresh(capacity)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each text."""
        data = b" ".join(texts)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        packed, output_offsets = bytearray(), np.zeros(len(text_offsets), np.int64)
        start = 0
        while start < len(data):
            next_space = _WHITESPACE_PATTERN.search(data, start + _STEP_BYTES)
            stop = next_space.start() if next_space else len(data)
            word_starts, ids = self._look_up(data[start:stop])
            id_offsets = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1)
            output_offsets += id_offsets[
                np.searchsorted(word_starts, text_offsets - start)
            ]
            packed += memoryview(ids.buffers()[2])[: id_offsets[-1]]
            start = stop
        return [
            bytes(packed[begin:end]) for begin, end in pairwise(output_offsets.tolist())
        ]

    def _start_afresh(self, capacity: int) -> None:
        """Reset the table. Entry 0 is the empty-slot sentinel; its all-zero key matches no word."""
        self._slot_bits = (2 * capacity - 1).bit_length()
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        self._keys = np.zeros(capacity + 1, _KEY_DTYPE)
        self._offsets = np.zeros(capacity + 2, np.int32)
        self._pool, self._size = bytearray(), 1

    def _look_up(self, text: bytes) -> tuple[np.ndarray, pa.Array]:
        """Return each word's start offset and packed ids, encoding any cache misses."""
        starts, stops = _find_word_bounds(text)
        lengths = stops - starts
        lengths[lengths > _KEY_BYTES] = 0
        key_buffer = np.frombuffer(text + bytes(_KEY_BYTES), np.uint8) ^ ord(" ")
        keys = np.ndarray(len(text), _KEY_DTYPE, key_buffer, strides=1)[starts]
        keys.view(np.uint64)[:] &= _KEY_MASKS.take(lengths).view(np.uint64)

        is_full = self._size + len(keys) > len(self._keys)
        if is_full or len(self._pool) > _POOL_BYTES_PER_WORD * self._capacity:
            self._start_afresh(max(self._capacity, len(keys)))
        entries, _ = self._find(keys)

        misses = np.flatnonzero(entries == 0)
        new_words = {}
        spans = zip(starts[misses].tolist(), stops[misses].tolist())
        entries[misses] = [
            new_words.setdefault(text[i:j], self._size + len(new_words))
            for i, j in spans
        ]
        self._keys[entries[misses]] = keys[misses]
        self._add(list(map(self._encode_word, new_words)))

        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._pool)]
        return starts, pa.Array.from_buffers(pa.binary(), self._size, buffers).take(
            entries
        )

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's entry index (0 if missing) and the slot where linear probing ends."""
        a, b, c = _split_keys_to_uint64(keys)
        hashes = (
            a * 0xD6E8FEB86659FD93 + b * 0xBF58476D1CE4E5B9 + c * 0x94D049BB133111EB
        )
        hashes = (hashes ^ hashes >> 32) * 0x9E3779B97F4A7C15
        slots = (hashes >> (64 - self._slot_bits)).view(np.int64)
        entries = self._slots.take(slots)
        collisions = np.flatnonzero(self._is_other(entries, keys))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._slots)
            entries[collisions] = self._slots.take(slots[collisions])
            collisions = collisions[
                self._is_other(entries[collisions], keys.take(collisions))
            ]
        return entries, slots

    def _is_other(self, entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        differences = self._keys.take(entries).view(np.uint64) ^ keys.view(np.uint64)
        a, b, c = _split_keys_to_uint64(differences)
        return (a | b | c != 0) & (entries != 0)

    def _add(self, ids: list[bytes]) -> None:
        """Append the ids of new entries and assign their slots. Their keys must already be set."""
        pending = np.arange(self._size, self._size + len(ids))
        self._offsets[pending + 1] = len(self._pool) + np.cumsum(list(map(len, ids)))
        self._pool += b"".join(ids)
        self._size += len(ids)
        pending = pending[_split_keys_to_uint64(self._keys.take(pending))[0] != 0]
        while len(pending):
            _, slots = self._find(self._keys.take(pending))
            self._slots[slots] = pending
            pending = pending[self._slots[slots] != pending]


def _find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(b" " + text + b" ", np.uint8)

    def in_range(first: str, last: str) -> np.ndarray:
        return codes - ord(first) <= ord(last) - ord(first)

    is_word = ~(in_range("\t", "\r") | in_range(" ", " "))
    is_boundary = in_range("a", "z")[:-1] & in_range("!", "?")[1:]
    starts = np.flatnonzero((is_word[1:] > is_word[:-1]) | is_boundary)
    return starts, np.flatnonzero((is_word[1:] < is_word[:-1]) | is_boundary)


def _split_keys_to_uint64(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64).reshape(-1, 3).T
