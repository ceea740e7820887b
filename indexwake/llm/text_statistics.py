"""Exact word, character, line and repetition counts for each text."""

import string
from collections import Counter
from collections.abc import Sequence
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame

from indexwake.llm.batches import map_texts

REPEAT_WINDOW = 8

# Each character class is defined by the UTF-8 leading bytes of its characters.
_UTF8_LEADING_BYTES = bytes(byte for byte in range(256) if byte & 0xC0 != 0x80)
_CHARACTER_CLASSES = {
    "word_chars": _UTF8_LEADING_BYTES.translate(None, string.whitespace.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_sentence_marks": b".!?",
}

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def text_statistics(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and ``COUNT_COLUMNS``, with zero counts for null or empty texts.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words``
    counts the words covered by any 8-gram repeated within the text, including its first occurrence.
    """
    return map_texts(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        keep,
    )


def _compute_text_counts(texts: list[bytes]) -> np.ndarray:
    class_masks = np.zeros((len(_CHARACTER_CLASSES), 256), np.int64)
    for mask, class_bytes in zip(class_masks, _CHARACTER_CLASSES.values()):
        mask[list(class_bytes)] = 1

    counts = np.empty((len(COUNT_COLUMNS), len(texts)), np.int64)
    for text_index, text in enumerate(texts):
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts[:, text_index] = (
            len(words),
            len(set(words)),
            _count_repeated_words(words),
            len(lines),
            len(lines) - len(set(lines)),
            *class_masks @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
        )
    return counts


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words in repeated n-grams, finding candidates by hash and verifying them exactly."""
    ngrams = zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0

    def get_ngram(start: int) -> tuple[bytes, ...]:
        return tuple(words[start : start + REPEAT_WINDOW])

    candidate_starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    ngram_counts = Counter(map(get_ngram, candidate_starts))
    starts = [start for start in candidate_starts if ngram_counts[get_ngram(start)] > 1]
    return int(np.minimum(np.diff([*starts, len(words)]), REPEAT_WINDOW).sum())
