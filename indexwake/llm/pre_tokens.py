"""Regex pre-tokenization using tiktoken's definitions of letters, numbers and whitespace.

Libraries support different Unicode versions, so one may classify a recently added character as a
letter while another does not. Token ids must not depend on that difference.
"""

import sys
from array import array
from itertools import chain

import regex
import tiktoken

# The character classes used by split patterns, each with a placeholder that has always belonged to
# it, plus a placeholder that will never belong to any of them.
_PLACEHOLDER_CHARS = {r"\p{L}": "\u4e00", r"\p{N}": "\u0660", r"\s": "\u3000"}
_UNCLASSIFIED_PLACEHOLDER = "\uffff"


class PreTokenizer:
    """Splits text, matching on placeholders where regex and tiktoken character classes differ."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._stand_ins = _stand_ins()
        self._disputed = frozenset(map(chr, self._stand_ins))

    def split(self, text: str) -> list[str]:
        """Return all matches of the pattern in ``text``."""
        if text.isascii() or self._disputed.isdisjoint(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(text.translate(self._stand_ins))
        return [text[match.start() : match.end()] for match in matches]


def _stand_ins() -> dict[int, str]:
    """Map characters that regex and tiktoken classify differently to placeholders.

    tiktoken encodes only what its pattern matches, so encoding all characters enumerates a class.
    """
    code_points = chain(range(0xD800), range(0xE000, sys.maxunicode + 1))
    all_chars = array("I", code_points).tobytes().decode("utf-32")
    ranks = {bytes([byte]): byte for byte in range(256)}
    exclusions, inclusions = {}, {}
    for char_class, placeholder in _PLACEHOLDER_CHARS.items():
        encoding = tiktoken.Encoding(
            char_class, pat_str=char_class, mergeable_ranks=ranks, special_tokens={}
        )
        tiktoken_chars = set(bytes(encoding.encode_ordinary(all_chars)).decode())
        regex_chars = set(regex.findall(char_class, all_chars))
        exclusions |= dict.fromkeys(
            regex_chars - tiktoken_chars, _UNCLASSIFIED_PLACEHOLDER
        )
        inclusions |= dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
    return str.maketrans(exclusions | inclusions)
