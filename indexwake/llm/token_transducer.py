"""A byte-level BPE tokenizer as a deterministic transducer, whose transitions count tokens.

It is the product of two machines. The splitter passes bytes on and marks where pre-tokens end. The
merger follows the few tokens that could still be growing at the end of a pre-token, and emits a
token as soon as all of them agree that there is one more. Both have finitely many states, but far
too many to list, so a transition is compiled when a text first takes it.

After a visible ASCII character and a space the machine is always in the same state. Texts are cut
there into *lanes*, thousands of which take each step together, as one lookup in an array.
"""

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Standalone pre-tokens and character classes of the byte-level split pattern.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
LETTER, NUMBER, MARK, SPACE = "a", "1", "!", " "

# In a vocabulary, printable bytes map to themselves and the rest map to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHAR = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))

# Control symbols emitted by the pre-tokenizer: a pre-token boundary and a complete special token.
BREAK, SPECIAL = -1, -2

_FIELD_BITS = 20
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_NO_TOKEN = _FIELD_MASK
_INVALID_UTF8_BYTE = b"\xff"
_STEP_BYTES = 1 << 14

_LANE_PATTERN = re.compile(rb"(?s).{128,}?[!-~] |.+")
_MIN_LANES = 64
_RECENT_BITS = 20


class PreTokenizerStateMachine:
    """Streaming pre-tokenizer. A state is encoded as ``<current run's class>:<buffered bytes>``."""

    START = b":"

    def __init__(self, special_tokens: Sequence[str]):
        self._specials = tuple(sorted(special_tokens, key=len, reverse=True))
        self._unfinished_specials = _get_proper_prefixes(special_tokens) | {""}
        self._unfinished_contractions = _get_proper_prefixes(CONTRACTIONS)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.step = lru_cache(1 << 16)(self.step)

    def step(self, state: bytes, byte: int | None) -> tuple[bytes, list[int]]:
        """Consume a byte, or ``None`` at end of input, and return the next state and output."""
        is_end = byte is None
        data = state if is_end else state + bytes([byte])
        decoded, consumed = codecs.utf_8_decode(data, "replace", is_end)
        run, _, buffer = decoded.partition(":")
        output = []
        while buffer:
            kind = self._class_of(buffer[0])
            if kind != run:
                run, output = "", [*output, BREAK]
            if not is_end and self._must_wait(run, kind, buffer):
                break
            if special_token := _find_matching_prefix(buffer, self._specials):
                run = ""
                buffer = buffer[len(special_token) :]
                output = [*output, BREAK, SPECIAL]
                continue
            matched = buffer[0]
            if kind == SPACE and (next_kind := self._class_after_space(buffer)):
                # Split off the run's last whitespace; a plain space joins the next pre-token.
                run = next_kind if matched == " " else ""
                output = [*output, BREAK]
            elif not run and (
                contraction := _find_matching_prefix(buffer, CONTRACTIONS)
            ):
                matched = contraction
            else:
                run = kind
            buffer = buffer[len(matched) :]
            output = [*output, *matched.encode()]
        return f"{run}:{buffer}".encode() + data[consumed:], (
            [*output, BREAK] if is_end else output
        )

    def _must_wait(self, run: str, kind: str, buffer: str) -> bool:
        return (
            buffer[1:] if kind == SPACE else buffer
        ) in self._unfinished_specials or (
            not run and buffer in self._unfinished_contractions
        )

    def _class_after_space(self, buffer: str) -> str:
        """Return the second character's class; empty if absent, whitespace or a special token."""
        if len(buffer) == 1 or buffer.startswith(self._specials, 1):
            return ""
        return self._class_of(buffer[1]).strip()

    def _class_of(self, char: str) -> str:
        """Classify a character with ``tokenizers``, as its Unicode tables may not be Python's."""
        matching_kinds = (
            kind
            for kind in (LETTER, NUMBER, MARK)
            if len(self._split(kind + char)) == 1
        )
        return next(matching_kinds, SPACE)


class Merger:
    """Incremental byte-pair merging within a pre-token, one byte at a time.

    A token sequence is a text's encoding if and only if no adjacent tokens would merge across their
    boundary. The last token of each prefix is therefore the one compatible with its predecessor. A
    state lists the candidate token start positions. Each is packed into one integer: the trie node
    reached from that position, the token ending there, and the pending token count up to there.
    """

    START = (_NO_TOKEN << _FIELD_BITS,)

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        # A token's id is its byte value, or 256 plus its merge rank.
        token_ids = {bytes([byte]): byte for byte in range(256)}
        self._halves, self._merged = [None] * 256, {}
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError("Each merge must make a new token out of earlier ones")
            pair = token_ids[left], token_ids[right]
            token_ids[left + right] = self._merged[pair] = len(self._halves)
            self._halves.append(pair)
        if len(token_ids) >= _FIELD_MASK:
            raise ValueError(f"A vocabulary must have fewer than {_FIELD_MASK} tokens")

        self._children = {}
        self._tokens = {}
        self._inner = set()
        reachable_ids = set(range(256))
        for token, token_id in token_ids.items():
            pair = self._halves[token_id]
            if not pair or (
                reachable_ids.issuperset(pair)
                and self._stay_apart(*pair, until=token_id)
            ):
                reachable_ids.add(token_id)
                self._add_to_trie(token, token_id)

    def step(self, state: Sequence[int], byte: int) -> tuple[Sequence[int], int]:
        """Consume a byte and return the next state and the number of tokens emitted."""
        candidates, new_candidate = [], None
        for candidate in state:
            node = self._children.get(candidate >> 2 * _FIELD_BITS << 8 | byte)
            previous_token = candidate >> _FIELD_BITS & _FIELD_MASK
            pending = candidate & _FIELD_MASK
            if node in self._inner:
                candidates.append(
                    (node << _FIELD_BITS | previous_token) << _FIELD_BITS | pending
                )
            if new_candidate is None and (token := self._tokens.get(node)) is not None:
                if previous_token == _NO_TOKEN or self._stay_apart(
                    previous_token, token
                ):
                    new_candidate = token << _FIELD_BITS | pending + 1
        candidates.append(new_candidate)
        emitted = min([candidate & _FIELD_MASK for candidate in candidates])
        return [candidate - emitted for candidate in candidates], emitted

    @staticmethod
    def waiting(state: Sequence[int]) -> int:
        """Return the number of pending tokens to emit if the pre-token ends in this state."""
        return state[-1] & _FIELD_MASK

    def _stay_apart(self, left: int, right: int, until: int = _NO_TOKEN) -> bool:
        """Check that no cross-boundary merge takes priority, undoing merges in reverse order."""
        while self._merged.get((left, right), _NO_TOKEN) >= until:
            if left < 256 and right < 256:
                return True
            if left > right:
                until, left = left, self._halves[left][1]
            else:
                # Merges of equal rank are applied left to right.
                until, right = right + 1, self._halves[right][0]
        return False

    def _add_to_trie(self, token: bytes, number: int) -> None:
        node = 0
        for byte in token:
            self._inner.add(node)
            node = self._children.setdefault(node << 8 | byte, len(self._children) + 1)
        self._tokens[node] = number


class Transducer:
    """Product state machine for a ``tokenizer.json``, with a cache of compiled transitions.

    When the cache exceeds ``capacity``, it is cleared and transitions are recompiled on demand. A
    state is the serialized state of both machines, so it is portable across processes.
    """

    START = (
        PreTokenizerStateMachine.START
        + _INVALID_UTF8_BYTE
        + array("Q", Merger.START).tobytes()
    )

    def __init__(self, definition: str, capacity: int = 1_200_000):
        config = parse_tokenizer_config(definition)
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._splitter = PreTokenizerStateMachine(
            [token["content"] for token in config["added_tokens"]]
        )
        self._merger = Merger(tuple(map(_token_to_bytes, pair)) for pair in pairs)
        self._capacity = capacity
        self._forget()
        self._between_words = self.run(self.START, b"a ")[0]

    def count(self, text: bytes) -> int:
        """Count the tokens in a complete text."""
        state, emitted = self.run(self.START, text)
        return emitted + self.closing(state)

    def count_all(self, texts: Sequence[bytes]) -> list[int]:
        """Count each text's tokens, several times faster than :meth:`count` given enough words."""
        results = self.run_all([self.START] * len(texts), texts)
        return [emitted + self.closing(state) for state, emitted in results]

    def run_all(
        self, states: Sequence[bytes], pieces: Sequence[bytes]
    ) -> list[tuple[bytes, int]]:
        """Vectorize :meth:`run` over (state, piece) pairs. The last few lanes run sequentially."""
        lane_lengths_by_piece = [
            list(map(len, _LANE_PATTERN.findall(piece))) or [0] for piece in pieces
        ]
        lengths = np.fromiter(chain.from_iterable(lane_lengths_by_piece), np.int64)
        lane_bounds = np.cumsum([0, *map(len, lane_lengths_by_piece)])
        first_lanes = lane_bounds[:-1]
        last_lanes = (lane_bounds[1:] - 1).tolist()
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(lengths)
        offsets, totals, active_lanes = (
            ends - lengths,
            np.zeros_like(lengths),
            np.flatnonzero(lengths),
        )

        rows = np.full(len(lengths), self._row_of(self._between_words))
        rows[first_lanes] = list(map(self._row_of, states))
        while (
            len(active_lanes) >= _MIN_LANES and len(self._transitions) <= self._capacity
        ):
            active_offsets = offsets[active_lanes]
            transitions = self._transitions_of(
                rows[active_lanes] + data[active_offsets]
            )
            rows[active_lanes], offsets[active_lanes] = (
                transitions >> _FIELD_BITS,
                active_offsets + 1,
            )
            totals[active_lanes] += transitions & _FIELD_MASK
            active_lanes = active_lanes[active_offsets + 1 < ends[active_lanes]]

        exit_states = {
            lane: self._states[rows[lane] >> 8]
            for lane in (*last_lanes, *active_lanes.tolist())
        }
        for lane in active_lanes.tolist():
            exit_states[lane], emitted = self.run(
                exit_states[lane], data[offsets[lane] : ends[lane]].tobytes()
            )
            totals[lane] += emitted
        return list(
            zip(
                map(exit_states.get, last_lanes),
                np.add.reduceat(totals, first_lanes).tolist(),
            )
        )

    def run(self, state: bytes, data: bytes) -> tuple[bytes, int]:
        """Consume ``data`` and return the resulting state and the number of tokens emitted."""
        total = 0
        for start in range(0, len(data), _STEP_BYTES):
            if len(self._transitions) > self._capacity:
                self._forget()
            transitions = self._transitions
            row = self._row_of(state)
            for byte in data[start : start + _STEP_BYTES]:
                try:
                    transition = transitions[row + byte]
                except KeyError:
                    transition = transitions[row + byte] = self._compile(row, byte)
                row = transition >> _FIELD_BITS
                total += transition & _FIELD_MASK
            state = self._states[row >> 8]
        return state, total

    def closing(self, state: bytes) -> int:
        """Return the number of pending tokens to emit if the text ends in this state."""
        return self._step(state, None)[1]

    def state_map(
        self, before: bytes, chunk: bytes
    ) -> list[tuple[bytes, bytes, int, int]]:
        """Map a chunk's possible entry states to their exit state, token count and :meth:`closing`.

        Entry states are found by starting at every offset in the lookbehind ``before``. Paths that
        converge are evaluated once; in typical text, all paths converge after one word.
        """
        entry_states = {self.START}
        for byte in before:
            entry_states = {
                self.START,
                *(self.run(state, bytes([byte]))[0] for state in entry_states),
            }
        paths, offset = [(entry, entry, 0) for entry in sorted(entry_states)], 0
        while piece := chunk[offset : 2 * offset + 8]:
            current_states = list({path[1] for path in paths})
            if len(current_states) == 1:
                piece = chunk[offset:]
            results = dict(
                zip(
                    current_states,
                    self.run_all(current_states, [piece] * len(current_states)),
                )
            )
            paths = [
                (entry, results[state][0], n_tokens + results[state][1])
                for entry, state, n_tokens in paths
            ]
            offset += len(piece)
        return [(*path, self.closing(path[1])) for path in paths]

    def _transitions_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the transitions for ``keys``, serving most from a direct-mapped cache."""
        slots = (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - _RECENT_BITS).view(
            np.int64
        )
        entries = self._recent.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        entries[misses, 0] = keys[misses]
        entries[misses, 1] = list(map(self._transition_of, keys[misses].tolist()))
        self._recent[slots[misses]] = entries[misses]
        return entries[:, 1]

    def _transition_of(self, key: int) -> int:
        if key not in self._transitions:
            self._transitions[key] = self._compile(key & ~255, key & 255)
        return self._transitions[key]

    def _compile(self, row: int, byte: int) -> int:
        """Compile a transition as the next state's row (high bits) and token count (low bits)."""
        state, emitted = self._step(self._states[row >> 8], byte)
        return self._row_of(state) << _FIELD_BITS | emitted

    def _step(self, state: bytes, byte: int | None) -> tuple[bytes, int]:
        splitter_state, _, merger_bytes = state.partition(_INVALID_UTF8_BYTE)
        splitter_state, output = self._splitter.step(splitter_state, byte)
        merger_state, total = array("Q", merger_bytes), 0
        for symbol in output:
            if symbol < 0:
                merger_state, emitted = Merger.START, Merger.waiting(merger_state) + (
                    symbol == SPECIAL
                )
            else:
                merger_state, emitted = self._merger.step(merger_state, symbol)
            total += emitted
        return (
            splitter_state + _INVALID_UTF8_BYTE + array("Q", merger_state).tobytes(),
            total,
        )

    def _row_of(self, state: bytes) -> int:
        """Return the first of a state's 256 transition keys, registering the state if it is new."""
        row = self._rows.setdefault(state, len(self._states) << 8)
        if len(self._rows) > len(self._states):
            self._states.append(state)
        return row

    def _forget(self) -> None:
        self._transitions, self._rows, self._states = {}, {}, []
        self._recent = np.full((1 << _RECENT_BITS, 2), -1)


def parse_tokenizer_config(definition: str) -> dict:
    """Parse the contents of a ``tokenizer.json`` and validate that it can be compiled."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or sum(len(token) == 1 for token in model["vocab"]) < 256
    ):
        raise ValueError(
            "Only plain byte-level BPE, without normalizing, can be compiled"
        )
    for token in config["added_tokens"]:
        has_space = any(map(str.isspace, token["content"]))
        if has_space or any(map(token.get, ("single_word", "lstrip", "rstrip"))):
            raise ValueError(
                f"The added token {token['content']!r} depends on white space"
            )
    return config


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_BYTE_OF_CHAR).encode("latin-1")


def _get_proper_prefixes(words: Iterable[str]) -> set[str]:
    return {word[:length] for word in words for length in range(len(word))}


def _find_matching_prefix(text: str, words: Iterable[str]) -> str | None:
    return next(filter(text.startswith, words), None)
