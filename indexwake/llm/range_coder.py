"""Compress blocks of token ids with an adaptive context-mixing range coder.

Three predictions are mixed for every id. Order 0 uses the id frequencies seen so far. Orders 1 and 2
each predict the next id from the previous one or two, with a confidence counter. The mixing weights
are also adaptive, learned from the hit rate of earlier predictions with the same confidences.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all run in
lockstep so NumPy can code thousands of ids per step. The lanes share one model, which is reset for
every block and uses exact arithmetic, so blocks decode independently and on any machine.

Layout (little-endian): header (``IWRC``, id count u64, max id + 1 u32, CRC-32 of the ids u32), word
count per lane u16, each lane's words u32, and a CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from indexwake.errors import DataQualityError

MAX_ID = 2**19 - 1

_MAGIC = b"IWRC"
_HEADER_FORMAT = "<4sQII"
_IDS_PER_LANE = 512

_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_BITS = 18
_NUM_STATES = 32
_REFRESH_STEPS = 64

# The range stays between 2**30 and 2**62; below that, renormalization shifts out one 32-bit word.
_FLOOR_BITS, _WORD_BITS = 30, 32
_FLOOR = 1 << _FLOOR_BITS
_WORD_MASK = (1 << _WORD_BITS) - 1


class MixingModel:
    """Probability model for each lane's next id, as intervals within ``2**_TOTAL_BITS``."""

    def __init__(self, vocab_size: int, num_lanes: int):
        self._vocabulary = vocab_size
        # Each context stores 4 * predicted id + confidence. Hashed order-2 contexts follow order-1.
        self._table = np.zeros(vocab_size + (1 << _PAIR_BITS), np.int32)
        self._contexts = np.array([[0], [vocab_size]]).repeat(num_lanes, axis=1)
        self._counts = np.zeros(vocab_size, np.int64)
        # Hit counts per state: neither prediction, order 1 only, order 2 only, both.
        self._outcomes = np.tile([8, 1, 1, 0], (_NUM_STATES, 1))
        self._uncounted: list[np.ndarray] = []
        self._steps = 0
        self._refresh()
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's interval start and size. A prediction's weight widens its id's interval."""
        bonus_before = self._bonus * (self._guesses < ids)
        own_bonus = self._bonus * (self._guesses == ids)
        indices = ids.astype(np.intp)
        start = (
            self._base * self._cumulative.take(indices)
            + bonus_before[0]
            + bonus_before[1]
        )
        return (
            start,
            self._base * self._frequencies.take(indices) + own_bonus[0] + own_bonus[1],
        )

    def ids_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``."""
        if self._id_of_slot is None:
            ids = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            )
            self._id_of_slot = ids.repeat(self._frequencies)
        bonus_offsets = targets - self._base * self._cumulative.take(self._guesses)
        is_swapped = self._guesses[1] < self._guesses[0]
        bonus_offsets[0] -= self._bonus[1] * is_swapped
        bonus_offsets[1] -= self._bonus[0] * ~is_swapped
        bonus_before = np.minimum(np.maximum(bonus_offsets, 0), self._bonus)
        # Floating-point division is precise enough for values this small, and much faster.
        slots = (targets - bonus_before[0] - bonus_before[1]) / self._base
        return self._id_of_slot.take(slots.astype(np.intp))

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's id. If lanes share a context, the last write wins."""
        hits = self._guesses == ids
        outcomes = 4 * self._state + hits[0].view(np.int8) + 2 * hits[1].view(np.int8)
        self._outcomes += np.bincount(outcomes, minlength=4 * _NUM_STATES).reshape(
            _NUM_STATES, 4
        )

        # A hit raises the confidence and a miss lowers it. Below zero, the id replaces the prediction.
        confidence = self._confidence + 2 * hits.view(np.int8) - 1
        predictions = self._guesses + (confidence < 0) * (ids - self._guesses)
        confidence += (confidence < 0).view(np.int8) - (confidence > 3).view(np.int8)
        self._table[self._contexts.ravel()] = (4 * predictions + confidence).ravel()

        latest_ids = ids.view(np.uint32)
        pair_hashes = (
            self._contexts[0].astype(np.uint32) * 0x9E3779B1 + latest_ids * 0x85EBCA6B
        )
        self._contexts[1] = self._vocabulary + (
            pair_hashes >> (_WORD_BITS - _PAIR_BITS)
        )
        self._contexts[0] = latest_ids

        self._uncounted.append(ids)
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=self._vocabulary
            )
            self._uncounted.clear()
            self._refresh()
        self._predict()

    def _predict(self) -> None:
        entries = self._table.take(self._contexts)
        self._guesses, self._confidence = entries >> 2, entries.astype(np.int8) & 3
        predictions_agree = (self._guesses[0] == self._guesses[1]).view(np.int8)
        self._state = (
            8 * self._confidence[0] + 2 * self._confidence[1] + predictions_agree
        )
        weights = self._weights.take(self._state, axis=1)
        self._base = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._bonus = weights << _FREQUENCY_BITS

    def _refresh(self) -> None:
        """Recompute frequencies and weights from counts, keeping every id's probability nonzero."""
        smoothed = 64 * self._counts + 1
        free_slots = (1 << _FREQUENCY_BITS) - self._vocabulary
        self._frequencies = (1 + smoothed * free_slots // smoothed.sum()).astype(
            np.int32
        )
        self._cumulative = (
            np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        )
        self._id_of_slot = None

        hit_scores = 2 * self._outcomes[:, 1:3].T + self._outcomes[:, 3]
        max_weight = (1 << _WEIGHT_BITS) - 1
        self._weights = (
            hit_scores * max_weight // (2 * self._outcomes.sum(axis=1))
        ).astype(np.int32, "C")


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ``ids``, which must lie between zero and ``MAX_ID``. The array may be empty."""
    if ids.max(initial=0) > MAX_ID or ids.min(initial=0) < 0:
        raise ValueError(f"Token ids must lie between 0 and {MAX_ID}")
    vocab_size = int(ids.max(initial=0)) + 1
    num_lanes, num_steps = _compute_lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T
    )

    model = MixingModel(vocab_size, num_lanes)
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, _FLOOR << _WORD_BITS)
    words = np.zeros((num_steps + 1, num_lanes), np.int64)
    cursor = np.arange(num_lanes)
    for step_ids in ids_by_step.astype(np.int32, "C"):
        start, size = model.interval(step_ids)
        unit = range_size >> _TOTAL_BITS
        low += unit * start
        range_size = unit * size

        renorm_lanes = np.flatnonzero(range_size < _FLOOR)
        renorm_low = low[renorm_lanes]
        positions = cursor[renorm_lanes]
        words.ravel()[positions] = renorm_low >> _FLOOR_BITS
        cursor[renorm_lanes] = positions + num_lanes
        low[renorm_lanes] = (renorm_low & (_FLOOR - 1)) << _WORD_BITS
        range_size[renorm_lanes] <<= _WORD_BITS
        model.learn(step_ids)

    words.put(cursor, (low + _FLOOR - 1) >> _FLOOR_BITS)
    word_counts = cursor // num_lanes + 1
    words = words[: word_counts.max()]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> _WORD_BITS

    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(ids), vocab_size, _checksum(ids))
    payload = words.T[np.arange(len(words)) < word_counts[:, None]]
    body = (
        header + word_counts.astype("<u2").tobytes() + payload.astype("<u4").tobytes()
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raise ``DataQualityError`` if it is corrupt."""
    body = block[:-4]
    if not block.startswith(_MAGIC) or block[-4:] != struct.pack(
        "<I", zlib.crc32(body)
    ):
        raise DataQualityError("A block of token ids is damaged")
    _, num_ids, vocab_size, checksum = struct.unpack_from(_HEADER_FORMAT, body)
    num_lanes, num_steps = _compute_lane_shape(num_ids)
    word_counts = np.frombuffer(body, "<u2", num_lanes, struct.calcsize(_HEADER_FORMAT))
    words = np.zeros((num_lanes, int(word_counts.max()) + 1), np.int64)
    words[np.arange(words.shape[1]) < word_counts[:, None]] = np.frombuffer(
        body, "<u4", offset=struct.calcsize(_HEADER_FORMAT) + word_counts.nbytes
    )
    # The decoder has a 62-bit lookahead, so each value it shifts in spans two words.
    lookahead = (
        words[:, :-1] << _FLOOR_BITS | words[:, 1:] >> (_WORD_BITS - _FLOOR_BITS)
    ).T.copy()

    model = MixingModel(vocab_size, num_lanes)
    code = lookahead[0].copy()
    range_size = np.full(num_lanes, _FLOOR << _WORD_BITS)
    cursor = np.arange(num_lanes)
    ids_by_step = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in ids_by_step:
        unit = range_size >> _TOTAL_BITS
        step_ids[:] = model.ids_at(_floor_divide(code, unit))
        start, size = model.interval(step_ids)
        code -= unit * start
        range_size = unit * size

        renorm_lanes = np.flatnonzero(range_size < _FLOOR)
        cursor[renorm_lanes] = positions = cursor[renorm_lanes] + num_lanes
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | lookahead.take(positions) & _WORD_MASK
        )
        range_size[renorm_lanes] <<= _WORD_BITS
        model.learn(step_ids)

    ids = ids_by_step.T.astype("<u4", "C").ravel()[:num_ids]
    if _checksum(ids) != checksum:
        raise DataQualityError(
            "A block does not decode to the token ids that were written"
        )
    return ids


def _compute_lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the steps per lane for ``num_ids`` ids."""
    num_lanes = max(-(-num_ids // _IDS_PER_LANE), 1)
    return num_lanes, -(-num_ids // num_lanes)


def _floor_divide(code: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Compute ``code // unit`` with faster float division, correcting its error of at most one."""
    estimate = (code / unit).astype(np.int32)
    remainder = code - estimate * unit
    return estimate + (remainder >= unit) - (remainder < 0)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
