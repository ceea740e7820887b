"""Prefilter rows at scan time against a key set that is too large to broadcast."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from indexwake.functions.sql import (
    assign,
    alias_expressions,
    quoted,
    make_temp_column_name,
)
from indexwake.limits import get_max_broadcast_bytes

_WORDS_PER_BLOCK = 4
_BLOCK_BYTES = 8 * (2 + _WORDS_PER_BLOCK)

# Target and maximum keys per block, with false positive rates of about 1 in 250 and 1 in 2.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 16, 128


class KeyBloomFilter:
    """A blocked Bloom filter over the rows of ``keys``, sized for about ``count`` entries.

    There are no false negatives, and null keys match each other. The filter is broadcast and grows
    with the key count up to the broadcast limit. If it would be saturated, or the key types differ,
    every row passes.
    """

    def __init__(self, keys: DataFrame, count: int):
        max_blocks = get_max_broadcast_bytes(keys.sparkSession) // _BLOCK_BYTES
        self._keys = keys
        self._blocks = min(math.ceil(max(count, 1) / _KEYS_PER_BLOCK), max_blocks)
        self._is_full = max(count, 1) > self._blocks * _MOST_KEYS_PER_BLOCK

    def flagged(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether each row passes the filter."""
        if self._is_full or not set(self._keys.dtypes) <= set(df.dtypes):
            return assign(df, **{flag_col: "true"})
        key_hash = f"xxhash64({', '.join(map(quoted, self._keys.columns))})"
        block_index = (
            f"shiftrightunsigned({key_hash}, {6 * _WORDS_PER_BLOCK}) % {self._blocks}"
        )
        block_col = make_temp_column_name("block", df, self._keys)
        bit_positions = [
            f"int(shiftright({key_hash}, {6 * n}) & 63)"
            for n in range(_WORDS_PER_BLOCK)
        ]
        masks = {
            make_temp_column_name(f"word{n}", df): f"shiftleft(1L, {p})"
            for n, p in enumerate(bit_positions)
        }
        blocks = self._keys.groupBy(*alias_expressions(**{block_col: block_index})).agg(
            *alias_expressions(
                **{word: f"bit_or({mask})" for word, mask in masks.items()}
            )
        )
        might_contain = " AND ".join(
            f"(nvl({word}, 0) & {mask}) <> 0" for word, mask in masks.items()
        )
        joined = df.join(
            broadcast(blocks), expr(f"{block_col} = {block_index}"), "left"
        )
        return assign(joined, **{flag_col: might_contain}).drop(block_col, *masks)

    def split(self, df: DataFrame, among: str = "true") -> tuple[DataFrame, DataFrame]:
        """Split into rows that pass both the filter and the SQL predicate ``among``, and the rest."""
        flag_col = make_temp_column_name("is_marked", df)
        flagged = self.flagged(df, flag_col)
        is_candidate = f"({among}) AND {flag_col}"
        return flagged.filter(is_candidate).drop(flag_col), flagged.filter(
            f"NOT ({is_candidate})"
        ).drop(flag_col)

    def marked(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, which may include false positives."""
        return self.split(df)[0]
