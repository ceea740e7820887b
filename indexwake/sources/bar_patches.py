"""Merge-on-read patches that hold changed bars until a cell has enough to justify compaction.

Late-arriving rows and corrections are spread across all months and symbols, so rewriting every
affected cell would rewrite the whole store. A *patch* holds only the changed bars, as full rows,
and these override the cell's own rows at read time.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from indexwake.functions.sql import alias_expressions
from indexwake.operators.lookup import Lookup
from indexwake.sources.bar_cells import CELL_ORDER
from indexwake.sources.bars import BAR_KEYS

# A cell is rewritten once it has one change per this many bars. A new day for all its symbols is
# at least 1/30 of its rows, so daily deliveries are written directly to their cells.
BARS_PER_CHANGE = 32

# Size of a broadcast (symbol, date) key, excluding the symbol's own bytes.
_KEY_BYTES = 32


class Patch(NamedTuple):
    """A part containing changed bars, with at most one per symbol and date.

    Attributes:
        part: The part's name.
        rows: The row count per cell, excluding cells that have since been compacted.
        longest_symbol: The length of the longest symbol, in bytes.
    """

    part: str
    rows: Mapping[int, int]
    longest_symbol: int

    @classmethod
    def of(cls, fields: Mapping) -> Self:
        """Build a patch from its JSON fields, converting cell IDs from strings to integers."""
        return cls(
            **{
                **fields,
                "rows": {int(cell_id): n for cell_id, n in fields["rows"].items()},
            }
        )

    @property
    def row_count(self) -> int:
        """The number of rows pending compaction."""
        return sum(self.rows.values())

    @property
    def key_bytes(self) -> int:
        """An upper bound on the size of the pending rows' (symbol, date) keys."""
        return self.row_count * (_KEY_BYTES + self.longest_symbol)

    def without(self, cell_ids: Collection[int]) -> Self:
        """Return a copy that excludes the given rewritten cells."""
        return self._replace(
            rows={
                cell_id: n
                for cell_id, n in self.rows.items()
                if cell_id not in cell_ids
            }
        )


def split_patches(
    patches: Sequence[Patch], new_row_count: int
) -> tuple[list[Patch], list[Patch]]:
    """Split patches into those to retain and the most recent ones to merge into a new patch.

    Each retained patch is more than twice the size of the new one, so both the number of patches
    and the number of times a bar is copied grow logarithmically.
    """
    retained = list(patches)
    while retained and retained[-1].row_count <= 2 * new_row_count:
        new_row_count += retained.pop().row_count
    return retained, list(patches[len(retained) :])


def get_latest_bar_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each bar. Cell, symbol and date filters still push down."""
    key_columns = (*CELL_ORDER, *BAR_KEYS)
    value_columns = [name for name in versions.columns if name not in key_columns]
    latest = alias_expressions(
        **{name: f"max_by({name}, nvl(edited_in, 0))" for name in value_columns}
    )
    return versions.groupBy(*key_columns).agg(*latest).select(versions.columns)


def upsert_bars(bars: DataFrame, updates: Lookup, is_touched: str) -> DataFrame:
    """Upsert ``updates`` into ``bars`` by symbol and date.

    If the updates are known to be small, their keys are broadcast and ``bars`` is not shuffled.
    Otherwise a filter built from their keys is broadcast, and only bars that match both it and the
    SQL predicate ``is_touched`` are shuffled with the updates.
    """
    if updates.is_small:
        unchanged = updates.attach_to(bars, BAR_KEYS, "left_anti")
        return unchanged.unionByName(updates.table, allowMissingColumns=True)
    candidates, unchanged = updates.key_filter(BAR_KEYS).split(bars, among=is_touched)
    versions = candidates.unionByName(updates.table, allowMissingColumns=True)
    return unchanged.unionByName(get_latest_bar_versions(versions))
