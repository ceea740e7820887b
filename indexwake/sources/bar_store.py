"""Versioned store of clean bars, partitioned so studies read only the months and symbols they need.

    <folder>/bars/part=<id>/month=202006/bucket=3/   deduplicated bars, sorted by symbol and date
    <folder>/bars/part=<id>/                         a patch: changed bars from multiple cells
    <folder>/_manifests/<version>.json               maps cells to parts; the latest is current

A *cell* is one (month, bucket) partition. A *part* is the immutable output of one write.

Every commit writes new parts and then publishes a new manifest. An interrupted job therefore leaves
the store unchanged, a running study reads a consistent snapshot, and a published study can be
reproduced from the version it used. Nothing is overwritten or deleted. The store supports one
writer at a time; a writer that hits a commit conflict fails and can be retried.
"""

import math
import os
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from indexwake.errors import require_columns
from indexwake.functions.dates import DATE_FORMATS, parse_date_columns
from indexwake.functions.sql import assign, alias_expressions
from indexwake.limits import get_max_broadcast_bytes, get_max_rows_per_task
from indexwake.operators.key_filter import KeyBloomFilter
from indexwake.operators.lookup import Lookup, null_safe_join
from indexwake.scratch import checkpoint, materialize_with_metrics
from indexwake.sources.bar_cells import (
    CELL_ORDER,
    add_pruning_metadata,
    bucket_expr,
    prune_by_symbol_months,
    add_cell_columns,
)
from indexwake.sources.bar_manifests import Manifest, ManifestLog
from indexwake.sources.bar_patches import (
    BARS_PER_CHANGE,
    Patch,
    get_latest_bar_versions,
    upsert_bars,
    split_patches,
)
from indexwake.sources.bar_reports import BarReport
from indexwake.sources.bar_runs import deduplicate_and_sort
from indexwake.sources.bars import BAR_KEYS, deduplicate_bars, mark_clean, parse_bars
from indexwake.sources.feeds import get_latest_corrections
from indexwake.sources.files import (
    SMALL_PAGE_OPTIONS,
    Location,
    join_path,
    has_glob_match,
    escape_glob,
    matching_paths,
)

# With three years of history, this bucket size gives cells of a few hundred megabytes.
BARS_PER_BUCKET = 2**27
FEWEST_BUCKETS, MOST_BUCKETS = 8, 1_024

# Below this size, micro-batches spend more time opening per-cell files than reading them.
SMALL_STORE_BARS = 2**24

_WRITERS_PER_BUCKET = 32
# Target rows per build task, small enough to sort in memory.
_BARS_PER_WRITER = 2**19
# Target rows per salt value in a bucket. Bounds task size even if all rows fall in one month.
_BARS_PER_SALT = 2**23
_PARTITION_COLUMNS = ("month", "bucket")
_VALUE_COLUMNS = ("open", "close", "volume")

# The correction applied to a bar, and the version that last changed it. A build writes neither.
_CORRECTION_SCHEMA = {
    "issued_at": "timestamp_ntz",
    "correction_id": "bigint",
    "is_cancel": "boolean",
}
_HISTORY_SCHEMA = {**_CORRECTION_SCHEMA, "edited_in": "int"}
_PARTITION_SCHEMA = {"part": "string", "month": "int", "bucket": "int"}


class CleanBarStore:
    """Stores the first bar for each symbol and date, along with its source row count.

    Pass its folder wherever a bars path is expected, or :meth:`bars` in place of a DataFrame.
    Results match those from the raw bars, without repeating the parsing and deduplication.

    Write volume scales with the size of a delivery or correction batch. Changes accumulate in
    patches until a cell has one change per ``BARS_PER_CHANGE`` bars, and the cell is then rewritten.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = os.fspath(folder)
        self._manifests = ManifestLog(spark, self.folder)

    def exists(self) -> bool:
        """Return whether the folder contains a completed build."""
        return bool(self._manifests.latest())

    def build(
        self,
        raw_df: DataFrame,
        column_map: Mapping[str, str] | None = None,
        date_formats: Sequence[str] = DATE_FORMATS,
        buckets: int | None = None,
        pack_below: int = 0,
    ) -> Self:
        """Rebuild the whole store from raw, clean or deduplicated bars, and log their report.

        Duplicates are aggregated map-side before the single shuffle into cells, so a symbol that
        appears in every extract does not cause skew. By default the number of ``buckets`` scales
        with the row count.

        Inputs with fewer than ``pack_below`` rows are packed into a few sorted files instead of one
        small file per cell. Readers then rely on page skipping rather than partition pruning.
        """
        parsed_df = _parse_raw_bars(raw_df, column_map, date_formats)
        row_count = raw_df.count()
        version = self._manifests.latest() + 1
        part = uuid.uuid4().hex
        buckets = _resolve_bucket_count(buckets, row_count)
        is_packed = row_count < pack_below
        deduped_df = _select_stored_columns(
            _deduplicate_by_cell(parsed_df, buckets, row_count)
        )
        _, totals = materialize_with_metrics(
            partial(self._write, part, is_packed),
            add_cell_columns(deduped_df, buckets),
            **BarReport.totals("bar_rows"),
        )
        manifest = Manifest(
            buckets, dict(deduped_df.dtypes), BarReport.of(totals).logged(), part
        )
        return self._publish(
            replace(manifest, is_packed=is_packed, version=version, built_in=version)
        )

    def add(
        self,
        raw_df: DataFrame,
        delivery: str,
        column_map: Mapping[str, str] | None = None,
        date_formats: Sequence[str] = DATE_FORMATS,
    ) -> Self:
        """Incrementally load a delivery of bars for any dates. Unaffected cells are not rewritten.

        Existing bars keep their prices and count matching new rows as duplicates; cancelled bars
        stay cancelled. Values are cast to the stored types. The load is idempotent: a ``delivery``
        name that is already recorded is skipped.
        """
        manifest = self.manifest()
        if delivery in manifest.deliveries:
            return self
        deduped_df = _select_stored_columns(
            deduplicate_bars(_parse_raw_bars(raw_df, column_map, date_formats))
        )
        new_df, totals = materialize_with_metrics(
            checkpoint,
            _conform_to_manifest(manifest, deduped_df),
            **BarReport.totals("bar_rows"),
        )
        manifest = manifest.followed_by(
            f"add {delivery}",
            report=manifest.report.combined(BarReport.of(totals).logged()),
            deliveries=[*manifest.deliveries, delivery],
        )
        new_df = assign(
            new_df.filter("symbol IS NOT NULL"), edited_in=str(manifest.version)
        )
        rewrite_cells, patch_row_count = self._due_cells(manifest, new_df)
        rewrite_filter = manifest.is_in(rewrite_cells)
        if rewrite_cells:
            bars = _merged(
                self._scan(manifest).filter(rewrite_filter),
                new_df.filter(rewrite_filter),
            )
            manifest = self._rewrite(manifest, rewrite_cells, bars)
        if patch_row_count:
            patch_lookup = Lookup.of(new_df.filter(f"NOT ({rewrite_filter})"))
            manifest = self._patch(
                manifest,
                _merged(self._matching(manifest, patch_lookup), patch_lookup.table),
                patch_row_count,
            )
        return self._publish(manifest)

    def correct(self, corrections: DataFrame) -> Self:
        """Apply clean corrections to update, insert and cancel bars.

        For each bar the latest ``issued_at`` wins, with ties broken by highest ``correction_id``.
        The applied correction is stored, so the result is independent of order and batching, even
        when interleaved with deliveries. If no correction is newer, no version is created. An
        updated bar keeps its source row count, and a bar that was never delivered counts as one
        row. Values are cast to the stored types. The report continues to cover deliveries only.
        """
        manifest = self.manifest().followed_by("correct")
        latest_df = get_latest_corrections(parse_date_columns(corrections, "issued_at"))
        candidates = Lookup.of(_conform_to_manifest(manifest, latest_df))
        updates = Lookup.of(
            _build_restated_rows(
                candidates.table, self._matching(manifest, candidates), manifest.version
            )
        )
        if not updates.row_count:
            return self
        rewrite_cells, patch_row_count = self._due_cells(manifest, updates.table)
        rewrite_filter = manifest.is_in(rewrite_cells)
        if rewrite_cells and manifest.report.bar_count > get_max_rows_per_task(
            self.spark
        ):
            manifest = self._copy_with_changes(manifest, rewrite_cells, updates)
        elif rewrite_cells:
            bars = upsert_bars(self._scan(manifest), updates, is_touched="true")
            manifest = self._rewrite(
                manifest, rewrite_cells, bars.filter(rewrite_filter)
            )
        if patch_row_count:
            manifest = self._patch(
                manifest,
                updates.table.filter(f"NOT ({rewrite_filter})"),
                patch_row_count,
            )
        return self._publish(manifest)

    def compact(self, buckets: int | None = None, pack_below: int = 0) -> Self:
        """Compact all cells and patches into one self-contained part without changing any bar.

        The layout is recomputed as in :meth:`build`, so a store that has grown gets more buckets.
        Delivery and correction history is preserved.
        """
        manifest, part = self.manifest(), uuid.uuid4().hex
        stored_df = self._scan(manifest)
        row_count = stored_df.count()
        buckets = _resolve_bucket_count(buckets, row_count)
        is_packed = row_count < pack_below
        self._write(part, is_packed, _rebalance_by_cell(stored_df, buckets))
        layout = {
            "base": part,
            "rewritten": {},
            "buckets": buckets,
            "is_packed": is_packed,
        }
        return self._publish(manifest.followed_by("compact", patches=(), **layout))

    def restore(self, version: int) -> Self:
        """Roll back to ``version`` by publishing an equivalent new version. No data is copied."""
        manifest = replace(self.manifest(version), version=self._manifests.latest())
        for folder in map(self._part_folder, manifest.parts):
            if not has_glob_match(self.spark, escape_glob(folder)):
                raise FileNotFoundError(
                    f"Version {version} needs {folder}, which is gone"
                )
        return self._publish(manifest.followed_by(f"restore {version}"))

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest of ``version``, by default the latest. Triggers no Spark job."""
        return self._manifests.read(version)

    def history(self, count: int = 20) -> list[Manifest]:
        """Return the latest ``count`` manifests, newest first."""
        return [
            self.manifest(version)
            for version in self._manifests.versions()[::-1][:count]
        ]

    def bars(self, manifest: Manifest | None = None) -> DataFrame:
        """Return the deduplicated bars as of ``manifest``, by default the latest."""
        manifest = manifest or self.manifest()
        return mark_clean(
            add_pruning_metadata(self._standing(manifest), manifest.buckets)
        )

    def edited_keys(self, manifest: Manifest, other: Manifest) -> DataFrame:
        """Return the symbols and dates changed by edits that are in ``manifest`` but not ``other``.

        Both must descend from the same build. Shared cells and patches are not read. A key that
        was changed several times may appear more than once.
        """
        edit_versions = ", ".join(
            map(str, sorted(set(manifest.edits) - set(other.edits)))
        )
        diff_df = self._cells(manifest).filter(
            f"{manifest.current_part()} <> {other.current_part()}"
        )
        if patches := [
            patch for patch in manifest.patches if patch.part not in other.parts
        ]:
            diff_df = diff_df.unionByName(self._patched(manifest, patches))
        return diff_df.filter(
            f"edited_in IN ({edit_versions})" if edit_versions else "false"
        ).select(*BAR_KEYS)

    def catalogue(self) -> DataFrame:
        """Summarize each symbol and month: counts, date range, first open and last close."""
        agg_exprs = alias_expressions(
            date_count="count(*)",
            bar_count="sum(bar_rows)",
            first_date="min(date)",
            last_date="max(date)",
            first_open="min_by(open, date)",
            last_close="max_by(close, date)",
        )
        return (
            self._standing(self.manifest()).groupBy("symbol", "month").agg(*agg_exprs)
        )

    def unused_folders(self, retained_versions: int = 1) -> list[str]:
        """List parts that no retained version references. Safe to delete once no job uses them."""
        retained_manifests = [self.manifest(), *self.history(retained_versions)]
        referenced_parts = tuple(
            part for manifest in retained_manifests for part in manifest.parts
        )
        part_paths = matching_paths(
            self.spark, escape_glob(self._part_folder("")) + "*"
        )
        return [path for path in part_paths if not path.endswith(referenced_parts)]

    def _standing(self, manifest: Manifest) -> DataFrame:
        bars = self._scan(manifest)
        if manifest.edits:
            bars = assign(
                bars.filter("is_cancel IS NOT TRUE"), bar_rows="greatest(bar_rows, 1)"
            )
        return bars.drop(*_HISTORY_SCHEMA)

    def _scan(self, manifest: Manifest) -> DataFrame:
        """Return the current row for each symbol and date, including cancelled bars."""
        if not manifest.patches:
            return self._cells(manifest)
        can_broadcast = sum(
            patch.key_bytes for patch in manifest.patches
        ) <= get_max_broadcast_bytes(self.spark)
        updates = Lookup(
            self._patched(manifest, manifest.patches),
            can_broadcast,
            manifest.patched_rows.total(),
        )
        return upsert_bars(
            self._cells(manifest), updates, manifest.is_in(manifest.patched_rows)
        )

    def _cells(self, manifest: Manifest) -> DataFrame:
        return self._read(
            manifest, manifest.cell_parts, f"part = {manifest.current_part()}"
        )

    def _patched(self, manifest: Manifest, patches: Sequence[Patch]) -> DataFrame:
        predicate = " OR ".join(
            f"part = '{p.part}' AND {manifest.is_in(p.rows)}" for p in patches
        )
        versions_df = self._read(manifest, [patch.part for patch in patches], predicate)
        return get_latest_bar_versions(versions_df) if len(patches) > 1 else versions_df

    def _read(
        self, manifest: Manifest, parts: Sequence[str], predicate: str
    ) -> DataFrame:
        columns = {**manifest.columns, **_HISTORY_SCHEMA, **_PARTITION_SCHEMA}
        return (
            self.spark.read.schema(", ".join(map(" ".join, columns.items())))
            .option("basePath", join_path(self.folder, "bars"))
            .parquet(*[escape_glob(self._part_folder(part)) for part in parts])
            .filter(predicate)
            .drop("part")
        )

    def _matching(self, manifest: Manifest, changes: Lookup) -> DataFrame:
        """Return stored rows matching ``changes`` on symbol and date, reading only their cells."""
        stored_df = add_pruning_metadata(self._scan(manifest), manifest.buckets)
        pruned_df = prune_by_symbol_months(
            stored_df, changes.table, since="date", until="date"
        )
        return changes.matching(pruned_df.drop("stored_in"), BAR_KEYS)

    def _due_cells(
        self, manifest: Manifest, changes_df: DataFrame
    ) -> tuple[list[int], int]:
        """Return the cells that reach the rewrite threshold, and the change count for the rest."""
        incoming_counts = _count_rows_by_cell(manifest, changes_df)
        pending_counts = manifest.patched_rows
        stored_counts = _count_rows_by_cell(
            manifest, self._cells(manifest).filter(manifest.is_in(incoming_counts))
        )
        rewrite_cells = [
            c
            for c in incoming_counts
            if (incoming_counts[c] + pending_counts[c]) * BARS_PER_CHANGE
            >= stored_counts[c]
        ]
        return rewrite_cells, incoming_counts.total() - sum(
            incoming_counts[cell] for cell in rewrite_cells
        )

    def _patch(self, manifest: Manifest, bars: DataFrame, row_count: int) -> Manifest:
        retained_patches, patches_to_merge = split_patches(manifest.patches, row_count)
        if patches_to_merge:
            existing_df = self._patched(manifest, patches_to_merge)
            new_df = add_cell_columns(bars, manifest.buckets)
            bars = get_latest_bar_versions(
                existing_df.unionByName(new_df, allowMissingColumns=True)
            )
        part = uuid.uuid4().hex
        _, metrics = materialize_with_metrics(
            partial(self._write, part, True),
            _rebalance_by_cell(bars, manifest.buckets),
            longest_symbol="max(octet_length(symbol))",
        )
        cell_counts = _count_rows_by_cell(
            manifest, self._read(manifest, [part], "true")
        )
        return manifest.with_patches(
            [*retained_patches, Patch(part, cell_counts, **metrics)]
        )

    def _rewrite(
        self, manifest: Manifest, cells: Sequence[int], bars: DataFrame
    ) -> Manifest:
        part = uuid.uuid4().hex
        self._write(
            part, manifest.is_packed, _rebalance_by_cell(bars, manifest.buckets)
        )
        return manifest.with_edit(part, cells)

    def _copy_with_changes(
        self, manifest: Manifest, cells: Sequence[int], updates: Lookup
    ) -> Manifest:
        """Rewrite cells with their patches and ``updates`` applied, shuffling few unchanged bars.

        Unchanged bars are already clustered by cell, so they are written without a shuffle. The
        rest are rebalanced into an extra file. All of those get an ``edited_in`` (zero if
        unchanged), so the next rewrite shuffles them again and small files do not accumulate.
        """
        changes_df = updates.table
        rewrite_filter = manifest.is_in(cells)
        part = uuid.uuid4().hex
        if manifest.patches:
            patched_df = self._patched(manifest, manifest.patches)
            changes_df = changes_df.unionByName(patched_df, allowMissingColumns=True)
        changes_df = changes_df.filter(rewrite_filter)
        bloom_filter = KeyBloomFilter(
            changes_df.select(*BAR_KEYS),
            updates.row_count + manifest.patched_rows.total(),
        )
        stored_df = bloom_filter.flagged(
            self._cells(manifest).filter(rewrite_filter), "is_marked"
        )
        shuffle_filter = "is_marked OR edited_in IS NOT NULL"
        shuffle_df, passthrough_df = (
            stored_df.filter(predicate).drop("is_marked")
            for predicate in (shuffle_filter, f"NOT ({shuffle_filter})")
        )
        latest_df = get_latest_bar_versions(
            shuffle_df.unionByName(changes_df, allowMissingColumns=True)
        )
        rebalanced_df = _rebalance_by_cell(
            assign(latest_df, edited_in="nvl(edited_in, 0)"), manifest.buckets
        )
        self._write(part, manifest.is_packed, passthrough_df.unionByName(rebalanced_df))
        return manifest.with_edit(part, cells)

    def _write(self, part: str, is_packed: bool, partitioned_df: DataFrame) -> None:
        bars = partitioned_df.filter("symbol IS NOT NULL")
        if is_packed:
            # Keep a window's months contiguous, so only its boundary pages contain unrelated rows.
            writer = bars.sortWithinPartitions(*CELL_ORDER, *BAR_KEYS).write.options(
                **SMALL_PAGE_OPTIONS
            )
        else:
            writer = bars.sortWithinPartitions(
                *_PARTITION_COLUMNS, *BAR_KEYS
            ).write.partitionBy(*_PARTITION_COLUMNS)
        writer.parquet(self._part_folder(part), compression="zstd")

    def _publish(self, manifest: Manifest) -> Self:
        self._manifests.publish(manifest)
        return self

    def _part_folder(self, part: str) -> str:
        return join_path(self.folder, f"bars/part={part}")


def _resolve_bucket_count(requested: int | None, row_count: int) -> int:
    if requested is None:
        return min(max(row_count // BARS_PER_BUCKET, FEWEST_BUCKETS), MOST_BUCKETS)
    if requested < 1:
        raise ValueError("A bar store needs at least one bucket")
    return requested


def _parse_raw_bars(
    raw_df: DataFrame, column_map: Mapping[str, str] | None, date_formats: Sequence[str]
) -> DataFrame:
    """Clean bars without deduplicating. Invalid rows are kept with a null symbol for counting."""
    bars = parse_bars(raw_df, column_map, date_formats).withColumnRenamed(
        "bar_rows", "bar_copies"
    )
    require_columns(bars, ["open", "close"], "the daily bars to store")
    valid_symbol_expr = "IF(symbol <> '' AND date IS NOT NULL, symbol, NULL)"
    return assign(bars, symbol=valid_symbol_expr)


def _deduplicate_by_cell(bars: DataFrame, buckets: int, row_count: int) -> DataFrame:
    """Deduplicate bars and partition by cell, salting each across a few tasks in large stores."""
    num_salts = 1 + row_count // (buckets * _BARS_PER_SALT)
    num_partitions = math.ceil(row_count / _BARS_PER_WRITER)
    is_large = num_partitions > bars.sparkSession.sparkContext.defaultParallelism
    partition_exprs = [
        "month",
        bucket_expr("symbol", buckets),
        f"pmod(hash(symbol), {num_salts})",
    ]
    return deduplicate_and_sort(
        bars, partition_exprs, num_partitions if is_large else None
    )


def _select_stored_columns(deduped_df: DataFrame) -> DataFrame:
    column_types = {column.name: column.dataType for column in deduped_df.schema}
    bar_id = (
        "bar_id" if isinstance(column_types.get("bar_id"), IntegralType) else "NULL"
    )
    return deduped_df.selectExpr(
        "symbol",
        "date",
        f"bigint({bar_id}) AS bar_id",
        "open",
        "close",
        "volume" if "volume" in column_types else "double(NULL) AS volume",
        "bar_rows",
    )


def _conform_to_manifest(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Cast bars or corrections to the manifest's schema and add the cell columns."""
    column_types = {**manifest.columns, **_CORRECTION_SCHEMA}
    cast_exprs = {
        name: f"try_cast({name} AS {column_types[name]})" for name in rows.columns
    }
    return add_cell_columns(assign(rows, **cast_exprs), manifest.buckets)


def _count_rows_by_cell(manifest: Manifest, rows: DataFrame) -> Counter[int]:
    """Count rows per cell. Only one count per month and bucket is collected to the driver."""
    return Counter(
        dict(rows.groupBy(*alias_expressions(cell=manifest.cell)).count().collect())
    )


def _merged(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    stored_df = assign(stored_df, is_new="false")
    new_df = assign(new_df, is_new="true")
    first_value_exprs = {
        name: f"min_by({name}, is_new)"
        for name in ("bar_id", *_VALUE_COLUMNS, *_CORRECTION_SCHEMA)
    }
    agg_exprs = alias_expressions(
        **first_value_exprs, bar_rows="sum(bar_rows)", edited_in="max(edited_in)"
    )
    return (
        stored_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*BAR_KEYS)
        .agg(*agg_exprs)
    )


def _build_restated_rows(
    corrections: DataFrame, stored_df: DataFrame, edited_in: int
) -> DataFrame:
    """Build rows to upsert from corrections newer than any already applied to the same bar.

    ``bar_rows`` counts only delivered rows.
    """
    rank_expr = "struct(issued_at, correction_id)"
    applied_df = stored_df.selectExpr(
        *BAR_KEYS, "bar_rows", f"nvl2(is_cancel, {rank_expr}, NULL) AS known"
    )
    updates_df = null_safe_join(corrections, applied_df, BAR_KEYS).filter(
        f"known IS NULL OR known < {rank_expr}"
    )
    return assign(
        updates_df.drop("known"), bar_rows="nvl(bar_rows, 0)", edited_in=str(edited_in)
    )


def _rebalance_by_cell(bars: DataFrame, buckets: int) -> DataFrame:
    """Repartition bars by cell. AQE coalesces small partitions and splits large ones."""
    num_partitions = buckets * _WRITERS_PER_BUCKET
    return add_cell_columns(bars, buckets).hint(
        "rebalance", num_partitions, "month", "bucket"
    )
