"""Versioned manifests for a bar store, each mapping cells to the parts that contain them."""

import json
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import PurePosixPath
from typing import Self

from pyspark.sql import SparkSession

from indexwake.sources.bar_patches import Patch
from indexwake.sources.bar_reports import BarReport
from indexwake.sources.files import (
    join_path,
    has_glob_match,
    escape_glob,
    matching_paths,
    publish_text,
    read_text,
)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one snapshot of a bar store.

    Attributes:
        buckets: The number of buckets that symbols are hashed into.
        columns: The bars' column names and types.
        report: Cumulative statistics on loaded and dropped bars across all deliveries.
        base: The part that contains every cell that has not been rewritten.
        rewritten: Later parts, each mapped to the IDs of the cells it contains.
        deliveries: The names of the deliveries added since the store was built.
        is_packed: Whether cells are ranges of sorted files rather than directories.
        version: The snapshot's version number, starting at 1.
        operation: A description of the operation that created this version.
        built_in: The version of the build that these bars derive from, if known.
        edits: The versions since that build whose deliveries and corrections still apply.
        patches: Changed bars not yet compacted into their cells, oldest first.
    """

    buckets: int
    columns: Mapping[str, str]
    report: BarReport
    base: str
    rewritten: Mapping[str, Sequence[int]] = field(default_factory=dict)
    deliveries: Sequence[str] = ()
    is_packed: bool = False
    version: int = 1
    operation: str = "build"
    built_in: int | None = None
    edits: Sequence[int] = ()
    patches: Sequence[Patch] = ()

    @property
    def cell_parts(self) -> list[str]:
        """The parts that contain this snapshot's cells."""
        return [self.base, *self.rewritten]

    @property
    def parts(self) -> list[str]:
        """All parts referenced by this snapshot, including patches."""
        return [*self.cell_parts, *(patch.part for patch in self.patches)]

    @property
    def patched_rows(self) -> Counter[int]:
        """The number of patch rows pending compaction, by cell."""
        return sum((Counter(patch.rows) for patch in self.patches), Counter())

    @property
    def cell(self) -> str:
        """The SQL expression for a row's cell ID."""
        return f"(month * {self.buckets}L + bucket)"

    def is_in(self, cell_ids: Collection[int]) -> str:
        """Return a SQL predicate that matches rows in any of the given cells."""
        return (
            f"{self.cell} IN ({', '.join(map(str, cell_ids))})" if cell_ids else "false"
        )

    def current_part(self) -> str:
        """Return a SQL expression for the part that currently contains a row's cell."""
        cases = [
            f"WHEN {self.is_in(ids)} THEN '{part}'"
            for part, ids in self.rewritten.items()
        ]
        return (
            f"CASE {' '.join(cases)} ELSE '{self.base}' END"
            if cases
            else f"'{self.base}'"
        )

    def followed_by(self, operation: str, **changes) -> Self:
        """Return the next version's manifest, with the given fields replaced."""
        return replace(self, version=self.version + 1, operation=operation, **changes)

    def with_edit(self, part: str, cell_ids: Collection[int]) -> Self:
        """Return a copy with the cells reassigned to ``part`` and this version marked as an edit."""
        cell_ids = set(cell_ids)
        remaining = {
            name: sorted(set(ids) - cell_ids) for name, ids in self.rewritten.items()
        }
        rewritten = {name: ids for name, ids in remaining.items() if ids} | {
            part: sorted(cell_ids)
        }
        patches = [patch.without(cell_ids) for patch in self.patches]
        return replace(self, rewritten=rewritten).with_patches(patches)

    def with_patches(self, patches: Sequence[Patch]) -> Self:
        """Return a copy with the non-empty ``patches`` and this version marked as an edit."""
        non_empty = [patch for patch in patches if patch.rows]
        return replace(
            self, patches=non_empty, edits=sorted({*self.edits, self.version})
        )


@dataclass(frozen=True)
class ManifestLog:
    """The manifests of the store in ``folder``, one small file each. Reads trigger no Spark job."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """Return all published version numbers in order."""
        files = matching_paths(
            self.spark, join_path(escape_glob(self.folder), "_manifests/*.json")
        )
        return [int(PurePosixPath(path).stem) for path in files]

    def latest(self) -> int:
        """Return the latest version number, or 0 if none has been published."""
        return max(self.versions(), default=0)

    def read(self, version: int | None = None) -> Manifest:
        """Read the manifest for ``version``, defaulting to the latest."""
        if version is None and not (version := self.latest()):
            raise FileNotFoundError(f"No bar store has been built in {self.folder}")
        if not has_glob_match(self.spark, escape_glob(self._file(version))):
            raise FileNotFoundError(
                f"The bar store in {self.folder} has no version {version}"
            )
        fields = json.loads(read_text(self.spark, self._file(version)))
        fields["patches"] = list(map(Patch.of, fields.get("patches", ())))
        return Manifest(
            **fields | {"report": BarReport.of(fields["report"]), "version": version}
        )

    def publish(self, manifest: Manifest) -> None:
        """Commit a manifest. Raise ``FileExistsError`` if another writer committed that version."""
        patches = [patch._asdict() for patch in manifest.patches]
        fields = vars(manifest) | {
            "report": manifest.report._asdict(),
            "patches": patches,
        }
        publish_text(
            self.spark, self._file(manifest.version), json.dumps(fields, default=str)
        )

    def _file(self, version: int) -> str:
        return join_path(self.folder, f"_manifests/{version:010}.json")
