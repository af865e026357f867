"""Versioned table layout, with one folder per write:

    <table>/version=7/mode=upsert/hour=2025032011/part-....parquet

Overwriting Parquet in place loses data if the job fails midway, so each version is committed with
a single rename. Its manifest lists the active folders, and readers scan only those.
"""

import json
from enum import StrEnum, auto
from typing import NamedTuple

from eventpulse.sources.files import Folder

_MANIFEST = "_manifest.json"


class WriteMode(StrEnum):
    """How a write affects existing rows."""

    REPLACE = auto()
    REPLACE_PERIODS = auto()
    APPEND = auto()
    UPSERT = auto()
    COMPACT = auto()


class Part(NamedTuple):
    """One version's data files for one partition. `rows` is the row count of the whole version."""

    version: int
    mode: str
    subfolder: str
    rows: int

    @property
    def period(self) -> int:
        """The partition value as an integer, e.g. 20250320."""
        return int(self.subfolder.partition("=")[2].replace("-", "") or 0)


class Snapshot(NamedTuple):
    """The table state at a given version. Version 0 is the empty table."""

    version: int
    parts: list[Part]
    note: dict


class VersionStore:
    """Manages the versions under `root`, each partitioned by period if `split` is set.

    Versions published by this instance are deleted once they have been unreferenced for
    `keep_versions` subsequent writes, which gives in-flight readers time to finish.
    """

    def __init__(self, root: Folder, split: str | None, keep_versions: int):
        self._root = root
        self._split = split
        self._keep = keep_versions
        self._own: set[int] = set()

    def latest(self) -> Snapshot:
        return self._last_of(self._numbers())

    def path(self, part: Part) -> str:
        return (self._folder(part.version) / f"mode={part.mode}" / part.subfolder).path

    def unused_folders(self) -> list[str]:
        return [self._folder(version).path for version in sorted(self._unused())]

    def publish(
        self,
        data_dir: Folder,
        row_count: int,
        mode: WriteMode,
        base: Snapshot,
        note: dict,
    ) -> None:
        """Commit `data_dir` as the version after `base`. Fails if another writer committed it."""
        version = base.version + 1
        subfolders = data_dir.names() if self._split else [""]
        new_parts = [
            Part(version, mode, subfolder, row_count) for subfolder in subfolders
        ]
        replaced_periods = {
            part.period for part in new_parts if mode == WriteMode.REPLACE_PERIODS
        }
        retained_parts = [
            part
            for part in base.parts
            if mode != WriteMode.REPLACE and part.period not in replaced_periods
        ]
        manifest = {
            "split": self._split,
            "parts": retained_parts + new_parts,
            "note": note,
        }
        with self._root.staging() as staging_dir:
            data_dir.move_to(staging_dir / f"mode={mode}")
            staging_dir.write_text(_MANIFEST, json.dumps(manifest))
            staging_dir.move_to(self._folder(version))
        self._own.add(version)
        if len(self._own) > self._keep:
            for expired_version in self._own & self._unused():
                self._folder(expired_version).remove()
                self._own.remove(expired_version)

    def _numbers(self) -> list[int]:
        names = self._root.names()
        if unexpected := [name for name in names if not name.startswith("version=")]:
            raise ValueError(
                f"{self._root.path} is no table of this library: it holds {unexpected[0]}"
            )
        return sorted(int(name.removeprefix("version=")) for name in names)

    def _last_of(self, versions: list[int]) -> Snapshot:
        if not versions:
            return Snapshot(0, [], {})
        if (text := self._folder(versions[-1]).read_text(_MANIFEST)) is None:
            raise ValueError(
                f"{self._root.path} is no table of this library: it has no manifest"
            )
        manifest = json.loads(text)
        if manifest["parts"] and manifest["split"] != self._split:
            raise ValueError(f"{self._root.path} is not split by {self._split}")
        return Snapshot(
            versions[-1], [Part(*part) for part in manifest["parts"]], manifest["note"]
        )

    def _unused(self) -> set[int]:
        versions = self._numbers()
        old_versions = versions[: max(len(versions) - self._keep, 0)]
        return set(old_versions[:-1]) - {
            part.version for part in self._last_of(old_versions).parts
        }

    def _folder(self, version: int) -> Folder:
        return self._root / f"version={version}"
