"""Atomic overwrite of a directory or selected subdirectories: readers see all old rows or all new rows.

New files are written once, in their final layout, to `<target>.staging`. A single marker file commits the
change, then the directories are moved into place. If this is interrupted, readers find the remaining data in
staging, and the next write completes the moves. This requires atomic renames, as on HDFS and local disks.

Existing data is never deleted: replaced files are moved to `<target>.replaced`, for the owner to expire.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from wakeline.storage.files import Location, WorkFolder

# Marker files: `ready` means the change is fully written; `applied` means a later run has recovered it.
_READY = "ready"
_APPLIED = "applied"


class Change:
    """A staged overwrite of `target`, or some of its subdirectories, with the data written to `rows`."""

    def __init__(self, target: Location, name: str):
        self._target = target
        self._folder = target.beside(".staging") / name
        self._replaced = target.beside(".replaced") / name
        self.rows = self._folder / "rows"

    @classmethod
    @contextmanager
    def begin(cls, target: Location) -> Iterator["Change"]:
        """Start a new change. Staged files are discarded unless the block reaches `commit`."""
        staging_dir = WorkFolder(target.beside(".staging"), "change")
        try:
            yield cls(target, staging_dir.name)
        except Exception:
            if not (staging_dir / _READY).exists():
                staging_dir.remove()
            raise
        staging_dir.remove(first=_READY)

    @classmethod
    def unfinished(cls, target: Location) -> "Change | None":
        """Return the change that is committed but not yet fully moved into place, if any."""
        staging_root = target.beside(".staging")
        for name in staging_root.names():
            if (staging_root / name / _READY).exists() and not (
                staging_root / name / _APPLIED
            ).exists():
                return cls(target, name)
        return None

    def commit(
        self,
        written_dirs: Sequence[str] | None = None,
        dropped_dirs: Sequence[str] = (),
    ) -> None:
        """Publish the staged data, replacing the whole target or only `written_dirs` and `dropped_dirs`."""
        (self._folder / "extent.json").create(
            json.dumps({"filled": written_dirs, "emptied": dropped_dirs})
        )
        (self._folder / _READY).create()
        self._move_into_place()

    def finish(self) -> None:
        """Complete an interrupted change. An earlier run owns its directory, so it is marked, not removed."""
        self._move_into_place()
        (self._folder / _APPLIED).create()

    def root_for(self, subdir: str | None = None) -> Location | None:
        """Return the current read root for `subdir` (default: the whole target), or `None` if it was dropped."""
        written_dirs, dropped_dirs = self.extent()
        if written_dirs is None:
            return self.rows if self.rows.exists() else self._target
        if subdir in dropped_dirs:
            return None
        return (
            self.rows
            if subdir in written_dirs and (self.rows / subdir).exists()
            else self._target
        )

    def extent(self) -> tuple[list[str] | None, list[str]]:
        """Return the written and dropped subdirectories recorded by `commit`."""
        manifest = json.loads((self._folder / "extent.json").read_text())
        return manifest["filled"], manifest["emptied"]

    def _move_into_place(self) -> None:
        written_dirs, dropped_dirs = self.extent()
        if written_dirs is None:
            _swap_directory(self.rows, self._target, self._replaced)
            return
        if not self._target.exists():
            (self._target / "_SUCCESS").create()
        for name in written_dirs:
            _swap_directory(
                self.rows / name, self._target / name, self._replaced / name
            )
        for name in dropped_dirs:
            _backup_if_exists(self._target / name, self._replaced / name)


def _swap_directory(source: Location, target: Location, backup: Location) -> None:
    if source.exists():
        _backup_if_exists(target, backup)
        source.move_to(target)


def _backup_if_exists(target: Location, backup: Location) -> None:
    if target.exists():
        target.move_to(backup)
