"""Fault injection helpers."""

from pathlib import Path
from unittest.mock import patch

from wakeline.storage.files import Location


class Crash(Exception):
    """A simulated application crash."""


def crash_during_rewrite(after_moves: int = 0):
    """Return a patch that fails a write once old data is moved aside and `after_moves` staged folders are in place."""
    original_move_to = Location.move_to
    remaining_moves = iter(range(after_moves))

    def move_or_crash(source: Location, target: Location):
        if ".staging/" in source.uri and next(remaining_moves, None) is None:
            raise Crash
        original_move_to(source, target)

    return patch.object(Location, "move_to", move_or_crash)


def corrupt_files(data_dir: str, pattern: str) -> None:
    """Corrupt the matching data files so that any job that reads one fails."""
    files = list(Path(data_dir).glob(f"{pattern}/part-*"))
    assert files
    for file in files:
        file.write_bytes(b"ruined for the test")
