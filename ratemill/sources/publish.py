"""Crash-safe directory swaps that publish new data without losing or duplicating rows.

Spark's overwrite modes delete the old files before the new ones are in place. Here, new data is first written to a
staging directory next to the table. The renames that swap it in are recorded in a manifest, so if the job is
interrupted, the swap is completed the next time the table is opened.

A replaced directory is deleted only if the current process wrote all of its files. Directories from earlier runs are
never deleted: they are retained under `_replaced` for the warehouse owner to review.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Iterable, Sequence

from ratemill.sources.files import StoragePath

STAGED, REPLACED = "_staged", "_replaced"

# Spark includes the write's ID in the name of every part file.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")

# Write IDs and paths published by the current process.
_own_writes: set[str] = set()
_own_paths: set[str] = set()
_swap_lock = threading.RLock()


class TableSwap:
    """A single update to a table directory: write to `staged`, then call `publish` with the moves to apply."""

    def __init__(self, table_dir: StoragePath):
        swap_id = f"{table_dir.name}-{uuid.uuid4().hex[:12]}"
        self.table = table_dir
        self.staged, self._replaced = (
            table_dir.parent / subdir / swap_id for subdir in (STAGED, REPLACED)
        )

    def write_ids(self) -> set[str]:
        """Return the write IDs parsed from the staged file names."""
        return _list_write_ids(self.staged)

    def publish(
        self,
        outdated_dirs: Iterable[StoragePath],
        moves: Sequence[tuple[StoragePath, StoragePath]],
    ) -> None:
        """Move `outdated_dirs` out of the table and apply `moves`. If interrupted, `recover_swap` completes the swap."""
        _own_writes.update(self.write_ids())
        archive_moves = [
            (folder, self._replaced / folder.name) for folder in outdated_dirs
        ]
        prefix_len = len(self.table.parent.path) + 1
        with _swap_lock:
            relative_moves = [
                (source.path[prefix_len:], target.path[prefix_len:])
                for source, target in [*archive_moves, *moves]
            ]
            _manifest_path(self.table).create_text(json.dumps(relative_moves))
            _apply_moves(self.table.parent, relative_moves)
            _manifest_path(self.table).remove()
        deletable_dirs = [
            folder
            for original_path, folder in archive_moves
            if _is_own_write(original_path, folder)
        ]
        for folder in (
            [self._replaced]
            if len(deletable_dirs) == len(archive_moves)
            else deletable_dirs
        ):
            folder.remove()
        _own_paths.update(target.path for _, target in moves)
        self.discard()

    def discard(self) -> None:
        """Delete the staging directory and any files left in it."""
        self.staged.remove()


def recover_swap(table_dir: StoragePath) -> None:
    """Complete an interrupted swap by replaying its manifest, if there is one."""
    with _swap_lock:
        manifest = _manifest_path(table_dir)
        if manifest.exists():
            _apply_moves(table_dir.parent, json.loads(manifest.read_text()))
            manifest.rename_to(
                manifest.parent / f"{table_dir.name}-{uuid.uuid4().hex[:12]}.finished"
            )


def _manifest_path(table_dir: StoragePath) -> StoragePath:
    return table_dir.parent / STAGED / f"{table_dir.name}.json"


def _apply_moves(root: StoragePath, moves: Iterable[tuple[str, str]]) -> None:
    for source, target in moves:
        if not (root / target).exists():
            (root / source).rename_to(root / target)


def _list_write_ids(folder: StoragePath) -> set[str]:
    """Return the write IDs of the data files in `folder`, falling back to the file name for files not named by Spark."""
    names = (name for name in folder.file_names() if not name.startswith("_"))
    return {
        match[1] if (match := _WRITE_ID_PATTERN.match(name)) else name for name in names
    }


def _is_own_write(place: StoragePath, folder: StoragePath) -> bool:
    """Return whether this process published `folder` at `place` and no other writer has added files to it since."""
    return (
        not _own_paths.isdisjoint([place.path, place.parent.path])
        and _list_write_ids(folder) <= _own_writes
    )
