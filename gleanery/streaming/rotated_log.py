"""Access a text log and its rotated files, identifying files by content because rotation renames them.

A position is a byte offset into one file, plus a digest of the file's first bytes and the bytes just before the
offset. It stays valid when the file is renamed or copied, and does not match a different file that reuses the name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs

from gleanery.sources.task_files import resolve_path

Position = dict[str, int | str]

START_POSITION: Position = {"bytes": 0}

_DIGEST_BYTES = 1 << 10
# A rotation suffix is either an index that increases with age, or a date with an optional time.
_ROTATION_SUFFIX_PATTERN = re.compile(
    r"\.(?P<age>\d{1,4})|[-.](?P<date>\d{4}[-_T\d]{4,})"
)


def get_position(file: pa.NativeFile, offset: int) -> Position:
    """Return the position for a byte offset in the file."""
    sample_size = min(offset, _DIGEST_BYTES)
    sample = file.read_at(sample_size, 0) + file.read_at(
        sample_size, offset - sample_size
    )
    return {"bytes": offset, "digest": hashlib.sha256(sample).hexdigest()}


def contains_position(file: pa.NativeFile, position: Position) -> bool:
    """Return whether the position is in this file. A position with no digest matches any sufficiently long file."""
    offset = position["bytes"]
    return (
        0 < offset <= file.size()
        and position.items() <= get_position(file, offset).items()
    )


class RotatedLog:
    """A log file and its rotated siblings, such as ``<name>.1``, ``<name>.2`` or ``<name>-20250301``."""

    def __init__(self, location: str) -> None:
        self._location = location

    def files(self) -> Iterator[pa.NativeFile]:
        """Yield open files, newest first, closing each when the next is requested.

        The directory is listed only if iteration continues past the active log file.
        """
        file_system, _ = resolve_path(self._location)
        for path in self._paths():
            try:
                file = file_system.open_input_file(path)
            except FileNotFoundError:
                continue
            with file:
                yield file

    def stretches(self, start: Position, end: Position) -> list[tuple[int, Position]]:
        """Return a (start byte, end position) range for each file between two positions, oldest first."""
        while True:
            rotated_files = self._rotated()
            ranges = self._stretches(start, end)
            # Retry after a concurrent rotation, which may have caused a file to be visited twice.
            if rotated_files == self._rotated():
                break
        if ranges is None:
            raise self.lost()
        return ranges

    def lost(self) -> OSError:
        """Build the error for a position that no longer exists in any log file."""
        return OSError(
            f"{self._location} has been cut short or replaced, and no rotated file holds what was read of it; "
            "put that file back uncompressed, or start again with a new output folder"
        )

    def _stretches(
        self, start: Position, end: Position
    ) -> list[tuple[int, Position]] | None:
        ranges = []
        for file in self.files():
            if file.size() and (ranges or contains_position(file, end)):
                stop = get_position(file, file.size()) if ranges else end
                if contains_position(file, start) and start["bytes"] <= stop["bytes"]:
                    return [(start["bytes"], stop), *ranges]
                ranges.insert(0, (0, stop))
        return (
            ranges
            if start == START_POSITION and (ranges or end == START_POSITION)
            else None
        )

    def _paths(self) -> Iterator[str]:
        yield resolve_path(self._location)[1]
        yield from (path for path, _ in self._rotated())

    def _rotated(self) -> list[tuple[str, int]]:
        """Return the path and modification time of each rotated file, newest first."""
        file_system, path = resolve_path(self._location)
        sort_keys = {
            (entry.path, entry.mtime_ns): (
                suffix["date"] or "",
                -int(suffix["age"] or 0),
            )
            for entry in file_system.get_file_info(
                fs.FileSelector(dirname(path), allow_not_found=True)
            )
            if (
                suffix := _ROTATION_SUFFIX_PATTERN.fullmatch(
                    entry.path.removeprefix(path)
                )
            )
        }
        return sorted(sort_keys, key=sort_keys.get, reverse=True)
