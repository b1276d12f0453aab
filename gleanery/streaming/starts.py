"""Marker files recording the table version each stream started from; version 0 is the original input."""

from __future__ import annotations

from posixpath import basename

from gleanery.errors import JobError
from gleanery.sources import files
from gleanery.workspace import Workspace


def get_start_versions(
    workspace: Workspace, table: str, stream: str = "*"
) -> list[int]:
    """Return the recorded start versions for one stream or, by default, all streams over the table."""
    return [
        int(basename(marker))
        for marker in files.find(
            workspace.spark, _get_start_marker_path(workspace, table, stream, "*")
        )
    ]


def validate_start_version(
    workspace: Workspace, table: str, stream: str, version: int
) -> None:
    """Record the start version on the first run, and raise ``JobError`` if it later differs.

    A stream cannot retract rows, so it must not resume after its source table has been overwritten.
    """
    if not (recorded_versions := get_start_versions(workspace, table, stream)):
        files.write_text(
            workspace.spark,
            _get_start_marker_path(workspace, table, stream, version),
            "",
        )
    elif recorded_versions != [version]:
        raise JobError(
            f"{table} was replaced after the stream began; start again with a new output folder"
        )


def _get_start_marker_path(
    workspace: Workspace, table: str, stream: str, version: int | str
) -> str:
    return f"{workspace.out_dir}/streams/starts/{table}/{stream}/{version}"
