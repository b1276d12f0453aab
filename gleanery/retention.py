"""Expire superseded dataset versions.

A version is deleted only by the :class:`~gleanery.ownership.Run` that wrote it. Expired versions from earlier runs are
reported with their path and size so they can be removed manually or by storage lifecycle rules.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from posixpath import basename, dirname

from gleanery.errors import JobError
from gleanery.keyed_store import INDEXES
from gleanery.ownership import Run
from gleanery.sources import files
from gleanery.sources.buckets import list_referenced_folders
from gleanery.sources.datasets import SUCCESS_MARKER, Version
from gleanery.sources.tables import ALL_TABLES
from gleanery.streaming.starts import get_start_versions
from gleanery.workspace import Workspace

RETAINED_VERSIONS = 2
# Outputs where only the latest version matters: tables, their indexes, and workflow claims and outcomes.
SUPERSEDING_OUTPUTS = (
    *(table.name for table in ALL_TABLES),
    *(index.table.name for index in INDEXES),
    *(
        f"{cycle}/{output}"
        for cycle in ("queue_cycle", "tracker_cycle")
        for output in ("claims", "outcomes")
    ),
)


@dataclass(frozen=True)
class ExpiredVersion:
    """An expired version, or a single expired ``bucket`` of a version whose other buckets are still referenced."""

    output: str
    version: Version
    bucket: str
    size: int
    deleted: bool = False

    @property
    def path(self) -> str:
        """The directory of the expired version or bucket."""
        return f"{self.version.path}/{self.bucket}".rstrip("/")


def find_expired(
    workspace: Workspace,
    name: str,
    keep: int = RETAINED_VERSIONS,
    backups: Collection[int] = (),
) -> Iterator[ExpiredVersion]:
    """Yield the versions and buckets not needed to read an output's latest ``keep`` versions or those in ``backups``.

    Also retain the last write of each stream and workflow (used to resume after a restart), versions that a stream
    over this table may still read, data last seen by its indexes, and any write that may still be in progress.
    """
    if keep < 1:
        raise JobError("at least the newest version must be kept")
    spark = workspace.spark
    dataset = workspace.dataset(name)
    committed = dataset.versions()
    latest_by_step = {
        re.sub(r"\d+", "", version.tag): version for version in committed if version.tag
    }
    retained = {
        *committed[-keep:],
        *latest_by_step.values(),
        *(version for version in committed if version.number in backups),
    }
    required = _include_base_versions(retained, committed)
    if start_versions := get_start_versions(workspace, name):
        required |= {
            version
            for version in committed
            if version.kind == "append" or version.number in start_versions
        }
    referenced_paths = {
        folder
        for version in required
        if version.kind == "buckets"
        for folder in list_referenced_folders(dataset, version)
    }
    referenced_paths |= {
        f"{dataset.path}/{relative_path}"
        for relative_path in _find_index_references(workspace, name)
    }
    referenced_version_paths = {
        folder.rpartition("/")[0] for folder in referenced_paths
    }

    for version in dataset.begun():
        if committed and version < committed[-1] and version not in required:
            is_referenced = version.path in referenced_version_paths
            for bucket in (
                map(basename, files.find(spark, f"{version.path}/bucket=*"))
                if is_referenced
                else [""]
            ):
                if (folder := f"{version.path}/{bucket}") not in referenced_paths:
                    yield ExpiredVersion(
                        name, version, bucket, files.total_bytes(spark, folder)
                    )


def clean_up(
    workspace: Workspace,
    run: Run,
    names: Sequence[str] = SUPERSEDING_OUTPUTS,
    *,
    keep: int = RETAINED_VERSIONS,
    backups: Collection[int] = (),
) -> list[ExpiredVersion]:
    """Delete these outputs' expired versions that ``run`` owns, and return all expired versions, deleted or not.

    The success marker is removed first, so an interrupted cleanup never exposes a partial version to readers.
    """
    expired = [
        entry
        for name in names
        for entry in find_expired(workspace, name, keep, backups)
    ]
    return [
        replace(
            entry,
            deleted=run.remove(entry.version.path, SUCCESS_MARKER)
            and run.remove(entry.version.path, entry.bucket),
        )
        for entry in expired
    ]


def summarise_expired(expired: Sequence[ExpiredVersion]) -> dict[str, object]:
    """Build a report of fully or partially deleted versions, bytes freed and expired bytes remaining."""
    deleted = [entry for entry in expired if entry.deleted]
    return {
        "deleted_versions": sorted(
            {f"{entry.output}/{basename(entry.version.path)}" for entry in deleted}
        ),
        "bytes_freed": sum(entry.size for entry in deleted),
        "expired_bytes_left": sum(
            {entry.path: entry.size for entry in expired if not entry.deleted}.values()
        ),
    }


def _find_index_references(workspace: Workspace, table_name: str) -> Iterator[str]:
    """Yield each ``<version>/<bucket or file>`` referenced by the table's indexes, at most one table copy per index.

    Retaining these lets an index refresh incrementally from the changed buckets instead of copying the whole table.
    """
    for index in INDEXES:
        if index.of.name == table_name:
            index_buckets, _ = workspace.stored(index.table)
            yield from (
                f"{basename(dirname(path))}/{basename(path)}"
                for path in index_buckets.source
            )


def _include_base_versions(
    retained: Collection[Version], committed: Sequence[Version]
) -> set[Version]:
    """Return the retained versions and their dependencies. Each append depends on the preceding version."""
    required, is_dependency = set(), False
    for version in reversed(committed):
        if is_dependency or version in retained:
            required.add(version)
            is_dependency = version.kind == "append"
    return required
