"""Tracks the directories created by a run. The library never deletes any others."""

from __future__ import annotations

from contextvars import ContextVar
from posixpath import dirname
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.hadoop import resolve_path

_ACTIVE_RUN: ContextVar[Run | None] = ContextVar("open_run", default=None)


class Run:
    """Context manager that owns the scratch tables and versions written by the jobs inside it.

    Scratch tables are deleted on exit unless a result passed to :meth:`keep` depends on them. Ownership of the
    remaining tables and versions transfers to the parent run, ``within``, which defaults to the active run.
    Outside a run, nothing is tracked or deleted.
    """

    def __init__(self, spark: SparkSession, within: Run | None = None) -> None:
        self.spark = spark
        self._outer = within or _ACTIVE_RUN.get()
        self._scratch: set[str] = set()
        self._versions: set[str] = set()
        self._needed: set[str] = set()

    def __enter__(self) -> Run:
        self._token = _ACTIVE_RUN.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _ACTIVE_RUN.reset(self._token)
        self.clear_scratch()
        if self._outer:
            self._outer._scratch |= self._scratch
            self._outer._versions |= self._versions

    def keep(self, result: DataFrame) -> DataFrame:
        """Exclude the result's input files from this run's cleanup and return the result."""
        self._needed |= self._folders_of(result)
        return result

    def clear_scratch(self, *in_use: DataFrame) -> None:
        """Delete scratch tables and checkpoints not referenced by a kept result or an ``in_use`` DataFrame."""
        referenced_folders = self._needed.union(*map(self._folders_of, in_use))
        for folder in [
            folder
            for folder in self._scratch
            if self._plain(folder) not in referenced_folders
        ]:
            self._delete(folder)
            self._scratch.remove(folder)

    def remove(self, version_dir: str, subpath: str = "") -> bool:
        """Delete a version directory or a ``subpath`` of it, if this run owns it and no kept result reads it."""
        can_delete = (
            version_dir in self._versions
            and self._plain(version_dir) not in self._needed
        )
        if can_delete:
            self._delete(f"{version_dir}/{subpath}")
            if not subpath:
                self._versions.remove(version_dir)
        return can_delete

    def _delete(self, location: str) -> None:
        file_system, path = resolve_path(self.spark, location)
        file_system.delete(path, True)

    def _plain(self, location: str) -> str:
        file_system, path = resolve_path(self.spark, location)
        return file_system.makeQualified(path).toUri().getPath()

    def _folders_of(self, result: DataFrame) -> set[str]:
        """Return the result's checkpoint directories and all ancestor directories of its input files."""
        folders = set(map(self._plain, _get_checkpoint_files(result)))
        for file in result.inputFiles():
            path = unquote(urlsplit(file).path)
            while (path := dirname(path)) not in folders:
                folders.add(path)
        return folders


def register_scratch_dir(folder: str) -> None:
    """Register a new, uniquely named scratch directory with the active run, if any."""
    if run := _ACTIVE_RUN.get():
        run._scratch.add(folder)


def register_checkpoint(df: DataFrame) -> DataFrame:
    """Register a newly checkpointed DataFrame's files with the active run, if any."""
    if run := _ACTIVE_RUN.get():
        run._scratch.update(_get_checkpoint_files(df))
    return df


def register_version(folder: str) -> None:
    """Register a newly written version with the active run, if any."""
    if run := _ACTIVE_RUN.get():
        run._versions.add(folder)


def _get_checkpoint_files(df: DataFrame) -> list[str]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    rdds = (
        leaf.rdd()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRDD"
    )
    return [
        rdd.getCheckpointFile().get()
        for rdd in rdds
        if rdd.getCheckpointFile().isDefined()
    ]
