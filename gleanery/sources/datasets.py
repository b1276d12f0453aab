"""Output datasets stored as numbered version directories.

Nothing is overwritten in place. Every write goes to a new directory, and only directories with Spark's
``_SUCCESS`` marker are read, so an interrupted job leaves existing data intact. A dataset supports
one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanery.errors import JobError
from gleanery.ownership import register_scratch_dir, register_version
from gleanery.sources import files, small_files
from gleanery.sources.files import SUCCESS_MARKER

# A version holds a full snapshot, appended rows, or rewritten buckets.
VERSION_KINDS = ("full", "append", "buckets")


@dataclass(frozen=True, order=True)
class Version:
    """A single write to a dataset. ``kind`` is one of ``VERSION_KINDS``."""

    number: int
    kind: str
    tag: str
    path: str


@dataclass(frozen=True)
class Dataset:
    """A directory of versions named ``<number>.<kind>[.<tag>]``."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def begun(self) -> list[Version]:
        """Return all versions, including uncommitted ones, oldest first."""
        return sorted(
            self._version(basename(folder))
            for folder in files.find(self.spark, f"{self.path}/[0-9]*.*")
        )

    def versions(self, tag: str = "") -> list[Version]:
        """Return the committed versions, oldest first, optionally filtered by tag."""
        markers = files.find(
            self.spark, f"{self.path}/[0-9]*.*{tag and '.'}{tag}/{SUCCESS_MARKER}"
        )
        return sorted(self._version(basename(dirname(marker))) for marker in markers)

    def current(self, max_version: int | None = None) -> list[Version]:
        """Return the latest committed non-append version and subsequent appends, without checking older versions.

        Versions numbered above ``max_version``, if given, are ignored.
        """
        active_versions = []
        for version in reversed(self.begun()):
            if (max_version is None or version.number <= max_version) and files.find(
                self.spark, f"{version.path}/{SUCCESS_MARKER}"
            ):
                active_versions.append(version)
                if version.kind != "append":
                    break
        return active_versions[::-1]

    def tagged(self, tag: str) -> Version | None:
        """Return the version committed by the step with this tag, or None if there is none."""
        return next(iter(self.versions(tag)), None) if tag else None

    def next_version(self, kind: str, tag: str) -> Version:
        """Return the version that the next write will create."""
        number = 1 + max((version.number for version in self.begun()), default=0)
        return self._version(f"{number:06d}.{kind}.{tag}".rstrip("."))

    def write(
        self,
        df: DataFrame,
        kind: str = "full",
        tag: str = "",
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Write the next version. Appends are staged and then renamed, so streaming readers never see partial data."""
        version = self.next_version(kind, tag)
        if kind == "append":
            register_scratch_dir(
                staging_path := f"{self.path}/unfinished-{uuid.uuid4().hex}"
            )
            files.write(df, staging_path, self.file_format, partition_by)
            files.rename(self.spark, staging_path, version.path)
        else:
            files.write(df, version.path, self.file_format, partition_by)
        register_version(version.path)
        return version

    def write_folders(self, df: DataFrame, partition_by: Sequence[str]) -> Version:
        """Write the next full version as many small partitions. ``df`` must be sorted by ``partition_by``."""
        version = self.next_version("full", "")
        small_files.write(df, version.path, self.file_format, partition_by)
        register_version(version.path)
        return version

    def write_clustered(
        self, df: DataFrame, key: str, num_buckets: int
    ) -> tuple[Version, DataFrame]:
        """Write the next full version and return it with a bucketed DataFrame that joins on ``key`` without a shuffle."""
        version = self.next_version("full", "")
        bucketed_df = files.write_clustered(df, version.path, key, num_buckets)
        register_version(version.path)
        return version, bucketed_df

    def load(self, versions: Sequence[Version], schema: StructType | str) -> DataFrame:
        """Read the given versions into a single DataFrame."""
        return files.read(
            self.spark, [version.path for version in versions], self.file_format, schema
        )

    def _version(self, folder: str) -> Version:
        number, kind, *tag = folder.split(".", 2)
        if kind not in VERSION_KINDS:
            raise JobError(
                f"{self.path}/{folder} is no version that this release can read"
            )
        return Version(int(number), kind, "".join(tag), f"{self.path}/{folder}")
