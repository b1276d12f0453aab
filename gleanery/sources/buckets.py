"""Parquet tables hash-partitioned into buckets by their lookup column.

A key lookup reads only the matching buckets, and an upsert rewrites only the affected ones. Rewritten buckets go
into a new version, whose manifest also references the unchanged buckets. Each row is therefore in exactly one file,
and every write is atomic, which an in-place overwrite cannot guarantee.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from posixpath import basename

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.operators.joins import broadcast_if_small, materialize_with_weighted_count
from gleanery.ownership import register_version
from gleanery.session import create_empty_df
from gleanery.sources import files
from gleanery.sources.datasets import Dataset, Version
from gleanery.sources.tables import Table

# Target rows per bucket. A table is rebucketed once the average exceeds twice this, keeping lookup cost constant.
BUCKET_ROWS = 200_000
FEWEST_BUCKETS, MOST_BUCKETS = 16, 1 << 16
# Tombstone flag: a change row with this column set deletes the stored row instead of replacing it.
DELETED_COLUMN = "_gone"

_MANIFEST_FILE = "_buckets.json"


@dataclass(frozen=True)
class Buckets:
    """A table split into ``count`` buckets. ``homes`` maps each non-empty bucket to its version and row count.

    If the table is a copy of another, ``source`` records the source files and directories.
    """

    dataset: Dataset
    table: Table
    count: int = 1
    homes: dict[int, tuple[str, int]] = field(default_factory=dict)
    source: Sequence[str] = ()

    @classmethod
    def at(cls, version: Version | None, dataset: Dataset, table: Table) -> Buckets:
        """Return the bucket layout as of a version, or an empty layout if the version is None or not bucketed."""
        if version is None or version.kind != "buckets":
            return cls(dataset, table)
        return cls(dataset, table, **_read_manifest(dataset, version))

    def folders(self, bucket_ids: Iterable[int] | None = None) -> list[str]:
        """Return the paths of the given buckets, or of all buckets by default."""
        return _get_bucket_paths(self.dataset, self.homes, bucket_ids)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all buckets, or only those that the lookup values in ``keys`` hash to."""
        return self._load(
            self.folders(
                self._sizes(keys, self.count)
                if keys is not None and self.homes
                else None
            )
        )

    def write(
        self,
        changes: DataFrame | None,
        append_df: DataFrame | None,
        tag: str = "",
        source: Iterable[str] = (),
    ) -> None:
        """Append the rows of ``append_df`` as is, then upsert ``changes`` by key."""
        spark, table = self.dataset.spark, self.table
        append_df = (
            create_empty_df(spark, table.schema)
            if append_df is None
            else append_df.select(table.columns)
        )
        incoming_keys = append_df.select(table.lookup)
        if changes is not None:
            changes, weighted_count = materialize_with_weighted_count(
                changes, [table.key]
            )
            incoming_keys = incoming_keys.union(changes.select(table.lookup))

        incoming_counts = self._sizes(incoming_keys, self.count)
        count = self._count_for(
            sum(incoming_counts.values()) + sum(size for _, size in self.homes.values())
        )
        buckets_to_rewrite = incoming_counts if count == self.count else self.homes
        df = self._load(self.folders(buckets_to_rewrite)).unionByName(append_df)
        if changes is not None:
            unchanged_df = df.join(
                broadcast_if_small(changes.select(table.key), weighted_count),
                table.key,
                "left_anti",
            )
            upserts_df = (
                changes.filter(~F.col(DELETED_COLUMN))
                if DELETED_COLUMN in changes.columns
                else changes
            )
            df = unchanged_df.select(table.columns).unionByName(
                upserts_df.select(table.columns)
            )

        version = self.dataset.next_version("buckets", tag)
        locations = {
            bucket_id: entry
            for bucket_id, entry in self.homes.items()
            if bucket_id not in buckets_to_rewrite
        }
        locations |= {
            bucket_id: (basename(version.path), size)
            for bucket_id, size in self._sizes(df, count).items()
        }
        manifest = json.dumps(
            {"count": count, "homes": locations, "source": sorted(source)}
        )
        # Write the manifest before the data so that the success marker commits both.
        files.write_text(spark, f"{version.path}/{_MANIFEST_FILE}", manifest)
        register_version(version.path)
        # Rebalancing lets several tasks write a bucket skewed by a hot key.
        bucketed_df = df.withColumn("bucket", self._bucket(count)).hint(
            "rebalance", "bucket"
        )
        files.write(
            bucketed_df.sortWithinPartitions("bucket", table.lookup),
            version.path,
            "parquet",
            ["bucket"],
            "append",
        )

    def _count_for(self, rows: int) -> int:
        required_buckets = -(-rows // (self.table.bucket_rows or BUCKET_ROWS))
        if self.count >= FEWEST_BUCKETS and required_buckets <= 2 * self.count:
            return self.count
        return min(max(required_buckets, FEWEST_BUCKETS), MOST_BUCKETS)

    def _bucket(self, count: int) -> Column:
        table = self.table
        value = F.col(table.lookup).cast(
            StructType.fromDDL(table.schema)[table.lookup].dataType
        )
        return F.pmod(
            F.xxhash64(table.neighbourhood(value) if table.neighbourhood else value),
            F.lit(count),
        )

    def _sizes(self, rows: DataFrame, count: int) -> dict[int, int]:
        """Return the row count per bucket. Collects at most ``MOST_BUCKETS`` pairs to the driver."""
        return dict(rows.groupBy(self._bucket(count)).count().collect())

    def _load(self, paths: Sequence[str]) -> DataFrame:
        return files.read_trees(self.dataset.spark, paths, self.table.schema)


def list_referenced_folders(dataset: Dataset, version: Version) -> list[str]:
    """Return all bucket paths in a version's manifest, including those stored in older versions."""
    return _get_bucket_paths(dataset, _read_manifest(dataset, version)["homes"], None)


def _read_manifest(dataset: Dataset, version: Version) -> dict:
    manifest = json.loads(
        files.read_text(dataset.spark, f"{version.path}/{_MANIFEST_FILE}")
    )
    return manifest | {
        "homes": {
            int(bucket_id): tuple(entry)
            for bucket_id, entry in manifest["homes"].items()
        }
    }


def _get_bucket_paths(
    dataset: Dataset,
    homes: dict[int, tuple[str, int]],
    bucket_ids: Iterable[int] | None,
) -> list[str]:
    selected_ids = homes if bucket_ids is None else homes.keys() & bucket_ids
    return [
        f"{dataset.path}/{homes[bucket_id][0]}/bucket={bucket_id}"
        for bucket_id in sorted(selected_ids)
    ]
