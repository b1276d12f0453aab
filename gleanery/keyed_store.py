"""Point lookups and updates for cities and venues, without full table scans or rewrites.

The queue is bucketed by queue key and the venues by venue id. Every other lookup key has a secondary index: a copy
of the table bucketed by that key. Before each read, the index is refreshed from the files added to or removed from
its base table by any job. Updates only touch the base table, so an interrupted job cannot leave the two inconsistent.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions.expressions import alias_columns
from gleanery.functions.paths import city_path
from gleanery.operators import queue, rules, venue_table
from gleanery.operators.joins import KeyedBatch, skew_safe_join
from gleanery.session import materialize, run_concurrently
from gleanery.sources import files
from gleanery.sources.buckets import DELETED_COLUMN, Buckets
from gleanery.sources.tables import (
    CITY_QUEUE,
    RESTAURANTS,
    SCRAPED_VENUES,
    SCRAPING_LOGS,
    Table,
)
from gleanery.workspace import Workspace


@dataclass(frozen=True)
class Index:
    """A secondary index on the base table ``of``, keyed by an extra ``column`` computed by ``value``."""

    of: Table
    column: str
    value: Callable[[], Column]

    @property
    def table(self) -> Table:
        """The table that stores the index."""
        name = f"indexes/{self.of.name}_by_{self.column}"
        schema = f"{self.of.schema}, {self.column} string"
        return Table(name, schema, key="id", looked_up_by=self.column)


QUEUE_BY_ID = Index(CITY_QUEUE, "row_id", partial(F.col, "id"))
QUEUE_BY_PATH = Index(CITY_QUEUE, "path", partial(city_path, "url"))
VENUES_BY_PATH = Index(RESTAURANTS, "path", partial(city_path, "city_path"))
LOGS_BY_QUEUE_KEY = Index(SCRAPING_LOGS, "full_path", partial(F.col, "city_path"))
INDEXES = (QUEUE_BY_ID, QUEUE_BY_PATH, VENUES_BY_PATH, LOGS_BY_QUEUE_KEY)


@dataclass(frozen=True)
class KeyedStore:
    """Key-based access to a workspace's queue, venues and run log. Tables are bucketed on first access."""

    workspace: Workspace

    def prepare(self) -> None:
        """Bucket the tables and refresh all indexes up front instead of on first access."""
        bucketing_tasks = [
            partial(self.workspace.arrange, table)
            for table in (CITY_QUEUE, RESTAURANTS)
        ]
        run_concurrently(
            self.workspace.spark,
            *bucketing_tasks,
            partial(self._catch_up, LOGS_BY_QUEUE_KEY),
        )
        refresh_tasks = [
            partial(self._catch_up, index)
            for index in (QUEUE_BY_ID, QUEUE_BY_PATH, VENUES_BY_PATH)
        ]
        run_concurrently(self.workspace.spark, *refresh_tasks)

    def queue_rows(self, keys: DataFrame) -> DataFrame:
        """Join each distinct ``lookup_key`` to the queue rows that match on queue key or ``path``."""
        by_key = self._matches(
            CITY_QUEUE,
            keys.select("lookup_key", F.col("lookup_key").alias("full_path")),
        )
        by_path = self._matches(
            QUEUE_BY_PATH,
            keys.select("lookup_key", city_path("lookup_key").alias("path")),
        )
        by_path_only = by_path.filter("full_path != lookup_key")
        return materialize(
            by_key.withColumn("path", QUEUE_BY_PATH.value()).unionByName(by_path_only)
        )

    def everything_about(self, queue_df: DataFrame) -> DataFrame:
        """Union :meth:`queue_rows` output with its venues and log rows in a common schema, each once per lookup key."""
        venues = self._matches(
            VENUES_BY_PATH, queue_df.select("lookup_key", "path").distinct()
        )
        logs = self._matches(
            LOGS_BY_QUEUE_KEY, queue_df.select("lookup_key", "full_path").distinct()
        )
        projections = [
            queue_df.select(
                "lookup_key",
                F.lit(CITY_QUEUE.name),
                "id",
                "city",
                "trigger_status",
                "updated_at",
            ),
            venues.select(
                "lookup_key",
                F.lit(RESTAURANTS.name),
                "id",
                "name",
                "type",
                "updated_at",
            ),
            logs.select(
                "lookup_key",
                F.lit(SCRAPING_LOGS.name),
                "id",
                "city_name",
                "status",
                "started_at",
            ),
        ]
        return reduce(DataFrame.union, projections).toDF(
            "lookup_key", "source", "row_id", "name", "label", "changed_at"
        )

    def city(self, key: str) -> DataFrame:
        """Look up a city by URL, path or queue key and return its related rows (see :meth:`everything_about`)."""
        return self.everything_about(self.queue_rows(self._row(lookup_key=key)))

    def venue(self, venue_id: str) -> DataFrame:
        """Look up a venue by id. The result is empty if it does not exist."""
        return self._matches(RESTAURANTS, self._row(venue_id=venue_id)).select(
            RESTAURANTS.columns
        )

    def set_status(
        self, row_id: str, status: str, as_of: datetime, message: str | None = None
    ) -> DataFrame:
        """Update and return one queue row. An error counts as a retry; a completion sets the last scrape time."""
        if status not in queue.STATUSES:
            raise JobError(f"a status is one of {', '.join(queue.STATUSES)}")
        updates = queue.build_status_update(
            F.lit(status),
            F.lit(as_of),
            message=F.lit(message),
            errors=F.lit(int(status == "error")),
            completed_at=F.lit(as_of if status == "completed" else None),
        )
        existing = self._matches(QUEUE_BY_ID, self._row(row_id=row_id))
        updated = materialize(existing.withColumns(updates).select(CITY_QUEUE.columns))
        if updated.isEmpty():
            raise JobError(f"the queue has no row {row_id}")
        self.workspace.upsert(CITY_QUEUE, updated)
        return updated

    def replace_venue(self, record: Mapping[str, object], as_of: datetime) -> DataFrame:
        """Validate and upsert one flat venue record, and return the resulting row."""
        parsed = self._row(text=json.dumps(record, default=str)).select(
            F.from_json(
                "text", SCRAPED_VENUES.schema, {"mode": "FAILFAST", "timeZone": "UTC"}
            ).alias("record")
        )
        validated = rules.apply_rules(
            parsed.select("record.*"),
            venue_table.constraints() | rules.not_null_rules("city_path"),
        )
        venue_id, violations = validated.select("venue_id", "violations").first()
        if violations:
            raise JobError(
                f"the record breaks the constraints on {', '.join(violations)}"
            )
        updated = materialize(
            venue_table.upsert(
                self.venue(venue_id), validated, as_of, changes_only=True
            )
        )
        self.workspace.upsert(RESTAURANTS, updated)
        return updated

    def _row(self, **values: str) -> DataFrame:
        columns = alias_columns(
            **{name: F.lit(value) for name, value in values.items()}
        )
        return self.workspace.spark.range(1, numPartitions=1).select(*columns)

    def _matches(self, source: Table | Index, keys: DataFrame) -> DataFrame:
        """Inner-join ``keys`` to a table or index, reading only the buckets for those keys."""
        if isinstance(source, Index):
            self._catch_up(source)
            table = source.table
        else:
            self.workspace.arrange(table := source)
        key_batch = KeyedBatch(keys.select(table.lookup).distinct(), table.lookup)
        return skew_safe_join(
            self.workspace.read(table, for_batch=key_batch),
            keys,
            [table.lookup],
            "inner",
        )

    def _catch_up(self, index: Index) -> None:
        spark, (buckets, unbucketed) = self.workspace.spark, self.workspace.stored(
            index.of
        )
        current_paths = {
            *buckets.folders(),
            *map(unquote, [] if unbucketed is None else unbucketed.inputFiles()),
        }
        target, _ = self.workspace.stored(index.table)
        new_paths = sorted(current_paths - set(target.source))
        stale_paths = sorted(set(target.source) - current_paths)
        if not new_paths and not stale_paths:
            return

        def read_rows(paths: Sequence[str]) -> DataFrame:
            return files.read_trees(spark, paths, index.of.schema).withColumn(
                index.column, index.value()
            )

        if len(new_paths) == len(current_paths) or not all(
            files.find(spark, path) for path in stale_paths
        ):
            Buckets(target.dataset, target.table).write(
                None, read_rows(sorted(current_paths)), source=current_paths
            )
        else:
            new_rows = read_rows(new_paths)
            old_rows = read_rows(stale_paths)
            added = new_rows.subtract(old_rows)
            removed = old_rows.subtract(new_rows)
            changes = added.withColumn(DELETED_COLUMN, F.lit(False)).union(
                removed.withColumn(DELETED_COLUMN, F.lit(True))
            )
            target.write(changes, None, source=current_paths)
