"""Detect which keys in a micro-batch have late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import is_true
from gleanery.operators.joins import KeyedBatch, skew_safe_join
from gleanery.session import materialize_and_measure
from gleanery.sources.tables import Table
from gleanery.workspace import Workspace


class ArrivingKeys:
    """The distinct keys of a batch, each with its stored state, if any, and its earliest new event time as ``since``.

    A key is late if any of its new events is at or before the ``last_seen`` time in its stored state.
    """

    def __init__(
        self, batch_df: DataFrame, time: str, workspace: Workspace, state_table: Table
    ) -> None:
        key = state_table.key
        keys = KeyedBatch(batch_df.groupBy(key).agg(F.min(time).alias("since")), key)
        is_late = is_true(F.col("since") <= F.col("last_seen"))
        self.rows, counts = materialize_and_measure(
            keys.rows.join(workspace.read(state_table, for_batch=keys), key, "left"),
            late=F.count_if(is_late),
        )
        self.in_order = self.rows.filter(~is_late)
        self.any_late = counts["late"] > 0
        self._workspace, self._late = workspace, self.rows.filter(is_late).select(
            key, "since"
        )

    def of_late(self, table: Table, *, with_since: bool = False) -> DataFrame:
        """Read the table's rows for late keys from their buckets, after bucketing any newly appended rows."""
        self._workspace.arrange(table)
        late_keys = KeyedBatch(self._late, table.lookup)
        df = self._workspace.read(table, for_batch=late_keys)
        return skew_safe_join(
            df, late_keys.rows, [late_keys.key], "inner" if with_since else "left_semi"
        )
