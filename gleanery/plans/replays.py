"""Exactly-once processing of an append-only log across reruns and interruptions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from gleanery.sources.tables import Table
from gleanery.workspace import Workspace

# Digests of the text log lines already applied to the work list.
REPLAYED_LOG_LINES = Table("replayed_log_lines", "digest binary", key="digest")


def apply_once(
    workspace: Workspace,
    state_table: Table,
    df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call ``process_batch`` with the unprocessed rows and a write tag, then record their keys in ``state_table``.

    Rows are claimed before processing, so an interrupted run resumes with the same batch before any newer rows.
    """
    claims_name = f"claims/for_{state_table.name}"
    is_resumed = True
    while is_resumed:
        last_committed_version = max(
            (
                version.number
                for version in workspace.versions(state_table.name)
                if version.tag
            ),
            default=0,
        )
        tag = f"{state_table.name}-{last_committed_version + 1}"
        is_resumed = workspace.dataset(claims_name).tagged(tag) is not None
        claimed_rows = workspace.save(
            claims_name,
            df.join(workspace.read(state_table), state_table.key, "left_anti"),
            tag=tag,
        )
        process_batch(claimed_rows, tag)
        workspace.append(state_table, claimed_rows, tag=tag)
