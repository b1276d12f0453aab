"""Helpers that make workflows with multiple writes safe to restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.operators.runs import build_notification
from gleanery.session import run_concurrently
from gleanery.sources.tables import Table
from gleanery.workspace import Workspace


@dataclass(frozen=True)
class Cycle:
    """A snapshot of the cities claimed by a cycle, taken before the cycle updates them.

    Every write in the cycle carries its ``tag``, and the city table is written last.
    """

    tag: str
    cities: DataFrame


def begin_cycle(
    workspace: Workspace, name: str, table: Table, candidates: DataFrame
) -> Cycle | None:
    """Resume an interrupted cycle, or claim the candidates and mark them as running.

    Returns ``None`` if there is nothing to process.
    """
    claims = workspace.dataset(f"{name}/claims")
    cities = workspace.dataset(table.name)
    for latest_claim in claims.versions()[-1:]:
        tag = f"{name}-{latest_claim.number}"
        if cities.tagged(f"{tag}-running") and not cities.tagged(tag):
            return Cycle(tag, claims.load([latest_claim], candidates.schema))

    claim = claims.write(candidates)
    cycle = Cycle(f"{name}-{claim.number}", claims.load([claim], candidates.schema))
    if cycle.cities.isEmpty():
        return None
    workspace.upsert(
        table,
        cycle.cities.withColumn("trigger_status", F.lit("running")),
        tag=f"{cycle.tag}-running",
    )
    return cycle


def end_cycle(
    workspace: Workspace,
    cycle: Cycle,
    table: Table,
    outcomes: DataFrame,
    writes: Sequence[Callable[[], object]],
) -> None:
    """Run ``writes`` and save one notification per city to the outbox, then upsert the city outcomes."""
    notifications = outcomes.select(
        "full_path", "succeeded", *alias_columns(**build_notification())
    )
    run_concurrently(
        workspace.spark,
        *writes,
        lambda: workspace.save("outbox", notifications, "json", tag=cycle.tag),
    )
    workspace.upsert(table, outcomes, tag=cycle.tag)
