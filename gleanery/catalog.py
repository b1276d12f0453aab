"""Job discovery and lookup of each job's equivalent SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from gleanery import plans, sources, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs in :mod:`gleanery.plans` and :mod:`gleanery.streaming`, keyed by name.

    A job is any public function whose first two parameters are ``(spark, data_dir)``.
    """
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(member).parameters
                )[:2] == ["spark", "data_dir"]:
                    jobs[name] = member
    return jobs


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB SQL equivalent of a job run with default options, or return None if there is none.

    In the SQL files, ``{{name}}`` includes the shared subquery ``name.sql`` from :mod:`gleanery.sources`.
    """
    sql_file = (
        resources.files(inspect.getmodule(job).__package__) / f"{job.__name__}.sql"
    )
    return _expand_sql_includes(sql_file) if sql_file.is_file() else None


def _expand_sql_includes(sql_file: Traversable) -> str:
    include_dir = resources.files(sources)
    sql = sql_file.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: _expand_sql_includes(include_dir / f"{match[1]}.sql"),
        sql,
    )
