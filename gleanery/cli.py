"""Command-line interface. Each job is a subcommand whose options are the job's keyword-only arguments."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import time
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone

from gleanery import retention
from gleanery.catalog import Job, discover_jobs
from gleanery.commands import COMMANDS
from gleanery.errors import JobError
from gleanery.ownership import Run
from gleanery.session import build_session, size_shuffles
from gleanery.sources.files import serialize_nested_columns, total_bytes
from gleanery.workspace import Workspace, log

_NOW = object()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code. The last line printed is a JSON status summary."""
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, out_dir, show_rows, save_format = map(
        options.pop, ("job", "data", "out", "show", "save")
    )
    repeat, pause_minutes, keep_versions = map(
        options.pop, ("repeat", "pause_minutes", "keep_versions")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(options.pop("master"), options.pop("conf"))
        size_shuffles(spark, total_bytes(spark, data_dir))
        workspace = Workspace(spark, data_dir, out_dir)
        with Run(spark) as run:
            for iteration in range(repeat):
                time.sleep(60 * pause_minutes if iteration else 0)
                _run_once(job, workspace, options, show_rows, save_format)
                run.clear_scratch()
                if keep_versions is not None:
                    expired = retention.clean_up(workspace, run, keep=keep_versions)
                    workspace.report(
                        "expired_versions", retention.summarise_expired(expired)
                    )
    except Exception as error:
        if not isinstance(error, JobError):
            log.exception("%s failed", job.__name__)
        print(json.dumps({"success": False, "job": job.__name__, "error": str(error)}))
        return 1
    print(
        json.dumps({"success": True, "job": job.__name__, "out_dir": workspace.out_dir})
    )
    return 0


def _run_once(
    job: Job,
    workspace: Workspace,
    options: Mapping[str, object],
    show_rows: int,
    save_format: str | None,
) -> None:
    options = {
        name: datetime.now(timezone.utc) if value is _NOW else value
        for name, value in options.items()
    }
    df = job(workspace.spark, workspace.data_dir, workspace.out_dir, **options)
    if save_format:
        df = workspace.save(
            f"results/{job.__name__}",
            serialize_nested_columns(df) if save_format == "csv" else df,
            save_format,
        )
    if show_rows:
        df.show(show_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gleanery", description="Run one job of the directory harvest."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(
        (discover_jobs() | {command.__name__: command for command in COMMANDS}).items()
    ):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--out",
            help="the folder for outputs and changed tables (default: a new one)",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            help="Spark settings, which outrank the defaults",
            **_argparse_kwargs(Mapping),
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--save",
            choices=("parquet", "json", "csv"),
            help="also write the whole result",
        )
        subparser.add_argument(
            "--repeat",
            type=int,
            default=1,
            metavar="TIMES",
            help="how often to run the job",
        )
        subparser.add_argument(
            "--pause-minutes",
            type=float,
            default=0,
            help="how long to wait between repeats",
        )
        subparser.add_argument(
            "--keep-versions",
            type=int,
            metavar="N",
            help="expire older versions of the tables",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty
            default = "now" if hints[name] is datetime else parameter.default
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=default,
                help=None if required else f"default: {default}",
                **_argparse_kwargs(hints[name]),
            )


def _argparse_kwargs(hint: object) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for an option with this type hint."""
    if isinstance(hint, types.UnionType):
        hint = typing.get_args(hint)[0]
    kwargs_by_type = {
        bool: {"action": "store_true"},
        datetime: {"type": _instant, "metavar": "ISO_TIME|now"},
        date: {"type": date.fromisoformat, "metavar": "ISO_DATE"},
        Sequence: {"nargs": "+"},
        Mapping: {"type": _pairs, "metavar": "KEY=VALUE,..."},
        Callable: {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
    }
    return kwargs_by_type.get(typing.get_origin(hint) or hint, {"type": hint})


def _instant(text: str) -> object:
    if text == "now":
        return _NOW
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))
