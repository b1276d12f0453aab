"""Command-line entry point: ``python -m gleanery.llm QUERY --data FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gleanery.llm import queries
from gleanery.ownership import Run
from gleanery.session import build_session, size_shuffles
from gleanery.sources.files import total_bytes

Query = Callable[[SparkSession, str], DataFrame]

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(
    argv: Sequence[str] | None = None, choices: Mapping[str, Query] = QUERIES
) -> None:
    """Run the selected query on a corpus and write the result as Parquet."""
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in choices.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder with the corpus tables"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    size_shuffles(spark, total_bytes(spark, args.data))
    with Run(spark):
        args.query(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
