"""Command-line interface for listing and running the built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.queries import (
    dimensions,
    files,
    profiling,
    quality,
    reports,
    streams,
    warehouse,
)
from tillhouse.session import build_session
from tillhouse.sources.folders import overwrite_parquet


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            warehouse,
            dimensions,
            reports,
            profiling,
            quality,
            files,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    queries = all_queries()
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        description="Retail data warehousing and data quality on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")
    run_parser = subparsers.add_parser("run", help="run a query")
    run_parser.add_argument("query", choices=queries, metavar="QUERY")
    run_parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds the tables, each as NAME.parquet",
    )
    run_parser.add_argument(
        "--target", help="where a query that stores tables keeps them"
    )
    run_parser.add_argument(
        "--output",
        help="write the result here as Parquet, instead of showing its first rows",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(query).splitlines()[0]}"
                for name, query in queries.items()
            )
        )
        return

    query = queries[args.query]
    if args.target and "target" not in inspect.signature(query).parameters:
        parser.error(f"{args.query} stores no tables, so it takes no --target")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    paths = [args.data, args.target] if args.target else [args.data]
    result = query(build_session(args.master), *paths)
    if args.output:
        overwrite_parquet(result, args.output)
    else:
        result.show(truncate=40)
