"""The command line: run the order job, or list and run the built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from orderloom.catalog import QueryFunction, discover_queries
from orderloom.jobs.launcher import Deployment
from orderloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    queries = discover_queries()
    parser = _build_parser(list(queries))
    args, remaining_args = parser.parse_known_args(argv)

    if args.command == "orders":
        Deployment.from_arguments(remaining_args).run(build_session("orderloom orders"))
    elif remaining_args:
        parser.error(f"unrecognized arguments: {' '.join(remaining_args)}")
    elif args.command == "list":
        for name, query in queries.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        query = queries[args.query]
        if args.target and "target" not in inspect.signature(query).parameters:
            parser.error(f"{args.query} stores nothing, so it takes no --target")
        _run_query(query, args)


def _build_parser(query_names: list[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("orderloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("orders", add_help=False, help="run the order job")
    subparsers.add_parser("list", help="list the queries")
    run_parser = subparsers.add_parser("run", help="run a query on a data folder")
    run_parser.add_argument("query", choices=query_names, metavar="QUERY")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    run_parser.add_argument(
        "--target", help="the folder in which a job keeps its tables and progress"
    )
    run_parser.add_argument(
        "--output", help="a new Parquet folder for the result (default: show it)"
    )
    return parser


def _run_query(query: QueryFunction, args: argparse.Namespace) -> None:
    spark = build_session(f"orderloom {args.query}")
    options = {"target": args.target} if args.target else {}
    result = query(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
