"""Run one corpus operator on a corpus folder, from a shell or a scheduler."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fillscope.llm import queries
from fillscope.session import build_session, size_shuffles


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="fillscope.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            description = inspect.getdoc(query)
            subparser = subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            subparser.add_argument(
                "corpus", help="folder with one Parquet table per input"
            )
            subparser.add_argument(
                "--save", help="write the result as Parquet to this new folder"
            )
            subparser.add_argument("--rows", type=int, default=20, help="rows to print")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = spark or build_session()
    size_shuffles(spark, args.corpus)
    result = args.query(spark, args.corpus)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=70)
