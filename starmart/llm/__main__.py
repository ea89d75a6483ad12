"""Command-line interface for the corpus reports."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.llm import queries
from starmart.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report on a corpus folder, and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m starmart.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, function in inspect.getmembers(queries, inspect.isfunction):
        if "corpus" in inspect.signature(function).parameters and not name.startswith(
            "_"
        ):
            help_text = inspect.getdoc(function).replace("``", "").replace("%", "%%")
            command = subparsers.add_parser(name.replace("_", "-"), help=help_text)
            command.add_argument(
                "--corpus", required=True, help="folder of Parquet tables"
            )
            command.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            command.set_defaults(report=function)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.report(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
