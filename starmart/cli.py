"""Command-line interface with one command per job and one option per function parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.audits import arrivals
from starmart.audits import customers as customer_audits
from starmart.audits import keys as key_audits
from starmart.audits import products as product_audits
from starmart.audits import sales as sales_audits
from starmart.audits import values as value_audits
from starmart.incremental import customers as customer_merges
from starmart.incremental import fact, parking, restatement, star, summary
from starmart.incremental import products as product_merges
from starmart.jobs import (
    curation,
    database,
    extracts,
    ingestion,
    provisioning,
    refresh,
    retention,
    transformation,
)
from starmart.models import (
    forecast,
    late_shipment,
    product_lines,
    recommendations,
    repeat_purchase,
    segments,
)
from starmart.plans.rules import Rules
from starmart.reports import customers, history, orders, products, revenue
from starmart.runtime.session import build_session
from starmart.sources.csv_folder import write_csv
from starmart.sources.jdbc import Database
from starmart.sources.warehouse import Warehouse
from starmart.steps import joins as join_steps
from starmart.steps import rows as row_steps
from starmart.steps import values as value_steps
from starmart.streaming import customers as customer_streams
from starmart.streaming import extracts as extract_streams
from starmart.streaming import sales as sales_streams
from starmart.streaming.runner import Inbox

# Public functions in these modules become commands if they take a SparkSession or Warehouse first.
COMMAND_MODULES = {
    "job": (
        provisioning,
        ingestion,
        transformation,
        curation,
        refresh,
        retention,
        extracts,
        database,
    ),
    "merge": (
        star,
        customer_merges,
        product_merges,
        fact,
        restatement,
        parking,
        summary,
    ),
    "stream": (extract_streams, customer_streams, sales_streams),
    "audit": (
        key_audits,
        value_audits,
        customer_audits,
        product_audits,
        sales_audits,
        arrivals,
    ),
    "report": (revenue, products, orders, customers, history),
    "model": (
        segments,
        repeat_purchase,
        recommendations,
        forecast,
        late_shipment,
        product_lines,
    ),
    "step": (value_steps, row_steps, join_steps),
}

_RESULT_TYPES = (DataFrame, StreamingQuery, bool, type(None))
_PARSERS = {int: int, float: float, Rules: Rules}
_PARSERS |= dict.fromkeys([date, date | None], date.fromisoformat)
_OPTION_HELP = {
    "source": "folder of tables, delivery or warehouse to read",
    "warehouse": "location of the warehouse; where optional, leaving it out makes a dry run",
    "as_of": "the day that counts as today; default: today",
    DataFrame: "path of a Parquet table",
    Database: 'JSON file with "url", and optionally "properties", "connections" and "batch_size"',
    Inbox: "folder into which Parquet files arrive",
}


def get_commands(group: str) -> dict[str, Callable]:
    """Return a group's functions, keyed by command name."""
    commands = {}
    for module in COMMAND_MODULES[group]:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ != module.__name__ or name.startswith("_"):
                continue
            type_hints = list(typing.get_type_hints(function).values())
            if (
                type_hints[0] in (SparkSession, Warehouse)
                and type_hints[-1] in _RESULT_TYPES
            ):
                commands[name.replace("_", "-")] = function
    return commands


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Build and query the warehouse."
    )
    groups = parser.add_subparsers(required=True, metavar="GROUP")
    for group, modules in COMMAND_MODULES.items():
        group_help = _get_doc_summary(sys.modules[modules[0].__package__])
        subparsers = groups.add_parser(group, help=group_help).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, function in get_commands(group).items():
            command_parser = subparsers.add_parser(
                name,
                help=_get_doc_summary(function),
                description=inspect.getdoc(function),
            )
            _add_options(command_parser, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark config not set by ``build_session`` comes from ``spark-submit``."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()

    if getattr(options, "warehouse", "") is None:
        print(
            "No --warehouse was given, so no table of this run is kept.",
            file=sys.stderr,
        )
    result = options.function(**_build_arguments(spark, options))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        _output_result(result, options)
    elif result is False:
        print("This batch was applied before; nothing changed.")


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "").replace("%", "%%")


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parser.set_defaults(function=function)
    type_hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if type_hints[name] is SparkSession:
            continue
        required = parameter.default is parameter.empty
        default = date.today() if name == "as_of" else parameter.default
        help_text = _OPTION_HELP.get(name) or _OPTION_HELP.get(type_hints[name])
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_PARSERS.get(type_hints[name], str),
            required=required,
            default=None if required else default,
            help=help_text or (None if required else "default: %(default)s"),
        )
        if type_hints[name] is Inbox:
            parser.add_argument(
                "--poll-seconds", type=int, help="keep running at this interval"
            )
    if type_hints["return"] is DataFrame:
        parser.add_argument("--output", help="new folder for the whole result")
        parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        parser.add_argument(
            "--show", type=int, default=50, help="rows to print without --output"
        )


def _build_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    builders = {
        SparkSession: lambda _: spark,
        Warehouse: lambda location: Warehouse(spark, location),
        DataFrame: lambda path: spark.read.parquet(path),
        Inbox: lambda path: Inbox(path, options.poll_seconds),
        Database: lambda path: Database(
            **json.loads(Path(path).read_text(encoding="utf-8"))
        ),
    }
    type_hints = typing.get_type_hints(options.function)
    raw_args = {
        name: getattr(options, name, None) for name in type_hints if name != "return"
    }
    return {
        n: builders[type_hints[n]](v) if type_hints[n] in builders else v
        for n, v in raw_args.items()
    }


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if not options.output:
        df.show(options.show, truncate=False)
    elif options.format == "csv":
        write_csv(df, options.output)
    else:
        df.write.parquet(options.output)
