"""Command-line interface. Each job, report and stream is a subcommand with options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import streaming
from tallyhouse.plans import bank, intake, sales, telecom
from tallyhouse.plans.sales.ledger import CleanedLedger
from tallyhouse.session import build_session
from tallyhouse.sources.stored import StoredTable

COMMANDS: dict[str, Callable] = {
    name: getattr(package, name)
    for package in (telecom, bank, sales, intake, streaming)
    for name in package.__all__
}


def _command_parameters(func: Callable) -> list[inspect.Parameter]:
    _, *params_after_spark = inspect.signature(func).parameters.values()
    return params_after_spark


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif name == "file_names":
        parser.add_argument(
            flag, type=json.loads, help='JSON, such as {"bank_loans": "loan.asc"}'
        )
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, (str, int, float)):
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    else:
        parser.add_argument(
            flag,
            type=json.loads,
            default=json.dumps(list(default)),
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry. Each settings dataclass field becomes an option."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Customer analytics on Spark."
    )
    parser.add_argument(
        "--database", help="the database in which tables are registered"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in COMMANDS.items():
        description = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        defaults: dict[str, object] = {"output_dir": None}
        for parameter in _command_parameters(func):
            default = parameter.default
            defaults |= (
                asdict(default) if is_dataclass(default) else {parameter.name: default}
            )
        for option, default in defaults.items():
            _add_option(subparser, option, default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command. Write a DataFrame result under ``<output-dir>/results``, or show it if that is unset."""
    func, arg_values = COMMANDS[args.command], vars(args)

    def resolve_argument(parameter: inspect.Parameter) -> object:
        if is_dataclass(parameter.default):
            return replace(
                parameter.default,
                **{field: arg_values[field] for field in asdict(parameter.default)},
            )
        return arg_values[parameter.name]

    if args.database:
        spark.catalog.setCurrentDatabase(args.database)
    result = func(spark, *map(resolve_argument, _command_parameters(func)))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, CleanedLedger):
        print(f"Kept {result.lines_after} of {result.lines_before} lines.")
    elif args.output_dir:
        StoredTable(spark, f"{args.output_dir}/results/{args.command}").replace(result)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the command in a new Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)
