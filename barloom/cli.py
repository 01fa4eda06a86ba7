"""Command-line interface. Each public ``Commands`` method is a subcommand, and its parameters are the CLI arguments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.commands import HEALTH_COMMANDS, UNHEALTHY_STATUSES, Commands
from barloom.errors import BarloomError
from barloom.functions.days import exchange_today
from barloom.plans.run import Result, Run
from barloom.prices.closes import PriceDataset
from barloom.schemas import INPUT_SCHEMAS
from barloom.session import build_session
from barloom.sources.datasets import read_input
from barloom.sources.folders import Folder
from barloom.sources.warehouse import Warehouse

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 on a ``BarloomError`` and 2 if a health check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    try:
        command = getattr(_build_commands(args), args.method)
        result = command(
            **{
                name: getattr(args, name)
                for name in inspect.signature(command).parameters
            }
        )
        result = Result(result) if isinstance(result, DataFrame) else result
        _output_result(result, args)
    except BarloomError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    is_unhealthy = (
        args.method in HEALTH_COMMANDS
        and result.rows.filter(col("status").isin(*UNHEALTHY_STATUSES)).count()
    )
    return 2 if is_unhealthy else 0


def _build_commands(args: argparse.Namespace) -> Commands:
    spark = build_session()
    root = args.warehouse or Warehouse.scratch(spark).root
    warehouse = Warehouse(spark, root, args.database, args.provider)
    if args.data_dir:
        available_inputs = [
            name
            for name in INPUT_SCHEMAS
            if Folder(spark, f"{args.data_dir}/{name}.parquet").exists()
        ]
        warehouse = warehouse.reading(
            **{
                name: read_input(spark, args.data_dir, name)
                for name in available_inputs
            }
        )
    run = Run(args.run_id or Run().run_id, args.execution_date, args.backfill)
    return Commands(
        warehouse, run, PriceDataset(args.exchange, args.dataset_version), args.strict
    )


def _output_result(result: Result, args: argparse.Namespace) -> None:
    if args.output:
        result.rows.write.parquet(args.output)
    else:
        result.rows.show(args.show, truncate=False)
    if result.findings is not None:
        print("Findings:")
        result.findings.show(args.show, truncate=False)
    for name, value in result.counts.items():
        print(f"{name}: {value}")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse", help="folder of the tables; without it a scratch folder is used"
    )
    common.add_argument(
        "--database", help="catalog database in which the tables are registered"
    )
    common.add_argument(
        "--provider", default="parquet", help="format of the catalog tables"
    )
    common.add_argument(
        "--data-dir",
        help="folder of Parquet datasets to read in place of the warehouse's tables",
    )
    common.add_argument("--run-id", help="by default a random one")
    common.add_argument(
        "--execution-date", "--as-of", type=date.fromisoformat, default=exchange_today()
    )
    common.add_argument(
        "--backfill",
        action="store_true",
        help="mark the rows that this run writes as backfilled",
    )
    common.add_argument("--exchange", default=PriceDataset.exchange)
    common.add_argument("--dataset-version", default=PriceDataset.version)
    common.add_argument(
        "--strict", action="store_true", help="stop on the first finding"
    )
    common.add_argument(
        "--output",
        help="write all result rows to this new Parquet folder instead of showing some",
    )
    common.add_argument("--show", type=int, default=20, help="how many rows to show")
    parser = argparse.ArgumentParser(
        prog="barloom", description="End-of-day market data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if inspect.isfunction(method) and not name.startswith("_"):
            doc = inspect.getdoc(method)
            subparser = subparsers.add_parser(
                name.replace("_", "-"), parents=[common], help=doc, description=doc
            )
            subparser.set_defaults(method=name)
            for parameter in list(inspect.signature(method).parameters.values())[1:]:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI argument for a parameter: a flag if boolean, positional if it has no default, otherwise an option."""
    origin = get_origin(parameter.annotation)
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = (
        get_args(parameter.annotation)[0]
        if origin in (UnionType, Sequence)
        else parameter.annotation
    )
    kwargs = {
        "type": _PARSERS.get(arg_type, arg_type),
        "nargs": "+" if origin is Sequence else None,
    }
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )
