"""Command-line interface: ``python -m closebook <query> <input> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from closebook.errors import ClosebookError
from closebook.plans import (
    bookings,
    close,
    costs,
    crm,
    estimates,
    revenue,
    streams,
    uploads,
    workbooks,
)
from closebook.session import build_session

log = logging.getLogger("closebook")

QUERY_MODULES = (
    workbooks,
    uploads,
    crm,
    bookings,
    revenue,
    costs,
    close,
    streams,
    estimates,
)


def discover_queries(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per optional parameter."""
    parser = argparse.ArgumentParser(
        prog="closebook", description="Run a reporting query or job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in discover_queries(modules).items():
        summary = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        for parameter in list(inspect.signature(query).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write all rows to Parquet instead"
        )
        subparser.set_defaults(query=query)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = QUERY_MODULES
) -> int:
    """Run a query. Return exit code 1 if an input, commit or publication is rejected."""
    arguments = vars(build_parser(modules).parse_args(argv))
    query, num_rows, output_path = (
        arguments.pop(name) for name in ("query", "show", "save")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = query(build_session(), **arguments)
    except ClosebookError as error:
        log.error("%s", error)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    option = f"--{parameter.name.replace('_', '-')}"
    default = date.today() if parameter.name == "run_date" else parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        converter = date.fromisoformat if arg_type is date else arg_type
        help_text = None if default is None else "default: %(default)s"
        parser.add_argument(option, type=converter, default=default, help=help_text)
