"""Command-line interface with one subcommand per report or job and options derived from function signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tripledger.defaults import REPORT_DAY
from tripledger.ingest import folder
from tripledger.operators.validation import Rules
from tripledger.plans import (
    adhoc,
    archives,
    classic,
    drivers,
    forecasts,
    lines,
    loads,
    places,
    speed,
    trips,
    upkeep,
    volume,
)
from tripledger.session import build_session
from tripledger.streaming import monitors

_MODULES = (
    loads,
    upkeep,
    lines,
    archives,
    classic,
    volume,
    speed,
    drivers,
    trips,
    places,
    forecasts,
    monitors,
)

# Argument converter for each type annotation. Parameters of other types keep their defaults.
_OPTION_TYPES = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    Rules: Rules,
}

_ROWS_SHOWN = 50


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_commands() -> dict[str, Callable]:
    """Return a mapping of subcommand names to their functions."""
    return get_public_functions(folder, *_MODULES) | {"run_sql": adhoc.run_sql}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="tripledger", description="Validate, store and analyse delivery trips."
    )
    run_command(parser, get_commands(), argv)


def run_command(
    parser: argparse.ArgumentParser,
    commands: Mapping[str, Callable],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the subcommand selected by ``argv``, then save its result or show the first rows."""
    _add_commands(parser, commands)
    options = vars(parser.parse_args(argv))
    func = commands[options.pop("command")]
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripledger").setLevel(logging.INFO)

    result = func(build_session(), **options)
    if save_to:
        result.write.parquet(save_to)
    elif isinstance(result, DataFrame):
        result.show(_ROWS_SHOWN, truncate=60)


def _add_commands(
    parser: argparse.ArgumentParser, commands: Mapping[str, Callable]
) -> None:
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in commands.items():
        description = inspect.getdoc(func)
        signature = inspect.signature(func)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in signature.parameters.values():
            if parameter.annotation in _OPTION_TYPES:
                _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to", help="a new folder for the whole result, as Parquet"
            )


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    converter = _OPTION_TYPES[parameter.annotation]
    if parameter.default is parameter.empty:
        subparser.add_argument(flag, type=converter, required=True)
    else:
        default = (
            date.today() + (parameter.default - REPORT_DAY)
            if parameter.annotation is date
            else parameter.default
        )
        subparser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )
