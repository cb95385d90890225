"""Expose functions as CLI subcommands.

A command is a function that takes the SparkSession, if needed, and one parameter per CLI option. Parameters
without a default become required options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import SparkSession

from wickwire.session import build_session


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]


def build_command_parser(
    program: str,
    description: str,
    commands: Iterable[Callable],
    options: Mapping[str, dict],
) -> argparse.ArgumentParser:
    """Build a parser with one subparser per command. `options` maps parameter names to `add_argument` kwargs."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        help_text = summary(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command, options)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, command: Callable, options: Mapping[str, dict]
) -> None:
    for name, parameter in inspect.signature(command).parameters.items():
        if name != "spark":
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            option = parser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **options[name]
            )
            if option.default:
                option.help = f"{option.help or ''} (default: %(default)s)"


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse `argv` and run the selected command, reusing the active SparkSession or creating one if needed."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wickwire").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session()
    command(**options)
