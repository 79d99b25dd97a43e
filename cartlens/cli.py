"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartlens.jobs import exports, loading, prediction, reports, streams
from cartlens.plans.catalog import PLANS, public_functions
from cartlens.session import get_session
from cartlens.sources.writers import write_table

_MAX_DISPLAY_ROWS = 20


def plan(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of standard tables, optionally writing Parquet."""
    if name not in PLANS:
        raise ValueError(
            f"No plan is called {name}. The plans are: {', '.join(sorted(PLANS))}"
        )
    result = PLANS[name](spark, data_dir)
    return write_table(result, output) if output else result


COMMANDS = {
    **public_functions(reports, exports, loading, prediction, streams),
    "plan": plan,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Invalid arguments print usage and exit with status 2."""
    parser = argparse.ArgumentParser(
        prog="cartlens", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=doc
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cartlens").setLevel(logging.INFO)
    try:
        result = job(get_session(f"cartlens {job.__name__}"), **options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"cartlens: {error}", file=sys.stderr)
        return 1
    result.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add job parameters after ``spark`` as positional arguments, or options if they have defaults."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        annotation = parameter.annotation
        kwargs = {"type": int if annotation is int else str}
        if annotation == Sequence[int]:
            kwargs = {"type": int, "nargs": "+"}
        if typing.get_origin(annotation) is typing.Literal:
            kwargs["choices"] = typing.get_args(annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            parser.add_argument(
                flag, default=default, help=f"default: {default}", **kwargs
            )
