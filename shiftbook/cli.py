"""Command-line interface for running any job or report on a directory of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftbook.catalog import get_entry_points
from shiftbook.config import Policy


def _policy(text: str) -> Policy:
    return Policy(**dict.fromkeys(text.split(","), True))


# CLI options keyed by parameter name. Each subcommand exposes only those its function accepts.
_OPTIONS = {
    "store_dir": {"help": "output folder, kept from run to run (default: a new one)"},
    "landing_dir": {
        "help": "folder in which the punches land (default: punches.parquet in data_dir)"
    },
    "output_dir": {
        "help": "folder for the files that the job writes (default: a new one)"
    },
    "run_date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "run_id": {"help": "the id from which those of new rows follow"},
    "batch_bytes": {
        "type": int,
        "help": "how many bytes of deliveries a stream takes in one batch",
    },
    "file_names": {
        "nargs": "+",
        "help": "the files to withdraw (default: those with a punch without a time)",
    },
    "start": {
        "type": date.fromisoformat,
        "help": "first date to report on or to predict",
    },
    "end": {"type": date.fromisoformat, "help": "last date to report on"},
    "policy": {
        "type": _policy,
        "help": f"comma-separated, of: {', '.join(option.name for option in fields(Policy))}",
    },
}


def _add_command(subparsers, name: str, function: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(function)
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        argument_default=argparse.SUPPRESS,
    )
    subparser.add_argument("data_dir", help="folder of the input tables")
    subparser.add_argument(
        "--output", default=None, help="write the result here instead of showing it"
    )
    for parameter in inspect.signature(function).parameters:
        if parameter in _OPTIONS:
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
            )
    subparser.set_defaults(function=function)


def run_command(
    program: str,
    description: str,
    queries: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the query named in ``argv``, then show its first rows or write the full result as Parquet."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in queries.items():
        _add_command(subparsers, name, function)
    options = vars(parser.parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("output")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shiftbook").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"{program} {function.__name__}").getOrCreate()
    result = function(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run an attendance job or report."""
    run_command("shiftbook", "Time and attendance on Spark.", get_entry_points(), argv)
