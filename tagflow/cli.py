"""Command-line interface. Each command maps to a library function, and its options to that function's parameters.

DataFrame parameters are passed as directory paths. A returned DataFrame is displayed, or written to Parquet
if `--out` is given.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tagflow.commands import JOBS, REPORTS, STREAMS
from tagflow.functions.arguments import LowerBound, parse_lower_bound
from tagflow.schemas import KEYED_LANDING_BY_RUN, LANDING_BY_RUN, RAW_POST
from tagflow.sources.archive import (
    scan_page_outlines,
    scan_pages,
    scan_posts,
    scan_requests,
)
from tagflow.sources.json_lines import scan_lines
from tagflow.sources.zones import scan_landing
from tagflow.streaming.runner import watch_folder, watch_landing

COMMANDS = JOBS | STREAMS | REPORTS

_MAX_DISPLAY_ROWS = 50

# Reader for each DataFrame parameter, keyed by parameter name.
_READERS = {
    "posts": scan_posts,
    "archive": scan_posts,
    "outlines": scan_page_outlines,
    "saved_pages": scan_pages,
    "authors": lambda spark, path: spark.read.parquet(path),
    "lines": scan_lines,
    "requests": scan_requests,
    "landed": partial(scan_landing, schema=LANDING_BY_RUN),
    "keyed": partial(scan_landing, schema=KEYED_LANDING_BY_RUN),
}
_STREAM_READERS = {
    "posts": partial(watch_folder, schema=RAW_POST),
    "landed": partial(watch_landing, schema=LANDING_BY_RUN),
}

# Parsers for option strings, keyed by the parameter's type annotation.
_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
    LowerBound: parse_lower_bound,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser(
        "tagflow", "Collect, deliver and analyse posts by hashtag.", COMMANDS
    )
    args = parser.parse_args(argv)
    run_command(
        COMMANDS, args, _STREAM_READERS if args.command in STREAMS else _READERS
    )


def run_command(
    commands: Mapping[str, Callable],
    args: argparse.Namespace,
    readers: Mapping[str, Callable],
) -> None:
    """Run a command in the SparkSession configured by `spark-submit`, falling back to a local session."""
    options = dict(vars(args))
    name = options.pop("command")
    output_path = options.pop("out", None)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tagflow").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"tagflow {name}").getOrCreate()
    input_dfs = {
        key: readers[key](spark, path)
        for key, path in options.items()
        if key in readers
    }
    result = commands[name](
        **options | input_dfs | _get_spark_kwargs(commands[name], spark)
    )
    if output_path is not None:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def build_parser(
    program: str, program_description: str, commands: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description=program_description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in commands.items():
        description = inspect.getdoc(function)
        signature = inspect.signature(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in signature.parameters.values():
            if parameter.annotation is not SparkSession:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_argument_options(parameter),
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--out", metavar="FOLDER", help="a new folder to save the result in"
            )
    return parser


def _build_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    default = parameter.default
    if annotation is DataFrame:
        return {"required": True, "metavar": "FOLDER"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction, "default": default}
    if isinstance(default, tuple):
        return {
            "nargs": "+",
            "default": default,
            "help": f"default: {' '.join(default) or 'none'}",
        }
    if default is inspect.Parameter.empty:
        return {"required": True, "type": _PARSERS[annotation]}
    return {
        "type": _PARSERS[annotation],
        "default": default,
        "help": "default: %(default)s",
    }


def _get_spark_kwargs(
    function: Callable, spark: SparkSession
) -> dict[str, SparkSession]:
    return {"spark": spark} if "spark" in inspect.signature(function).parameters else {}
