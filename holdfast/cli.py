"""Command-line interface: one subcommand per entry point, with the entry point's parameters as options."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.catalog import discover_entry_points
from holdfast.plans.loans.config import CollectionsConfig
from holdfast.session import start_session
from holdfast.sources.sinks import write_parquet
from holdfast.streaming.upserts import Pace


def _read_config(path: str) -> CollectionsConfig:
    try:
        return CollectionsConfig.from_dict(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


# argparse options for each supported parameter type. Others, such as models and scorers, can only be passed from Python.
_ARGPARSE_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    int: {"type": int, "help": "default: %(default)s"},
    int | None: {"type": int},
    float: {"type": float, "help": "default: %(default)s"},
    str: {"help": "default: %(default)r"},
    date: {"type": date.fromisoformat, "help": "default: %(default)s"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
    Sequence[str]: {"nargs": "*"},
    Sequence[str] | None: {"nargs": "+"},
    CollectionsConfig: {
        "type": _read_config,
        "metavar": "FILE",
        "help": "JSON settings that differ from the defaults",
    },
    Pace: {
        "type": Pace,
        "metavar": "INTERVAL",
        "help": "keep running and look for new files, e.g. every '5 minutes'",
    },
}


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer risk and retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--inputs",
            nargs="+",
            default=["."],
            help="the tables' folder, or TABLE=PATH for each",
        )
        subparser.add_argument("--output", help="the folder to write to")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation in _ARGPARSE_OPTIONS_BY_TYPE:
                flag = f"--{parameter.name.replace('_', '-')}"
                if parameter.default is parameter.empty:
                    subparser.add_argument(flag, required=True, metavar="PATH")
                else:
                    subparser.add_argument(
                        flag,
                        default=parameter.default,
                        **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
                    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. If it doesn't write its own output, its result is written to `<output>/<job>` as Parquet."""
    jobs = discover_entry_points()
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    name, input_args, output, rows_to_show = (
        options.pop(key) for key in ("job", "inputs", "output", "show")
    )
    table_paths = dict(
        arg.split("=", 1) for arg in input_args if re.match(r"\w+=", arg)
    )
    if len(input_args) > 1 and len(table_paths) < len(input_args):
        parser.error("--inputs takes one folder, or TABLE=PATH for each table")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)

    writes_output = "output" in inspect.signature(jobs[name]).parameters
    if writes_output:
        options["output"] = output
    result = jobs[name](
        spark or start_session(f"holdfast {name}"),
        table_paths or input_args[0],
        **options,
    )
    if output and not writes_output:
        result = write_parquet(result, f"{output}/{name}")
    if rows_to_show:
        result.show(rows_to_show)
