"""Command-line interface. Each registered job is a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tripmart.commands import JOBS
from tripmart.session import build_session
from tripmart.sources import ConnectorWarehouse, JdbcSource
from tripmart.streaming.runner import Pace
from tripmart.workspace import intermediate_tables

_HELP = {
    "source": "a folder of Parquet tables, or a jdbc: URL",
    "warehouse": "the warehouse's folder; by default a fresh one in spark.checkpoint.dir",
    "output": "the folder to replace",
    "handoff": "the folder that the stages of this run share",
    "month": "yyyy-MM or unknown; by default the latest month",
    "star": "destinations or routes",
}
_SETTINGS_FILES = {
    "source": ("--connection", "JSON with the further arguments of JdbcSource"),
    "warehouse": (
        "--connector",
        "JSON with the arguments of a ConnectorWarehouse to use instead",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    spark = build_session()
    with intermediate_tables():
        result = job(spark, **_resolve_arguments(spark, options))
        if result is None:
            return
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(truncate=40)


def _resolve_arguments(spark: SparkSession, options: dict[str, Any]) -> dict[str, Any]:
    """Replace the source, warehouse and trigger options with the objects they configure.

    Connection settings are read from files to keep passwords out of the process list.
    """
    connection = options.pop("connection", None)
    connector = options.pop("connector", None)
    if str(options.get("source")).startswith("jdbc:"):
        options["source"] = JdbcSource(spark, options["source"], **(connection or {}))
    if connector:
        options["warehouse"] = ConnectorWarehouse(spark, **connector)
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    return options


def _json_file(path: str) -> dict[str, Any]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmart", description="Run a warehouse job or report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--save", help="a new folder for the result, instead of a preview"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    if isinstance(default, Pace):
        parser.add_argument(
            "--every", help='keep running, with a batch every e.g. "5 minutes"'
        )
        parser.add_argument("--files-per-batch", type=int)
        return
    kwargs: dict[str, Any] = {"required": True}
    if default is not parameter.empty:
        kwargs = {"default": default, "help": "default: %(default)s"}
    if parameter.name in _HELP:
        kwargs["help"] = _HELP[parameter.name]
    if isinstance(default, bool):
        kwargs["action"] = "store_true"
    elif isinstance(default, (int, float)):
        kwargs["type"] = type(default)
    elif "Sequence" in parameter.annotation:
        kwargs["nargs"] = "+"
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
    if parameter.name in _SETTINGS_FILES:
        option, help_text = _SETTINGS_FILES[parameter.name]
        parser.add_argument(option, type=_json_file, metavar="FILE", help=help_text)
