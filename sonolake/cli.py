"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sonolake.plans import (
    anomalies,
    daily,
    device_health,
    exchange,
    experiments,
    followup,
    knowledge,
    loading,
    modeling,
    quality,
    reporting,
    stored,
    streams,
    technicians,
    telemetry,
)
from sonolake.session import get_job_session
from sonolake.sources.formats import write_csv

Job = Callable[..., DataFrame | StreamingQuery]

_MODULES = [
    daily,
    loading,
    exchange,
    reporting,
    stored,
    quality,
    telemetry,
    device_health,
    anomalies,
    technicians,
    experiments,
    modeling,
    followup,
    knowledge,
    streams,
]

# argparse settings by parameter type. Parameters of other types, such as a text encoder, can only be set from Python.
_OPTIONS = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[float]: {"type": float, "nargs": "+"},
}


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in the job modules that return a DataFrame or StreamingQuery, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(function)["return"] in (DataFrame, StreamingQuery)
    }


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if type_hints[name] not in _OPTIONS:
            continue
        is_required = parameter.default is parameter.empty
        kwargs = (
            {"required": True}
            if is_required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", **_OPTIONS[type_hints[name]], **kwargs
        )
    if type_hints["return"] is DataFrame:
        parser.add_argument(
            "--save",
            help="store the result there, as CSV if the name ends in .csv, else as Parquet",
        )


def build_parser(offered: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build the argument parser for the ``offered`` jobs, defaulting to all discovered jobs."""
    parser = argparse.ArgumentParser(
        prog="sonolake", description="Spark jobs for a remote ultrasound service."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job in offered or discover_jobs().values():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Sequence[Job] = (),
) -> None:
    """Run one job. Await termination of a streaming query; save a DataFrame if requested, otherwise show it."""
    options = vars(build_parser(offered).parse_args(argv))
    jobs_by_name = {job.__name__: job for job in offered} or discover_jobs()
    job = jobs_by_name[options.pop("job")]
    output_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sonolake").setLevel(logging.INFO)

    result = job(spark or get_job_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path is None:
        result.show()
    elif output_path.endswith(".csv"):
        write_csv(result, output_path, mode="error")
    else:
        result.write.parquet(output_path)
