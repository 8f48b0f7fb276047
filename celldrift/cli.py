"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from celldrift.plans import (
    alarms,
    chains,
    coverage,
    daily,
    drift,
    fleet,
    history,
    ingest,
    learning,
    loading,
    publishing,
    quality,
    replay,
    reports,
    resistance,
    rests,
    review,
    upkeep,
    voltages,
    weekly,
)
from celldrift.session import build_session
from celldrift.streaming import feeds, sessions, signals, vehicles

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingest,
    loading,
    quality,
    voltages,
    rests,
    daily,
    alarms,
    resistance,
    history,
    drift,
    weekly,
    chains,
    publishing,
    upkeep,
    replay,
    fleet,
    coverage,
    reports,
    review,
    learning,
    feeds,
    signals,
    sessions,
    vehicles,
)

_RULES_BY_SIGNAL = ("soc_rules", "temp_rules")


def discover_jobs() -> dict[str, Job]:
    """Return the jobs that the job modules export in ``__all__``, keyed by name."""
    return {
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    }


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _option_prefix(parameter: inspect.Parameter) -> str:
    """Return the prefix that disambiguates ``soc_rules`` and ``temp_rules`` options."""
    return (
        parameter.name.removesuffix("rules")
        if parameter.name in _RULES_BY_SIGNAL
        else ""
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: str, default
) -> None:
    kwargs = {"default": default, "help": "default: %(default)s"}
    if annotation == "bool":
        kwargs["action"] = argparse.BooleanOptionalAction
    elif annotation.startswith("Sequence"):
        kwargs["nargs"] = "+"
    else:
        kwargs["type"] = {"int": int, "float": float}.get(annotation.split()[0], str)
    parser.add_argument("--" + name.replace("_", "-"), **kwargs)


def build_parser(available: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser, expanding dataclass parameters into one option per field."""
    parser = argparse.ArgumentParser("celldrift", description="Run one job on Spark.")
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    parser.add_argument(
        "--save", help="new folder for the result as Parquet; else it is shown"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (available or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        for parameter in _job_parameters(job):
            default = parameter.default
            if dataclasses.is_dataclass(default):
                for field in dataclasses.fields(default):
                    option = _option_prefix(parameter) + field.name
                    _add_option(
                        subparser, option, field.type, getattr(default, field.name)
                    )
            else:
                _add_option(subparser, parameter.name, parameter.annotation, default)
    return parser


def build_job_kwargs(job: Job, options: argparse.Namespace) -> dict[str, object]:
    """Convert parsed command-line options to the job's keyword arguments."""

    def resolve_argument(parameter: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(parameter.default):
            return getattr(options, parameter.name)
        names = (field.name for field in dataclasses.fields(parameter.default))
        prefix = _option_prefix(parameter)
        return type(parameter.default)(
            **{name: getattr(options, prefix + name) for name in names}
        )

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _job_parameters(job)
    }


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job from ``available``, which defaults to :func:`discover_jobs`."""
    available = available or discover_jobs()
    options = build_parser(available).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("celldrift").setLevel(logging.INFO)
    job = available[options.job]
    result = job(
        build_session(options.master),
        options.data_dir,
        **build_job_kwargs(job, options),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()
