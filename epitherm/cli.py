"""Run any job from the command line. A job's parameters become its options."""

import argparse
import dataclasses
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from epitherm.errors import JobError
from epitherm.plans import (
    alerts,
    climate,
    evaluation,
    exploration,
    grid,
    imports,
    ingest,
    outbreaks,
    places,
    preparation,
    readable_models,
    scoring,
    training,
    training_table,
    updates,
)
from epitherm.session import build_session
from epitherm.sources.csv_files import read_exported_csv, write_csv
from epitherm.streaming import climate as climate_streams
from epitherm.streaming import reports as report_streams
from epitherm.streaming import requests as request_streams

JOB_MODULES = (
    imports,
    ingest,
    places,
    grid,
    climate,
    training_table,
    exploration,
    outbreaks,
    alerts,
    preparation,
    training,
    evaluation,
    readable_models,
    scoring,
    updates,
    climate_streams,
    report_streams,
    request_streams,
)
JOBS: dict[str, Callable] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: object
) -> None:
    """Add a CLI option for a parameter, or one option per field if it is a dataclass."""
    if dataclasses.is_dataclass(param_type):
        for field in dataclasses.fields(param_type):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        option_kwargs = {"action": "store_true"}
    elif typing.get_origin(param_type) is Sequence:
        option_kwargs = {"type": typing.get_args(param_type)[0], "nargs": "*"}
    else:
        option_kwargs = {"type": param_type}
    if default is inspect.Parameter.empty:
        option_kwargs["required"] = True
    else:
        option_kwargs.update(default=default, help=f"default: {default}")
    parser.add_argument("--" + name.replace("_", "-"), **option_kwargs)


def _resolve_argument(parameter: inspect.Parameter, options: dict) -> object:
    param_type = parameter.annotation
    if dataclasses.is_dataclass(param_type):
        return param_type(
            **{
                field.name: options[field.name]
                for field in dataclasses.fields(param_type)
            }
        )
    return options[parameter.name]


def _write_and_reload(result: DataFrame, path: str) -> DataFrame:
    """Write the result to a new directory and read it back to avoid recomputing it."""
    if path.endswith("csv"):
        write_csv(result, path)
        return read_exported_csv(result.sparkSession, path, result.schema)
    result.write.parquet(path, mode="errorifexists")
    return result.sparkSession.read.parquet(path)


def build_parser(jobs: Mapping[str, Callable], program: str) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            _add_option(
                command, parameter.name, parameter.annotation, parameter.default
            )
        command.add_argument(
            "--save-as",
            help="new folder for the whole result; CSV if it ends in csv, else Parquet",
        )
        command.add_argument(
            "--show", type=int, default=25, help="result rows to print (default: 25)"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "epitherm",
) -> int:
    """Run the selected job and print the first rows of its result. Return exit code 1 on a ``JobError``."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epitherm").setLevel(logging.INFO)
    job = jobs[options["job"]]
    spark = build_session(f"{program} {options['job']}")
    try:
        result = job(
            spark,
            **{
                parameter.name: _resolve_argument(parameter, options)
                for parameter in _get_job_parameters(job)
            },
        )
    except JobError as exc:
        print(f"{options['job']} stopped: {exc}", file=sys.stderr)
        return 1
    if options["save_as"]:
        result = _write_and_reload(result, options["save_as"])
    if options["show"]:
        result.show(options["show"])
    return 0
