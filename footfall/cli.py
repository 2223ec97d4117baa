"""Command-line interface: `footfall JOB DATA_DIR [options]`, with one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Sequence
from datetime import date, datetime

from footfall.arguments import ArgumentError
from footfall.catalog import Job, all_jobs
from footfall.plans.audits.layout import SchemaValidationError
from footfall.session import build_session

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run a job (from the catalog by default), show or save its result and return the exit code."""
    jobs = jobs or all_jobs()
    args = build_parser(jobs).parse_args(argv)
    job_func = jobs[args.job]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        job_kwargs = {
            parameter.name: _value(parameter, args)
            for parameter in _get_job_parameters(job_func)
        }
        result_df = job_func(build_session(args.master), args.data_dir, **job_kwargs)
    except (ArgumentError, FileExistsError, SchemaValidationError) as error:
        print(error, file=sys.stderr)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=60)
    return 0


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "data_dir", help="the folder that holds the tables as NAME.parquet"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common_parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser = argparse.ArgumentParser(
        prog="footfall", description="Behaviour-event jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in jobs.items():
        docstring = inspect.getdoc(job_func)
        summary = docstring.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=docstring
        )
        for parameter in _get_job_parameters(job_func):
            _add_parameter(subparser, parameter)
    return parser


def _get_job_parameters(job_func: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the Spark session and data directory."""
    return list(inspect.signature(job_func).parameters.values())[2:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add an option for a parameter, or a group with one option per field for a dataclass."""
    if not dataclasses.is_dataclass(parameter.annotation):
        _add_option(parser, parameter.name, parameter.annotation, parameter.default)
        return
    group = parser.add_argument_group(
        parameter.name, inspect.getdoc(parameter.annotation)
    )
    for field in dataclasses.fields(parameter.annotation):
        _add_option(
            group, field.name, field.type, getattr(parameter.default, field.name)
        )


def _add_option(parser, name: str, annotation: object, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = None if default is None else f"default: {default}"
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif typing.get_origin(annotation) is typing.Literal:
        parser.add_argument(
            flag, choices=typing.get_args(annotation), default=default, help=help_text
        )
    else:
        arg_type, *_ = typing.get_args(annotation) or (annotation,)
        parser.add_argument(
            flag, type=_PARSERS.get(arg_type, arg_type), default=default, help=help_text
        )


def _value(parameter: inspect.Parameter, args: argparse.Namespace) -> object:
    if not dataclasses.is_dataclass(parameter.annotation):
        return getattr(args, parameter.name)
    fields = dataclasses.fields(parameter.annotation)
    return parameter.annotation(
        **{field.name: getattr(args, field.name) for field in fields}
    )
