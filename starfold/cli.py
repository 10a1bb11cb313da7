"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from starfold.plans import (
    accounts,
    database,
    evaluation,
    feedback,
    imports,
    models,
    reports,
    scoring,
    serving,
    storage,
)
from starfold.session import build_session
from starfold.streaming import accounts as account_streams
from starfold.streaming import corpus as corpus_streams
from starfold.streaming import feedback as feedback_streams
from starfold.streaming import serving as serving_streams
from starfold.streaming.runner import StreamSource

_SERVICE_MODULES = imports, accounts, feedback, scoring, serving, storage, database
_ANALYSIS_MODULES = reports, models, evaluation
_STREAMING_MODULES = feedback_streams, corpus_streams, account_streams, serving_streams

# A job is any function in the modules above with exactly these positional parameters.
_JOB_ARGUMENTS = ["spark", "tables", "store"]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name.replace("_", "-"): function
    for module in (*_SERVICE_MODULES, *_ANALYSIS_MODULES, *_STREAMING_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getfullargspec(function).args == _JOB_ARGUMENTS
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from each job's docstring and signature."""
    parser = argparse.ArgumentParser(
        "starfold", description="Run a rating or recommendation job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--tables", help="folder of input tables, which is only read"
        )
        subparser.add_argument(
            "--store", help="folder that jobs commit to, else a scratch folder"
        )
        subparser.add_argument(
            "--output", help="new Parquet folder for the result, else previewed"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is StreamSource:
        for source_parameter in inspect.signature(StreamSource).parameters.values():
            _add_option(parser, source_parameter)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=param_type, required=True)
    else:
        is_list = get_origin(param_type) is Sequence
        parser.add_argument(
            flag,
            type=get_args(param_type)[0] if is_list else param_type,
            nargs="+" if is_list else None,
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    job = JOBS[name]
    if "feed" in inspect.signature(job).parameters:
        options["feed"] = StreamSource(
            *[options.pop(field.name) for field in dataclasses.fields(StreamSource)]
        )
    result = job(build_session(f"starfold {name}"), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()
