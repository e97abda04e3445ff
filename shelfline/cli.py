"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from shelfline.config import FeedConfig
from shelfline.plans import (
    accuracy,
    backtests,
    comparisons,
    families,
    features,
    forecasts,
    ingest,
    neural,
    patterns,
    pooled,
    quality,
    reports,
    runs,
    stored_models,
    training,
)
from shelfline.plans.steps import features as feature_steps
from shelfline.plans.steps import models, scores, tables
from shelfline.session import create_job_session
from shelfline.streaming import forecasting as forecasting_streams
from shelfline.streaming import sales as sales_streams
from shelfline.streaming.arrivals import Inbox

JOB_MODULES = (
    ingest,
    quality,
    features,
    backtests,
    forecasts,
    comparisons,
    families,
    training,
    stored_models,
    pooled,
    neural,
    accuracy,
    runs,
    reports,
    patterns,
    sales_streams,
    forecasting_streams,
    tables,
    feature_steps,
    scores,
    models,
)

# Option parsers by parameter type. Parameters of unsupported types can only be set from Python.
_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    FeedConfig: FeedConfig.from_yaml,
    Inbox: Inbox,
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameter is ``spark``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters), None) == "spark"
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(param_type) is Sequence:
        param_type, kwargs["nargs"] = get_args(param_type)[0], "+"
    if param_type is bool:
        subparser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif param_type in _ARG_PARSERS:
        subparser.add_argument(flag, type=_ARG_PARSERS[param_type], **kwargs)


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="shelfline", description="Run a job on Spark")
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument(
        "--save", help="also write the result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the requested job and print the first rows of its result."""
    parser = build_parser(modules)
    try:
        options = vars(parser.parse_args(argv))
    except OSError as error:
        parser.error(str(error))
    job, rows_to_show, save_path = (
        options.pop(name) for name in ("job", "show", "save")
    )
    spark = create_job_session(job.__name__)
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(rows_to_show, truncate=False)
