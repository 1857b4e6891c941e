"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from shopsignal.functions.dates import DateLike
from shopsignal.plans import (
    buyer_model,
    cart_rule,
    clusters,
    datasets,
    factors,
    features,
    followers,
    ingest,
    labels,
    neighbors,
    nightly,
    purchase_model,
    rankings,
    splits,
    statistics,
    tuning,
    walks,
)
from shopsignal.session import build_session
from shopsignal.streaming import activity, carts, deliveries, summaries
from shopsignal.workspace import clear_scratch

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    splits,
    statistics,
    features,
    labels,
    datasets,
    cart_rule,
    rankings,
    purchase_model,
    tuning,
    nightly,
    buyer_model,
    neighbors,
    clusters,
    factors,
    followers,
    walks,
    deliveries,
    activity,
    carts,
    summaries,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the jobs in ``modules``, keyed by command name."""
    return {
        job.__name__.replace("_", "-"): job for module in modules for job in module.JOBS
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with subcommands generated from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        "shopsignal", description="Shopper analytics jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(_flatten_parameters(job))[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                options = _argparse_options(parameter.annotation)
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **options,
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print so many of its rows",
        )
    return parser


def run_job(
    spark: SparkSession, job: Job, save: str | None, show: int, **job_args: Any
) -> None:
    """Run a job with parsed arguments, then optionally save and print its result."""
    result = _call_job(job, {"spark": spark, **job_args})
    if save:
        result.write.parquet(save)
        result = spark.read.parquet(save)
    if show:
        result.show(show, truncate=60)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job in a dedicated Spark session and clean up its intermediate results."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shopsignal").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run_job(spark, **vars(args))
        finally:
            clear_scratch(spark)


def _flatten_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield a job's parameters, recursively expanding dataclasses into their fields with the job's defaults."""
    for parameter in inspect.signature(function).parameters.values():
        if not is_dataclass(parameter.annotation):
            yield parameter
            continue
        for field in _flatten_parameters(parameter.annotation):
            yield field.replace(
                default=getattr(parameter.default, field.name, field.default)
            )


def _call_job(function: Callable, flat_args: dict[str, Any]) -> Any:
    """Call a job with values keyed as in ``_flatten_parameters``, rebuilding its dataclass arguments."""
    hints = {
        name: parameter.annotation
        for name, parameter in inspect.signature(function).parameters.items()
    }
    return function(
        **{
            name: _call_job(hint, flat_args) if is_dataclass(hint) else flat_args[name]
            for name, hint in hints.items()
        }
    )


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for parsing a value of the annotated type."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation == int | None:
        return {"type": lambda text: None if text == "none" else int(text)}
    if origin is UnionType and NoneType in type_args:
        return _argparse_options(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", **_argparse_options(type_args[0])}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {date: date.fromisoformat, DateLike: datetime.fromisoformat}.get(
            annotation, annotation
        )
    }
