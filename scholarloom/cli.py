"""Command-line interface: ``scholarloom JOB --input FOLDER --output FOLDER``, plus job-specific options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from scholarloom.plans import (
    authors,
    coauthors,
    crawl,
    extraction,
    features,
    points,
    quality,
    scoring,
    store,
    training,
    vocabulary,
)
from scholarloom.session import build_session
from scholarloom.sources.tables import Output
from scholarloom.streaming import articles, drift, responses

_INGEST_MODULES = (crawl, store, extraction, quality)
_ANALYSIS_MODULES = (
    vocabulary,
    features,
    training,
    scoring,
    points,
    authors,
    coauthors,
)
_STREAM_MODULES = (responses, articles, drift)
_JOB_MODULES = (*_INGEST_MODULES, *_ANALYSIS_MODULES, *_STREAM_MODULES)
_PREVIEW_TRUNCATE_WIDTH = 40


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions defined in ``modules`` that take ``spark`` and ``source`` first."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scholarloom", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder to write the job's tables to"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print this many rows of the result",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                arg_type = str if param.default is None else type(param.default)
                flag = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run a job. If it does not write its own tables, write its result to a table named after the job."""
    options = vars(_build_parser(modules).parse_args(argv))
    name, source, output, preview_rows = (
        options.pop(key) for key in ("job", "input", "output", "show")
    )
    logging.basicConfig()
    logging.getLogger("scholarloom").setLevel(logging.INFO)

    spark = build_session(f"scholarloom {name}")
    job = discover_jobs(modules)[name]
    if "output" in inspect.signature(job).parameters:
        result = job(spark, source, output, **options)
    else:
        result = Output(spark, output).publish(name, job(spark, source, **options))
    if preview_rows:
        result.show(preview_rows, truncate=_PREVIEW_TRUNCATE_WIDTH)
