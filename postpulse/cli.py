"""Command-line interface for running a job by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from postpulse.jobs import (
    archive,
    fetch,
    incremental,
    ingest,
    models,
    outliers,
    quality,
    reports,
    runs,
    statistics,
    streams,
    tables,
)
from postpulse.session import session_builder
from postpulse.sinks.files import publish
from postpulse.sources.http_service import HttpService
from postpulse.sources.retry import RetryPolicy
from postpulse.storage import scratch_scope
from postpulse.streaming.feeds import Pace

type Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


TABLE_JOBS = _discover_jobs(
    runs,
    ingest,
    tables,
    reports,
    quality,
    outliers,
    statistics,
    models,
    incremental,
    streams,
)
JOBS = _discover_jobs(fetch, archive) | TABLE_JOBS

# Builders that convert command-line values into the objects that jobs expect.
_SETTING_BUILDERS: dict[str, Callable[[Any], Any]] = {
    "service": HttpService.from_environment,
    "retry": lambda fields: RetryPolicy(**fields),
    "pace": lambda fields: Pace(**fields),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to the output directory, and preview the first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        settings = _build_job_settings(job, dict(args.settings))
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postpulse").setLevel(logging.INFO)
    spark = session_builder(f"postpulse {args.job}").getOrCreate()
    with scratch_scope(spark):
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, args.input, args.output, **settings)
        else:
            result = publish(job(spark, args.input, **settings), args.job, args.output)
        if args.show:
            result.show(args.show)


def _build_job_settings(job: Job, settings: dict[str, Any]) -> dict[str, Any]:
    """Validate ``settings`` against the job's keyword-only parameters and build object values."""
    parameters = inspect.signature(job).parameters.values()
    keyword_params = {
        param.name: param for param in parameters if param.kind is param.KEYWORD_ONLY
    }
    if unknown_keys := settings.keys() - keyword_params.keys():
        supported = ", ".join(keyword_params) or "none"
        raise ValueError(
            f"{job.__name__} has no setting {min(unknown_keys)}; it has {supported}"
        )
    for name, param in keyword_params.items():
        if param.default is param.empty and name not in settings:
            raise ValueError(f"{job.__name__} needs --set {name}=...")
    object_keys = settings.keys() & _SETTING_BUILDERS.keys()
    return settings | {
        name: _SETTING_BUILDERS[name](settings[name]) for name in object_keys
    }


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="postpulse",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder to write results under")
    parser.add_argument(
        "--show", type=int, default=5, help="rows to preview (default: 5)"
    )
    parser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a keyword argument of the job, as JSON or plain text; may be repeated",
    )
    return parser


def _setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
