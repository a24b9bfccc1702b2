"""Run any job from the command line: ``python -m reelrank <job> --input <folder> --output <folder>``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace

from pyspark.sql import DataFrame

from reelrank.plans import (
    collaborative,
    content,
    demographics,
    end_to_end,
    evaluation,
    given_factors,
    ingest,
    patterns,
    refresh,
    releases,
    reports,
    reranking,
    warehouse,
)
from reelrank.session import build_session
from reelrank.settings import DEFAULTS, Settings
from reelrank.streaming import aggregates, deliveries, serving

JOB_MODULES = (
    end_to_end,
    releases,
    ingest,
    refresh,
    warehouse,
    demographics,
    content,
    collaborative,
    given_factors,
    evaluation,
    reranking,
    patterns,
    reports,
    deliveries,
    aggregates,
    serving,
)

# Register every public function defined in a job module as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def apply_overrides(settings: Settings, overrides: Sequence[str]) -> Settings:
    """Apply overrides such as ``factors.rank=20`` or ``encoding=ISO-8859-1``."""
    for override in overrides:
        path, _, raw_value = override.partition("=")
        settings = _replace_nested_field(settings, path.split("."), raw_value)
    return settings


def _replace_nested_field(current: object, path: list[str], raw_value: str) -> object:
    if not path and not is_dataclass(current):
        return raw_value if isinstance(current, str) else json.loads(raw_value)
    field_names = (
        [field.name for field in fields(current)] if is_dataclass(current) else []
    )
    if not path or path[0] not in field_names:
        raise ValueError(f"no setting {'.'.join(path)!r} here; there are {field_names}")
    return replace(
        current,
        **{
            path[0]: _replace_nested_field(
                getattr(current, path[0]), path[1:], raw_value
            )
        },
    )


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="reelrank",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "--input",
        required=True,
        action="append",
        help="input folder; repeat it to search several",
    )
    parser.add_argument(
        "--output",
        help="folder for the models and tables that the job stores, and resumes from",
    )
    parser.add_argument(
        "--result",
        help="new folder for the returned table; without it, its first rows are printed",
    )
    parser.add_argument(
        "--set",
        default=[],
        action="append",
        metavar="NAME=VALUE",
        help="such as lists.length=10",
    )
    parser.add_argument(
        "--conf",
        default=[],
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = apply_overrides(DEFAULTS, args.set)
    except (TypeError, ValueError) as error:
        parser.error(f"--set: {error}")

    conf = {
        key: value
        for key, _, value in (setting.partition("=") for setting in args.conf)
    }
    job = JOBS[args.job]
    spark = build_session(f"reelrank {args.job}", conf=conf)
    optional_kwargs = {"output_dir": args.output, "settings": settings}
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    try:
        result = job(spark, args.input, **job_kwargs)
    except FileNotFoundError as error:
        parser.error(str(error))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)
