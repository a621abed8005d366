"""Run any job from the command line, locally or under ``spark-submit``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from promotide.models.store import ModelStore
from promotide.plans import (
    base_set,
    baselines,
    comparisons,
    distributions,
    drift,
    evaluation,
    explanations,
    features,
    forecasts,
    monitoring,
    noisy_rows,
    requests,
    runs,
    sales,
    training,
    tuning,
    uncertainty,
)
from promotide.session import build_session
from promotide.sources.schemas import SCHEMAS
from promotide.sources.tables import Tables
from promotide.streaming import jobs as streams

_MODULES = (
    sales,
    features,
    baselines,
    base_set,
    requests,
    evaluation,
    training,
    forecasts,
    tuning,
    noisy_rows,
    comparisons,
    explanations,
    monitoring,
    drift,
    uncertainty,
    distributions,
    runs,
    streams,
)


def find_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _coerce_like_default(default: object, value: object) -> object:
    """Coerce a JSON value to match an option's default. For a dataclass, override only the given fields."""
    if is_dataclass(default) and isinstance(value, dict):
        return replace(
            default,
            **{
                key: _coerce_like_default(getattr(default, key), val)
                for key, val in value.items()
            },
        )
    if isinstance(default, datetime):
        return datetime.fromisoformat(value)
    return tuple(value) if isinstance(value, list) else value


def parse_options(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` pairs into job keyword arguments. Values that are not valid JSON are read as strings."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }
    options = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if not separator or name not in defaults:
            raise ValueError(
                f"{assignment!r} sets no option of {job.__name__}: {', '.join(defaults) or 'it has none'}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        options[name] = _coerce_like_default(defaults[name], value)
    return options


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="promotide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    check_cmd = subparsers.add_parser(
        "check", help="compare the input tables with their declared schemas"
    )
    check_cmd.add_argument("data_dir")
    release_cmd = subparsers.add_parser(
        "release", help="put a stored version of a model into service"
    )
    release_cmd.add_argument("store_path")
    release_cmd.add_argument("model")
    release_cmd.add_argument("version", type=int)
    run_cmd = subparsers.add_parser("run", help="run a job")
    run_cmd.add_argument("job", choices=job_names, metavar="job")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "options", nargs="*", metavar="name=value", help="keyword arguments of the job"
    )
    run_cmd.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> int:
    """Run a CLI command using the jobs defined in ``modules`` and return the exit code."""
    jobs = find_jobs(modules)
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "check":
        tables = Tables(_get_or_create_session(), args.data_dir)
        problems = [
            problem for name in SCHEMAS for problem in tables.schema_problems(name)
        ]
        print("\n".join(problems) or "All tables have their declared columns")
        return 1 if problems else 0
    if args.command == "release":
        ModelStore(_get_or_create_session(), args.store_path).release(
            args.model, args.version
        )
        return 0
    try:
        options = parse_options(jobs[args.job], args.options)
    except (AttributeError, ValueError) as error:
        parser.error(str(error))
    result_df = jobs[args.job](_get_or_create_session(), args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return 0
