"""Run a job from the command line: `python -m earlygame JOB DATA_DIR [NAME=VALUE ...]`."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from earlygame.plans import (
    advantages,
    assumptions,
    combat,
    economy,
    feature_sets,
    heroes,
    ingest,
    live,
    studies,
    team_roles,
    tuning,
    wagers,
    web_roles,
    win_model,
)
from earlygame.session import build_session

JOB_MODULES = (
    ingest,
    assumptions,
    economy,
    combat,
    web_roles,
    team_roles,
    feature_sets,
    advantages,
    heroes,
    studies,
    tuning,
    win_model,
    wagers,
    live,
)


def jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name. Every public function defined in `modules` is a job."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, treating the value as a plain string if it is not valid JSON."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(registry: Mapping[str, Callable]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in registry.items()
    )
    parser = argparse.ArgumentParser(
        prog="earlygame",
        description="Run one job on a folder of tables.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=registry, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="folder that holds <table>.parquet")
    parser.add_argument(
        "settings",
        nargs="*",
        type=_setting,
        metavar="NAME=VALUE",
        help="parameters of the job",
    )
    parser.add_argument("--result", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --result"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job named on the command line, and print its result or write it to Parquet."""
    parser = _build_parser(jobs(modules))
    args = parser.parse_args(argv)
    job = jobs(modules)[args.job]
    settings = dict(args.settings)
    valid_params = list(inspect.signature(job).parameters)[2:]
    if not set(settings) <= set(valid_params):
        parser.error(
            f"{args.job} takes these parameters: {', '.join(valid_params) or 'none'}"
        )
    result = job(build_session(f"earlygame {args.job}"), args.data_dir, **settings)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
