"""CLI entry point: ``python -m tripclock JOB --data-dir DIR [--out-dir DIR] [--config FILE]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tripclock import plans, streaming
from tripclock.session import build_session
from tripclock.settings import Configuration


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in the job modules that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: job
                for name, job in members.items()
                if _is_job(job, module_info.name)
            }
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = _parser(jobs)
    args = parser.parse_args(argv)
    config = Configuration.from_toml(args.config) if args.config else Configuration()
    data_dir = args.data_dir or config.data_dir
    if not data_dir:
        parser.error(
            "give --data-dir, or data_dir under [paths] in the configuration file"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripclock").setLevel(logging.INFO)
    job = jobs[args.job]
    common_kwargs = {
        "out_dir": args.out_dir or config.out_dir,
        "settings": config.settings,
    }
    job_kwargs = {
        name: common_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in common_kwargs
    }
    for name, _, value in (override.partition("=") for override in args.set):
        if name not in _get_job_parameters(job):
            parser.error(
                f"{args.job} takes {', '.join(_get_job_parameters(job)) or 'no arguments'}"
            )
        job_kwargs[name] = (
            int(value) if isinstance(_get_job_parameters(job)[name], int) else value
        )
    result_df = job(build_session(args.master), data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__[0] == "_"
    ):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def _get_job_parameters(job: Callable) -> dict[str, object]:
    """Return the job parameters that ``--set`` can override, with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        p.name: p.default for p in parameters if isinstance(p.default, str | int | None)
    }
    return {name: default for name, default in defaults.items() if name != "out_dir"}


def _parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    def format_job_help(name: str, job: Callable) -> str:
        arguments = "".join(
            f" [{key}={default or ''}]"
            for key, default in _get_job_parameters(job).items()
        )
        return f"  {name}{arguments}\n      {job.__doc__.splitlines()[0]}"

    help_entries = (format_job_help(name, job) for name, job in jobs.items())
    parser = argparse.ArgumentParser(
        prog="tripclock",
        description="Run one trip-duration job on Spark.",
        epilog="jobs:\n" + "\n".join(help_entries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument("--data-dir", help="folder of the input tables")
    parser.add_argument(
        "--out-dir", help="folder for tables, models and stream checkpoints"
    )
    parser.add_argument("--config", help="TOML file with paths and parameters")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--rows", type=int, default=20, help="result rows to show (default 20)"
    )
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder instead"
    )
    return parser
