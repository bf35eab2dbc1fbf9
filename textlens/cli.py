"""Run any job from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from itertools import chain

import textlens
from textlens import plans, streaming
from textlens.config import DEFAULTS
from textlens.session import start_session


def find_jobs() -> dict[str, Callable]:
    """Return the functions in this package's `jobs` modules that take `(spark, data_dir, config)`, keyed by name."""
    module_iters = [
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    ]
    modules = [
        importlib.import_module(module.name)
        for module in chain(*module_iters)
        if module.name.endswith(".jobs")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "data_dir", "config"]
    }


def override_setting(settings, name: str, raw_value: str):
    """A copy of `settings` with the parameter `name`, such as `random_forest.trees`, set to a JSON value or a word."""
    field_name, _, nested_name = name.partition(".")
    if not is_dataclass(settings) or field_name not in {
        field.name for field in fields(settings)
    }:
        raise ValueError(f"unknown parameter {field_name!r}")
    if nested_name:
        return replace(
            settings,
            **{
                field_name: override_setting(
                    getattr(settings, field_name), nested_name, raw_value
                )
            },
        )
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        value = raw_value
    return replace(
        settings, **{field_name: tuple(value) if isinstance(value, list) else value}
    )


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "textlens",
        description=textlens.__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="folder of Parquet tables, or of CSV listings and text files"
    )
    parser.add_argument(
        "--store",
        help="root of the feature store; by default a new folder in spark.checkpoint.dir",
    )
    parser.add_argument(
        "--version",
        default=DEFAULTS.store_version,
        help="store version (default: %(default)s)",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="e.g. random_forest.trees=50",
    )
    parser.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing its start",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    config = replace(DEFAULTS, store_root=args.store, store_version=args.version)
    for setting in args.set:
        name, _, raw_value = setting.partition("=")
        try:
            config = override_setting(config, name, raw_value)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("textlens").setLevel(logging.INFO)
    result_df = jobs[args.job](start_session(args.master), args.data_dir, config)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=40)
