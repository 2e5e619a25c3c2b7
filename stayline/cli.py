"""Command-line interface: ``python -m stayline <job> <data_dir> [options]``.

Each job's options are generated from its keyword-only arguments, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from stayline import plans, streaming
from stayline.runtime import build_session

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs listed in each batch and streaming module's ``JOBS``, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to the result of ``discover_jobs``."""
    parser = argparse.ArgumentParser(
        prog="stayline", description="Customer-retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder that holds the input tables as <name>.parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
        subparser.add_argument(
            "--result-path",
            help="save the whole result there as Parquet; must not exist yet",
        )
        type_hints = get_type_hints(job)
        for option, default in (job.__kwdefaults__ or {}).items():
            flag = f"--{option.replace('_', '-')}"
            help_text = None if default is None else "(default: %(default)s)"
            subparser.add_argument(
                flag,
                default=default,
                help=help_text,
                **_argparse_options(type_hints[option]),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit code: 0 on success, or 1 after printing an error for invalid input."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, num_rows, result_path = (
        options.pop(name) for name in ("job", "data_dir", "show", "result_path")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stayline").setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = job(spark, data_dir, **options)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    result_df.show(num_rows, truncate=60)
    return 0


def _argparse_options(type_hint: Any) -> dict[str, Any]:
    """Return ``add_argument`` kwargs for a type hint such as ``bool``, ``float | None`` or ``Sequence[str]``."""
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    value_type = get_args(type_hint)[0] if get_args(type_hint) else type_hint
    return (
        {"type": value_type, "nargs": "+"}
        if get_origin(type_hint) is Sequence
        else {"type": value_type}
    )
