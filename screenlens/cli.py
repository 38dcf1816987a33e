"""Command-line interface: ``python -m screenlens JOB --data FOLDER [--output FOLDER]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from screenlens.plans import (
    catalog,
    collection,
    end_to_end,
    files,
    learning,
    merges,
    network,
    pages,
    prepared,
    sentiment,
    steps,
    streams,
)
from screenlens.session import build_session
from screenlens.sources.prepared import PREPARED_DIR_SETTING
from screenlens.sources.tables import write_table

_COMMAND_GROUPS = (
    end_to_end,
    pages,
    collection,
    prepared,
    catalog,
    sentiment,
    files,
    merges,
    network,
    learning,
    streams,
    steps,
)


def jobs(
    groups: Sequence[ModuleType] = _COMMAND_GROUPS,
) -> dict[str, Callable[..., DataFrame]]:
    """Map job names to the public functions of the given modules, by default those in ``screenlens.plans``."""
    return {
        name: function
        for module in groups
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, groups: Sequence[ModuleType] = _COMMAND_GROUPS
) -> None:
    """Run a job and write its result as Parquet to ``<output>/result``, or show a preview if ``--output`` is unset."""
    args = _build_parser(jobs(groups)).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("screenlens").setLevel(logging.INFO)
    job = jobs(groups)[args.job]
    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    spark_conf = {PREPARED_DIR_SETTING: args.prepared} if args.prepared else {}
    result = job(
        build_session(f"screenlens {args.job}", args.master, spark_conf),
        args.data,
        **job_kwargs,
    )
    if args.output:
        write_table(result, f"{args.output}/result")
    else:
        result.show(truncate=40)


def _build_parser(
    available_jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    summaries = [
        f"  {name:<28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in available_jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="screenlens",
        description="Run a job over a folder of tables.",
        epilog="\n".join(["jobs:", *summaries]).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job",
        choices=available_jobs,
        metavar="JOB",
        help="one of the jobs listed below",
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as <name>.parquet or .csv",
    )
    parser.add_argument("--output", help="folder for the job's files and its result")
    parser.add_argument(
        "--prepared", help="folder in which runs share a page store and a search index"
    )
    parser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    return parser
