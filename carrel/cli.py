"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date
from typing import get_args

from carrel.jobs import JOBS, Job
from carrel.session import build_session
from carrel.sources.store import TableStore

_LOCATE = "locate"


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job specified on the command line, then save or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    command = options.pop("command")
    spark = build_session()
    if command == _LOCATE:
        store = TableStore(spark, options["output_dir"])
        for name in store.table_names():
            print(name, *store.folders(name), sep="\n  ")
        return

    save_path = options.pop("save")
    num_rows = options.pop("show")
    result = jobs[command](spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="carrel", description="Lending, catalog and review jobs for libraries."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    locate_parser = subparsers.add_parser(
        _LOCATE, help="List the tables of an output folder and where their files are."
    )
    locate_parser.add_argument("output_dir")
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "data_dir", help="the input folder, with one <table>.parquet per table"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.name == "output_dir":
            parser.add_argument(
                "output_dir", help="the folder that holds the written tables"
            )
        elif parameter.name == "today":
            parser.add_argument(
                "--today",
                type=date.fromisoformat,
                required=True,
                help="the business date, as yyyy-mm-dd",
            )
        else:
            param_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=date.fromisoformat if param_type is date else param_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet to this new folder",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="otherwise print this many of its rows",
    )
