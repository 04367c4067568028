"""Command-line interface: ``python -m tariffmill JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import re
import typing
from collections.abc import Mapping, Sequence

from tariffmill.jobs import Job, get_all_jobs
from tariffmill.session import build_session


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="tariffmill",
        description="Tariff schedules and export statistics on Spark.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = re.sub(":func:|`", "", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result", help="save the result as Parquet in this new folder"
        )
        _add_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job and write its result to Parquet or show the first rows.

    ``jobs`` holds the jobs to choose from and defaults to all batch and streaming jobs.
    """
    options = vars(build_parser(jobs or get_all_jobs()).parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    result_dir = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tariffmill").setLevel(logging.INFO)
    result = job(build_session(), data_dir, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if arg_type is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            subparser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )
