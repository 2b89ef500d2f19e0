"""Command-line interface: ``readtrail JOB DATA_DIR``, with an option for each job parameter."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from types import NoneType
from typing import get_args, get_origin

from readtrail.catalog import Job, jobs
from readtrail.reports.suite import ReportSettings
from readtrail.session import build_session
from readtrail.sources.tables import ShardRange

_OUTPUT_FORMATS = ("parquet", "orc", "json", "csv")


def _parse_report_settings(text: str) -> ReportSettings:
    """Parse settings of the form ``min_page_sessions=5,top_pages=100``."""
    pairs = (setting.split("=") for setting in text.split(","))
    return ReportSettings(**{name: int(value) for name, value in pairs})


_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    ShardRange: ShardRange.parse,
    ReportSettings: _parse_report_settings,
}


def _add_option(
    job_parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add an option for a parameter of type ``T``, ``T | None`` or ``Sequence[T]``."""
    type_hint = parameter.annotation
    value_type = next(
        (type_arg for type_arg in get_args(type_hint) if type_arg is not NoneType),
        type_hint,
    )
    job_parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_ARGUMENT_PARSERS.get(value_type, value_type),
        nargs="+" if get_origin(type_hint) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )


def _add_job_command(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    job_parser = subparsers.add_parser(name, help=summary, description=description)
    job_parser.add_argument("data_dir", help="the folder that holds the input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        _add_option(job_parser, parameter)
    job_parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new folder"
    )
    job_parser.add_argument(
        "--format", choices=_OUTPUT_FORMATS, default="parquet", help="how to save it"
    )
    job_parser.add_argument(
        "--show", type=int, default=50, help="otherwise print this many rows"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "readtrail", description="Content-engagement analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        _add_job_command(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, output_path, file_format, num_rows = map(
        options.pop, ("job", "save", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("readtrail").setLevel(logging.INFO)
    result = jobs()[job_name](build_session(), **options)
    if output_path:
        result.write.save(output_path, file_format, header=True)
    else:
        result.show(num_rows, truncate=False)
