"""Command-line interface: one subcommand per report or job, with an option for each parameter of a supported type."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from types import UnionType

import pandas as pd

from hoistway.catalog import JOBS
from hoistway.plans.defaults import AS_OF, LAST_POLL, WATCH_END
from hoistway.session import build_session
from hoistway.storage.folders import cleanup_staged_data
from hoistway.storage.layout import MissingTableError


def moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def parse_duration(text: str) -> timedelta:
    return pd.Timedelta(text).to_pytimedelta()


_OPTION_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": moment, "metavar": "TIME"},
    timedelta: {"type": parse_duration, "metavar": "DURATION"},
    Sequence[str]: {"nargs": "+"},
    Sequence[datetime]: {
        "type": moment,
        "metavar": "TIME",
        "nargs": "+",
        "required": True,
    },
    tuple[float, float]: {"type": float, "nargs": 2},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hoistway").setLevel(logging.INFO)
    job = JOBS[options["job"]]
    try:
        job_kwargs = {
            param.name: _resolve_option(param.name, param.default, options)
            for param in _get_job_parameters(job)
        }
    except ValueError as error:
        parser.error(str(error))
    with cleanup_staged_data():
        try:
            result = job(build_session(), options["data_dir"], **job_kwargs)
        except MissingTableError as error:
            parser.error(str(error))
        if options["output"]:
            result.write.parquet(options["output"])
        else:
            result.show(options["show"], truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    epilog = "A TIME is ISO 8601, in UTC unless it has an offset, or 'now'. A DURATION is like '90s', '15min' or '7d'."
    parser = argparse.ArgumentParser(
        prog="hoistway", description="Lift-fleet telemetry on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=job.__doc__, epilog=epilog
        )
        subparser.add_argument(
            "data_dir", help="the folder of tables to read: a snapshot or a store"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise, print this many rows"
        )
        for param in _get_job_parameters(job):
            _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    subparser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add an option for a job parameter, or one per field if its default is a dataclass such as ``Scope``."""
    base_type = (
        typing.get_args(annotation)[0]
        if isinstance(annotation, UnionType)
        else annotation
    )
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(subparser, field.name, field.type, getattr(default, field.name))
    elif base_type in _OPTION_BY_TYPE:
        flag = "--" + name.replace("_", "-")
        default = "now" if default in (AS_OF, LAST_POLL, WATCH_END) else default
        subparser.add_argument(
            flag,
            default=default,
            help="default: %(default)s",
            **_OPTION_BY_TYPE[base_type]
        )


def _resolve_option(name: str, default: object, options: dict) -> object:
    if dataclasses.is_dataclass(default):
        names = (field.name for field in dataclasses.fields(default))
        return type(default)(
            **{
                field: _resolve_option(field, getattr(default, field), options)
                for field in names
            }
        )
    return options.get(name, default)
