"""Command-line interface: `python -m tickloom <job> <data_dir> [options]`.

A job is any public function in `plans` or `streaming` whose first parameters are `spark` and `data_dir`. Its
remaining parameters become CLI options and its docstring becomes the help text.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame

from tickloom import plans, streaming
from tickloom.session import build_session

Job = Callable[..., DataFrame]

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_SHARED_INPUTS_MODULE = f"{plans.__name__}.quotes"
_OPTION_HELP = {
    "as_of": "the moment to report on, in ISO 8601; default: now",
    "checks": "a JSON file that lists the checks of each source",
    "every": "keep running at this interval, like 90s or 5m; default: stop once caught up",
    "files_per_batch": "the most files that one batch takes",
    "load_id": "a name for this load, so that a rerun does not repeat it",
    "marts_dir": "the output folder of an earlier build; default: build the marts afresh",
    "output_dir": "where the job stores its tables; default: a new scratch folder",
}


def find_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name == _SHARED_INPUTS_MODULE:
                continue
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def parse_moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def parse_duration(text: str) -> timedelta:
    """Parse a duration like `90s`, `5m`, `2h` or `1d`."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration like 90s, 5m, 2h or 1d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Run a market-price job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet; else a few rows are shown",
        )
        subparser.add_argument(
            "--fail-if",
            help="exit with status 1 if a result row meets this SQL condition",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    jobs = find_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, result_dir, fail_if = (
        args.pop(option) for option in ("job", "result_dir", "fail_if")
    )
    result_df = jobs[job_name](build_session(), **args)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)
    if fail_if and not result_df.filter(fail_if).isEmpty():
        raise SystemExit(f"{job_name}: the result has rows where {fail_if}")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    param_type = (
        get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
    )
    converters = {
        str: str,
        int: int,
        float: float,
        datetime: parse_moment,
        timedelta: parse_duration,
    }
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=converters.get(param_type, _read_json),
        default=datetime.now(UTC) if parameter.name == "as_of" else parameter.default,
        help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
    )


def _read_json(path: str) -> object:
    return json.loads(Path(path).read_text(encoding="utf-8"))
