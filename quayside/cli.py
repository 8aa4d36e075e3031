"""Run any job from the command line: ``python -m quayside JOB DATA_DIR [options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from quayside.operators.scorecards import Headline
from quayside.plans import (
    analyses,
    checks,
    details,
    incremental,
    ingest,
    layout,
    marts,
    predictions,
    refresh,
    reports,
    sections,
    silver,
)
from quayside.session import build_session
from quayside.sources.sinks import FORMATS, write_table
from quayside.streaming import deliveries, logistics, positions
from quayside.streaming.runner import Pace

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    refresh,
    reports,
    silver,
    details,
    ingest,
    checks,
    analyses,
    marts,
    incremental,
    deliveries,
    logistics,
    positions,
    predictions,
    sections,
    layout,
)

_OPTION_TYPES = {date: date.fromisoformat, int: int, float: float, str: str}


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in _JOB_MODULES for name, job in discover_jobs(module).items()
}


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def _headline(text: str) -> Headline:
    report, kpi, target, watch_limit = text.split(":")
    return Headline(report, kpi, float(target), float(watch_limit))


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Expose each supported keyword parameter of the job as a CLI option of the same name."""
    parameters = inspect.signature(job).parameters
    parser.add_argument("data_dir", help="folder of input tables")
    if "out_dir" in parameters:
        parser.add_argument(
            "--out-dir", required=True, help="folder for the job's outputs"
        )
    else:
        parser.add_argument("--out-dir", help="save the result under OUT_DIR/results")
        parser.add_argument("--result-format", choices=FORMATS, default="parquet")
    for name, parameter in parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif type(default) in _OPTION_TYPES:
            converter = _OPTION_TYPES[type(default)]
            parser.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )
        elif isinstance(default, Mapping):
            parser.add_argument(
                flag, type=_pairs, default=default, metavar="KEY=VALUE,..."
            )
        elif name == "headlines":
            parser.add_argument(
                flag,
                type=_headline,
                nargs="+",
                default=default,
                metavar="REPORT:KPI:TARGET:WATCH_LIMIT",
            )
        elif isinstance(default, Pace):
            parser.add_argument(
                "--interval", help='keep polling, for example every "1 minute"'
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="most files in a micro-batch"
            )


def build_parser(
    jobs: Mapping[str, Job] = JOBS, program: str = "quayside"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder of input tables"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "quayside",
) -> None:
    """Run a job and show the first rows of its result.

    If ``--out-dir`` is set and the job does not write its own output, save the result under ``<out-dir>/results``.
    """
    options = vars(build_parser(jobs, program).parse_args(argv))
    name, out_dir = options["job"], options["out_dir"]
    parameters = inspect.signature(jobs[name]).parameters
    if "pace" in parameters:
        options["pace"] = Pace(
            **{field.name: options[field.name] for field in fields(Pace)}
        )
    spark = build_session(f"{program} {name}")
    result_df = jobs[name](
        spark, **{key: options[key] for key in parameters if key in options}
    )
    if out_dir and "out_dir" not in parameters:
        result_df = write_table(
            result_df, f"{out_dir}/results/{name}", options["result_format"]
        )
    result_df.show(truncate=40)
