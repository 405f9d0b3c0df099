"""Command-line interface: ``python -m entloom`` lists the jobs, ``python -m entloom JOB DATA_DIR`` runs one."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from entloom.operators.quality import QualityGateError
from entloom.plans import (
    analysis,
    checks,
    entities,
    history,
    ingestion,
    models,
    monitoring,
    normalization,
    prediction,
    service,
    streams,
)
from entloom.runtime import build_session, temporary_steps
from entloom.sources.live_http import create_live_api
from entloom.sources.transport import FetchPolicy

_CATALOG_JOBS = (ingestion, normalization, checks, analysis)
_ENTITY_JOBS = (models, prediction, history, service, entities, monitoring)
JOB_MODULES = (*_CATALOG_JOBS, *_ENTITY_JOBS, streams)
_OPTION_TYPES = {"int": int, "int | None": int, "str": str, "str | None": str}


def jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs (public functions) defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="entloom", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", dest="job", metavar="JOB")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            if param.name == "api":
                subparser.add_argument(
                    flag,
                    nargs="+",
                    metavar="URL",
                    help="read these live list endpoints instead",
                )
            elif param.name == "retries":
                subparser.add_argument(
                    "--attempts", type=int, default=param.default.attempts
                )
                subparser.add_argument(
                    "--backoff-seconds",
                    type=float,
                    default=param.default.first_wait_seconds,
                )
            elif param.annotation == "bool":
                subparser.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=param.default
                )
            elif param.annotation in _OPTION_TYPES:
                subparser.add_argument(
                    flag, type=_OPTION_TYPES[param.annotation], default=param.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job specified in ``argv``, then write its result to Parquet or show the first rows."""
    parser = _build_parser(modules)
    options = vars(parser.parse_args(argv))
    if options["job"] is None:
        parser.print_help()
        return
    job = jobs(modules)[options.pop("job")]
    output_dir = options.pop("save_result")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("entloom").setLevel(logging.INFO)
    spark = build_session()
    if options.get("api"):
        options["api"] = create_live_api(spark, *options["api"])
    if "attempts" in options:
        options["retries"] = FetchPolicy(
            options.pop("attempts"), first_wait_seconds=options.pop("backoff_seconds")
        )
    with temporary_steps(spark):
        try:
            result_df = job(spark, **options)
        except QualityGateError as error:
            parser.exit(1, f"{error}\n")
        if output_dir:
            result_df.write.parquet(output_dir)
        else:
            result_df.show(truncate=60)
