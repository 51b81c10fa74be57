"""The command line: pull the services, sync, check or query the warehouse, or run a named job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import SparkSession

from hourloom.audits.deployment import inspect_tables
from hourloom.functions.times import Period
from hourloom.operators.schema import keep_type, refuse_change, widen_type
from hourloom.plans.catalog import JOBS
from hourloom.session import build_session
from hourloom.sources.connector import Services, interval_schedule, read_responses
from hourloom.sources.http import PlannerApi, TrackerApi
from hourloom.sources.landing import LandingZone
from hourloom.streaming.polling import poll_services
from hourloom.sync.manifest import RunReport, sync_landing
from hourloom.sync.pull import land_pull, required_collections, next_pull, pull_and_sync
from hourloom.warehouse import Warehouse

TYPE_POLICIES = {"keep": keep_type, "widen": widen_type, "fail": refuse_change}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _header(text: str) -> tuple[str, str]:
    """Parse NAME=ENV_VAR, reading the header value from the environment to keep credentials out of process listings."""
    name, env_var = _parse_key_value(text)
    if env_var not in os.environ:
        raise argparse.ArgumentTypeError(
            f"the environment variable for the header {name} is not set"
        )
    return name, os.environ[env_var]


def _parse_period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("..")))


def _build_argument_kwargs(name: str, default: Any) -> dict[str, Any]:
    if isinstance(default, bool):
        return {"action": "store_true"}
    parsers = {
        date: date.fromisoformat,
        Period: _parse_period,
        type(None): date.fromisoformat if "date" in name else str,
    }
    return {
        "type": parsers.get(type(default), type(default)),
        "default": default,
        "help": "default: %(default)s",
    }


def _get_job_options(name: str) -> dict[str, Any]:
    _spark, _landing_dir, *options = inspect.signature(JOBS[name]).parameters.values()
    return {option.name: option.default for option in options}


def _print_report(report: RunReport) -> int:
    print(json.dumps(report.as_dict()))
    return 1 if report.error else 0


def _get_sync_options(args: argparse.Namespace) -> dict[str, Any]:
    return {
        "full_refresh": args.full_refresh,
        "policy": TYPE_POLICIES[args.on_type_change],
    }


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, database=args.database)


def _services(landing: LandingZone, args: argparse.Namespace) -> Services:
    planner = PlannerApi(
        args.planner_url, dict(args.planner_header), dict(args.planner_path)
    )
    tracker = TrackerApi(args.tracker_url, dict(args.tracker_header))
    collections = required_collections(landing.table("sync_manifest"))
    return Services(
        planner,
        tracker,
        collections,
        args.first_day,
        args.last_day,
        tasks=args.parallel_requests,
    )


def _pull(spark: SparkSession, args: argparse.Namespace) -> int:
    landing = LandingZone(spark, args.landing)
    warehouse = _warehouse(spark, args) if args.warehouse else None
    responses_df = read_responses(
        spark, _services(landing, args), next_pull(landing, warehouse)
    )
    if warehouse:
        manifest_df = landing.table("sync_manifest")
        return _print_report(
            pull_and_sync(
                manifest_df, responses_df, landing, warehouse, **_get_sync_options(args)
            )
        )
    incomplete = [
        row.asDict()
        for row in land_pull(responses_df, landing)
        .filter("outcome != 'complete'")
        .collect()
    ]
    print(
        json.dumps(
            {"status": "error" if incomplete else "ok", "unfinished": incomplete}
        )
    )
    return 1 if incomplete else 0


def _poll(spark: SparkSession, args: argparse.Namespace) -> int:
    landing = LandingZone(spark, args.landing)
    warehouse = _warehouse(spark, args)
    schedule = interval_schedule(
        timedelta(minutes=args.min_minutes), next_pull(landing, warehouse).extract_no
    )
    manifest_df = landing.table("sync_manifest")
    policy = TYPE_POLICIES[args.on_type_change]
    status = poll_services(
        manifest_df, _services(landing, args), schedule, warehouse, policy=policy
    )
    print(json.dumps(status))
    return 0 if status["status"] == "ok" else 1


def _sync(spark: SparkSession, args: argparse.Namespace) -> int:
    return _print_report(
        sync_landing(
            LandingZone(spark, args.landing),
            _warehouse(spark, args),
            **_get_sync_options(args),
        )
    )


def _truncate(spark: SparkSession, args: argparse.Namespace) -> int:
    _warehouse(spark, args).truncate(args.table)
    return 0


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, args)
    print(
        json.dumps(
            [
                row.asDict()
                for row in inspect_tables(
                    warehouse, args.tables or warehouse.tables()
                ).collect()
            ]
        )
    )
    return 0


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    session = spark.newSession()
    session.catalog.setCurrentDatabase(_warehouse(spark, args).database)
    session.sql(args.query).show(truncate=False)
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = JOBS[args.job](
        spark,
        args.landing,
        **{name: getattr(args, name) for name in _get_job_options(args.job)},
    )
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    session_options = argparse.ArgumentParser(add_help=False)
    session_options.add_argument(
        "--master", help="a Spark master URL; leave it out under spark-submit"
    )
    common_options = argparse.ArgumentParser(add_help=False, parents=[session_options])
    common_options.add_argument(
        "--landing", required=True, help="the folder of landed tables"
    )
    schema_options = argparse.ArgumentParser(add_help=False, parents=[common_options])
    schema_options.add_argument(
        "--on-type-change",
        choices=TYPE_POLICIES,
        default="fail",
        help="default: %(default)s",
    )
    sync_options = argparse.ArgumentParser(add_help=False, parents=[schema_options])
    sync_options.add_argument(
        "--full-refresh",
        action="store_true",
        help="replace all rows instead of merging",
    )
    api_options = argparse.ArgumentParser(add_help=False)
    for service in ("planner", "tracker"):
        api_options.add_argument(f"--{service}-url", required=True)
        api_options.add_argument(
            f"--{service}-header",
            type=_header,
            action="append",
            default=[],
            metavar="NAME=ENV_VAR",
        )
    api_options.add_argument(
        "--planner-path",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="ENDPOINT=PATH",
    )
    api_options.add_argument(
        "--first-day", type=date.fromisoformat, help="default: 90 days before the last"
    )
    api_options.add_argument(
        "--last-day", type=date.fromisoformat, help="default: today, in UTC"
    )
    api_options.add_argument(
        "--parallel-requests", type=int, default=4, help="default: %(default)s"
    )
    parser = argparse.ArgumentParser(prog="hourloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--warehouse",
            required=handler is not _pull,
            help="the folder of synced tables",
        )
        subparser.add_argument(
            "--database", help="the warehouse's name in SQL; it is remembered"
        )
        return subparser

    add_command(
        "pull",
        _pull,
        "land a new pull of both services, and sync it if a warehouse is given",
        sync_options,
        api_options,
    )
    poll_parser = add_command(
        "poll",
        _poll,
        "make the pull that is due, merge what came whole and log the rest",
        schema_options,
        api_options,
    )
    poll_parser.add_argument(
        "--min-minutes",
        type=float,
        default=60,
        help="between two pulls; default: %(default)s",
    )
    add_command(
        "sync",
        _sync,
        "sync the manifest's tables from the newest landed pull",
        sync_options,
    )
    add_command(
        "truncate", _truncate, "empty a table and keep its columns", session_options
    ).add_argument("table")
    add_command(
        "check", _check, "show what tables exist and what they hold", session_options
    ).add_argument("tables", nargs="*")
    add_command(
        "sql", _sql, "run a query on the warehouse's tables", session_options
    ).add_argument("query")

    job_subparsers = subparsers.add_parser(
        "run", help="run a named job"
    ).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(
            name, parents=[common_options], help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(command=_run)
        job_parser.add_argument(
            "--save-to",
            help="write the result as Parquet instead of showing its first rows",
        )
        for option, default in _get_job_options(name).items():
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                **_build_argument_kwargs(option, default),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourloom").setLevel(logging.INFO)
    return args.command(build_session(args.master), args)
