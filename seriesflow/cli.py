"""The command line: refresh the chart tables, or run a single job."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from dataclasses import replace

from seriesflow import catalog
from seriesflow.plans.operations.refresh import RefreshConfig, refresh, get_row_counts
from seriesflow.session import build_session
from seriesflow.sources.database import Database
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse


def _list_jobs(_: argparse.Namespace) -> None:
    lines = [
        f"{name:30}{catalog.get_job_description(job)}\n"
        for name, job in catalog.discover_jobs().items()
    ]
    sys.stdout.write("".join(lines))


def _refresh(arguments: argparse.Namespace) -> None:
    config = RefreshConfig.from_file(arguments.config) if arguments.config else None
    spark = build_session(arguments.master)
    feeds = Feeds(spark, arguments.feeds)
    warehouse = Warehouse(spark, arguments.warehouse)
    config = config or RefreshConfig.everything(feeds)
    if not config.countries:
        sys.exit(
            "No country is configured. List some in --config or mark them in the code list."
        )
    config = replace(config, reuse=config.reuse and not arguments.rebuild)
    rebuilt_tables = refresh(
        feeds, warehouse, config, database=Database.from_settings(spark)
    )
    counts_df = get_row_counts(warehouse, config.tables)
    counts_df.withColumn("rebuilt", counts_df.table_name.isin(rebuilt_tables)).show(
        truncate=False
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = catalog.discover_jobs()[arguments.job]
    spark = build_session(arguments.master)
    job_kwargs = {}
    if arguments.warehouse and catalog.accepts_warehouse(job):
        job_kwargs["warehouse"] = Warehouse(spark, arguments.warehouse)
    result_df = job(spark, arguments.feeds, **job_kwargs)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--feeds", required=True, help="the folder of the landed feeds"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(prog="seriesflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    subparser = subparsers.add_parser(
        "refresh", parents=[common_parser], help="rebuild the chart tables"
    )
    subparser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    subparser.add_argument(
        "--config", help="a JSON file of switches and countries; default: all on"
    )
    subparser.add_argument(
        "--rebuild", action="store_true", help="also if nothing has changed"
    )
    subparser.set_defaults(command=_refresh)

    subparser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    subparser.add_argument(
        "job", choices=catalog.discover_jobs(), metavar="job", help="a name from `list`"
    )
    subparser.add_argument(
        "--warehouse", help="where a job that stores tables keeps them"
    )
    subparser.add_argument(
        "--output", help="a new folder for the result; default: show its start"
    )
    subparser.set_defaults(command=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
