"""Build the marketing warehouse, run its jobs and keep its live tables current."""

import argparse
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.jobs import find_jobs
from bankmart.plans.end_to_end import build_warehouse
from bankmart.plans.loading import LINE_COUNT_COLUMNS, BronzeLoader
from bankmart.session import get_session
from bankmart.settings import Settings
from bankmart.sources.landing import LandingFolder
from bankmart.sources.views import register_views
from bankmart.streaming.inbox import LIVE_TABLES, open_live_table

_MAX_DISPLAY_ROWS = 40


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _list(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _build(options: argparse.Namespace) -> None:
    landing = LandingFolder(get_session(), options.landing)
    build_warehouse(landing, options.warehouse, _settings(options)).show(truncate=False)
    files = BronzeLoader(landing, options.warehouse).report()
    group = ["feed", "status"]
    totals = F.count("*").alias("files"), *(
        F.sum(name).alias(name) for name in LINE_COUNT_COLUMNS
    )
    files.groupBy(*group).agg(*totals).orderBy(*group).show(truncate=False)


def _landing(options: argparse.Namespace) -> None:
    if options.load and not options.warehouse:
        raise SystemExit("--load needs a --warehouse")
    loader = BronzeLoader(
        LandingFolder(get_session(), options.landing), options.warehouse
    )
    _write_or_show(
        loader.load_waiting() if options.load else loader.backlog(), options.output
    )


def _run(options: argparse.Namespace) -> None:
    data_dir = _data_dir(options)
    _write_or_show(
        find_jobs()[options.job](get_session(), data_dir, _settings(options)),
        options.output,
    )


def _sql(options: argparse.Namespace) -> None:
    spark = get_session()
    register_views(spark, options.warehouse)
    _write_or_show(
        spark.sql(options.statement, args={"today": options.today}), options.output
    )


def _stream(options: argparse.Namespace) -> None:
    table = open_live_table(
        get_session(),
        options.table,
        options.inbox,
        _data_dir(options),
        _settings(options),
    )
    if options.every:
        table.start(processingTime=options.every).awaitTermination()
    else:
        _write_or_show(table.catch_up())


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _settings(options: argparse.Namespace) -> Settings:
    chosen = (
        json.loads(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else {}
    )
    if options.customer_id_pattern:
        chosen["customer_id_pattern"] = options.customer_id_pattern
    return Settings(today=options.today, warehouse=options.warehouse, **chosen)


def _data_dir(options: argparse.Namespace) -> str:
    if not options.data and not options.warehouse:
        raise SystemExit("give --data, or a --warehouse whose bronze layer is loaded")
    return options.data or f"{options.warehouse}/bronze"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bankmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, summary: str, needs_warehouse: bool) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"), help=summary, description=summary
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of stored tables"
        )
        sub.add_argument("--today", type=date.fromisoformat, default=date.today())
        sub.add_argument(
            "--customer-id-pattern", help="regular expression for a valid id"
        )
        sub.add_argument(
            "--settings", type=Path, help="JSON file of products, patches and so on"
        )
        return sub

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)

    build = add(_build, "load CSV uploads and build bronze, silver and gold", True)

    landing = add(
        _landing, "list the uploads, and whether they are loaded or waiting", False
    )
    landing.add_argument(
        "--load", action="store_true", help="append the waiting ones to bronze"
    )

    run = add(_run, "run one job", False)
    run.add_argument("job", choices=find_jobs(), metavar="job")

    sql = add(_sql, "query the stored tables, named like gold.dim_customer", True)
    sql.add_argument(
        "statement", help="Spark SQL, in which :today is the reporting date"
    )

    stream = add(_stream, "bring a live table up to date", True)
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "--inbox", required=True, help="folder with one subfolder per feed"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    for load in (build, landing):
        load.add_argument(
            "--landing", required=True, help="folder with one subfolder per feed"
        )
    for query in (run, sql, landing):
        query.add_argument(
            "--output", help="new folder for the result, instead of showing it"
        )
    for reader in (run, stream):
        reader.add_argument(
            "--data", help="folder of the raw tables (default: the bronze layer)"
        )
    return parser
