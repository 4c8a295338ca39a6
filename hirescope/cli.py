"""Command-line interface. Exits with code 2 on invalid configuration and 1 on job failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from hirescope.catalog import get_runnables
from hirescope.jobs.board import CrawlScope, extract_pages, load_line_files, load_lines
from hirescope.jobs.models import export_models, publish_all_models, publish_models
from hirescope.jobs.offers import ingest_offers, migrate_offers
from hirescope.jobs.refresh import refresh
from hirescope.jobs.serving import offer_purge_cascade
from hirescope.jobs.snapshots import export_snapshot
from hirescope.jobs.statistics import ingest_statistics
from hirescope.session import build_session
from hirescope.sources.tables import (
    MissingInputError,
    list_available_tables,
    read_table,
    read_table_as_stored,
)
from hirescope.sources.warehouse import Warehouse
from hirescope.storage import folders

logger = logging.getLogger(__name__)

_FAILED, _WRONG_SETTINGS = 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "ingest-board":
        try:
            _build_crawl_scope(options)
        except ValueError as error:
            parser.error(str(error))
    if options.command == "list":
        for name, runnable in get_runnables().items():
            print(f"{name:30} {inspect.getdoc(runnable).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hirescope").setLevel(logging.INFO)
    try:
        spark = build_session()
        if not folders.exists(spark, options.data):
            raise MissingInputError(f"There is no data folder {options.data}")
        options.action(Warehouse(spark, options.output), options)
    except MissingInputError as error:
        logger.error("%s", error)
        return _WRONG_SETTINGS
    except Exception:
        logger.exception("%s failed", options.command)
        return _FAILED
    return 0


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the three ingestion jobs, rebuild the models and export all results."""
    refresh(warehouse, options.data)


def _ingest_offers(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest the landed offer API responses."""
    ingest_offers(warehouse, options.data, options.first_run)


def _ingest_statistics(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest the landed statistics API responses."""
    ingest_statistics(warehouse, options.data, options.first_fetch)


def _build_crawl_scope(options: argparse.Namespace) -> CrawlScope:
    scope = CrawlScope(options.start, options.end, options.first_run, options.resume)
    return CrawlScope(only_new=True) if scope == CrawlScope() else scope


def _ingest_board(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Extract the landed job board pages to JSON Lines and load the result."""
    if options.lines:
        load_line_files(warehouse, options.data, options.lines)
        return
    if not options.load_only:
        extract_pages(warehouse, options.data, _build_crawl_scope(options))
    if not options.extract_only:
        load_lines(warehouse, options.data)


def _build_models(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Build the staging views and the tension mart, and export them."""
    export_models(warehouse, publish_all_models(warehouse.spark, options.data))


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish a table or model as Parquet at a fixed path."""
    export_snapshot(warehouse, options.data, options.name, options.path)


def _migrate_offers(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Migrate an offer table from a legacy schema."""
    migrate_offers(
        warehouse, read_table_as_stored(warehouse.spark, options.data, "offres")
    )


def _purge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Purge expired offers and their skill links."""
    offer_purge_cascade(warehouse.spark, options.data, warehouse.root, options.before)


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a query or job from 'list', and show or export its result."""
    runnable = get_runnables()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(runnable).parameters
    output_kwargs = {"output_dir": warehouse.root} if accepts_output_dir else {}
    result = runnable(warehouse.spark, options.data, **output_kwargs)
    if options.export:
        warehouse.export(options.name, result)
    else:
        result.show(truncate=30)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the result of a SQL query over the tables and models."""
    spark = warehouse.spark
    table_names = list_available_tables(spark, options.data)
    tables = {name: read_table(spark, options.data, name) for name in table_names}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    publish_models(spark, **tables)
    spark.sql(options.query).show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hirescope", description="Job-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Show every query and job that 'run' takes.")

    def add_command(
        name: str, action: Callable, has_output: bool = True
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        cmd.add_argument(
            "--data", required=True, help="folder of the landed and stored tables"
        )
        cmd.set_defaults(action=action, output=None)
        if has_output:
            cmd.add_argument(
                "--output", required=True, help="warehouse; may be the data folder"
            )
        return cmd

    add_command("refresh", _refresh)
    offers = add_command("ingest-offers", _ingest_offers)
    offers.add_argument("--first-run", type=int, help="skip earlier runs")
    statistics = add_command("ingest-statistics", _ingest_statistics)
    statistics.add_argument("--first-fetch", type=int, help="skip earlier fetches")
    board = add_command("ingest-board", _ingest_board)
    board.add_argument("--start", type=int, help="first offer id")
    board.add_argument("--end", type=int, help="last offer id")
    board.add_argument("--first-run", type=int, help="skip earlier runs")
    board.add_argument(
        "--resume", action="store_true", help="skip the ids already written"
    )
    mode = board.add_mutually_exclusive_group()
    mode.add_argument(
        "--extract-only", action="store_true", help="stop after the JSON lines"
    )
    mode.add_argument(
        "--load-only", action="store_true", help="load the existing lines"
    )
    mode.add_argument(
        "--lines", metavar="PATH", help="load this JSON-lines file or folder instead"
    )
    add_command("build-models", _build_models)
    export = add_command("export", _export, has_output=False)
    export.add_argument("name", help="a table or model")
    export.add_argument("path", help="the folder that readers use")
    add_command("migrate-offers", _migrate_offers)
    purge = add_command("purge", _purge)
    purge.add_argument(
        "--before", type=datetime.fromisoformat, required=True, help="UTC cut-off"
    )
    run = add_command("run", _run)
    run.add_argument("name", choices=get_runnables(), metavar="name")
    run.add_argument(
        "--export", action="store_true", help="write the result to exports/<name>"
    )
    sql = add_command("sql", _sql, has_output=False)
    sql.add_argument("query")
    sql.add_argument("--rows", type=int, default=20, help="number of rows to show")
    return parser
