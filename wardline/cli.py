"""Run the hospital warehouse's jobs and reports."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs import refresh as nightly, serve
from wardline.jobs.generate import generate
from wardline.plans.checks import run_acceptance_checks
from wardline.plans.synthetic import Generator
from wardline.plans.views import create_views
from wardline.queries.catalog import get_all_queries
from wardline.session import build_session
from wardline.sources.csv_files import SINGLE_LINE, MULTILINE, write_csv
from wardline.sources.jdbc import Database, options_from_environment
from wardline.sources.landing import Landing
from wardline.sources.warehouse import Warehouse
from wardline.streaming.ingestion import FileIngestStream, read_file_path_stream

MAX_DISPLAY_ROWS = 50
MAX_COLUMN_WIDTH = 80


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    return arguments.run(arguments) or 0


def _generate(arguments: Namespace) -> None:
    """Generate synthetic source files in a landing folder."""
    generator = Generator(
        _create_session(arguments), arguments.units, arguments.as_of, arguments.seed
    )
    generate(generator, arguments.landing, replace=arguments.replace)


def _refresh(arguments: Namespace) -> None:
    """Ingest, validate, transform and load a landing folder into a warehouse."""
    warehouse = _warehouse(arguments)
    landing = Landing(
        warehouse.spark,
        arguments.landing,
        SINGLE_LINE if arguments.single_lines else MULTILINE,
    )
    options = {
        "raw_as_text": arguments.raw_text,
        "retries": arguments.retries,
        "retry_delay": arguments.retry_delay,
    }
    if arguments.only_stage:
        nightly.run_stages([arguments.only_stage], landing, warehouse, **options)
    else:
        _show(
            nightly.refresh(
                landing, warehouse, from_stage=arguments.from_stage, **options
            ).orderBy("table_name")
        )


def _watch(arguments: Namespace) -> None:
    """Append new source files under an inbox folder to the raw tables, resuming from the last checkpoint."""
    spark = _create_session(arguments)
    file_stream = read_file_path_stream(spark, arguments.inbox)
    FileIngestStream(spark, arguments.output).start(
        file_stream, every=arguments.every
    ).awaitTermination()


def _check(arguments: Namespace) -> int:
    """Run the acceptance checks on the staging tables; exit with status 1 if any check fails."""
    results = run_acceptance_checks(_warehouse(arguments).layer("staging")).collect()
    for result in results:
        print(
            f"{result.check_name}: {'passed' if result.passed else f'FAILED, violations: {result.violations}'}"
        )
    return 0 if all(result.passed for result in results) else 1


def _dashboard(arguments: Namespace) -> None:
    """Show or export the data behind the dashboard's cards and charts."""
    warehouse = _warehouse(arguments)
    if arguments.output:
        serve.export_dashboard(warehouse, arguments.output)
        return
    for name, df in serve.load_dashboard_data(warehouse).items():
        print(name)
        _show(df)


def _print_database_setup(arguments: Namespace) -> None:
    """Print the SQL that prepares a PostgreSQL database for publishing."""
    print(serve.build_postgres_setup_sql())


def _publish(arguments: Namespace) -> None:
    """Copy the staging and analytics tables to the database configured by environment variables."""
    options = options_from_environment()
    if options is None:
        raise SystemExit(
            "Name a database with PG_HOST and PG_DB, or with WARDLINE_JDBC_URL"
        )
    warehouse = _warehouse(arguments)
    database = Database(warehouse.spark, options)
    row_counts = serve.copy_to_database(
        warehouse, database, with_raw=arguments.raw, keyed=arguments.keyed
    )
    for name, row_count in row_counts.items():
        print(f"{name}: {row_count} rows")


def _list_queries(arguments: Namespace) -> None:
    """List the queries and what each returns."""
    for name, query in get_all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: Namespace) -> None:
    """Run a query on a snapshot folder, or on a warehouse's raw folder."""
    result_df = get_all_queries()[arguments.name](
        _create_session(arguments), arguments.snapshot
    )
    if not arguments.output:
        _show(result_df)
    elif arguments.csv:
        write_csv(result_df, arguments.output)
    else:
        result_df.write.parquet(arguments.output)


def _create_session(arguments: Namespace) -> SparkSession:
    return build_session(dict(arguments.conf))


def _warehouse(arguments: Namespace) -> Warehouse:
    """Open the warehouse. Without a metastore, its tables and views must be registered in each new session."""
    warehouse = Warehouse(
        _create_session(arguments), arguments.warehouse, arguments.prefix
    )
    create_views(warehouse)
    return warehouse


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)


def _parse_conf_entry(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _validate_query_name(text: str) -> str:
    if text not in get_all_queries():
        raise ArgumentTypeError(
            f"there is no query {text!r}; 'wardline queries' lists them"
        )
    return text


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    spark_parser, landing_parser, warehouse_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    spark_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_conf_entry,
        help="a Spark setting, as NAME=VALUE",
    )
    landing_parser.add_argument("landing", help="the folder of the five CSV files")
    warehouse_parser.add_argument("warehouse", help="the warehouse's root folder")
    warehouse_parser.add_argument(
        "--prefix", default="", help="goes before the schema names in the catalog"
    )

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    generate_parser = add_command("generate", _generate, spark_parser, landing_parser)
    generate_parser.add_argument(
        "--units", type=int, default=1, help="the size, in units of 2,003 rows"
    )
    generate_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the latest date drawn",
    )
    generate_parser.add_argument("--seed", type=int, default=42)
    generate_parser.add_argument(
        "--replace",
        action="store_true",
        help="replace the files that an earlier call generated",
    )

    refresh_parser = add_command(
        "refresh", _refresh, spark_parser, landing_parser, warehouse_parser
    )
    stage_group = refresh_parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--from-stage",
        choices=nightly.STAGES,
        default=nightly.STAGES[0],
        help="restart a run here",
    )
    stage_group.add_argument(
        "--only-stage",
        choices=nightly.STAGES,
        help="run one stage, as a task of a scheduler",
    )
    refresh_parser.add_argument(
        "--single-lines",
        action="store_true",
        help="take every line for a record of its own",
    )
    refresh_parser.add_argument(
        "--raw-text",
        action="store_true",
        help="keep all raw values as text, not only bad ones",
    )
    refresh_parser.add_argument(
        "--retries",
        type=int,
        default=nightly.MAX_RETRIES,
        help="further attempts at a failed stage",
    )
    refresh_parser.add_argument(
        "--retry-delay",
        type=float,
        default=nightly.RETRY_DELAY_SECONDS,
        metavar="SECONDS",
    )

    watch_parser = add_command("watch", _watch, spark_parser)
    watch_parser.add_argument("inbox", help="the folder below which deliveries appear")
    watch_parser.add_argument(
        "output", help="the folder for the tables, their log and the checkpoint"
    )
    watch_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    add_command("check", _check, spark_parser, warehouse_parser)
    add_command("dashboard", _dashboard, spark_parser, warehouse_parser).add_argument(
        "--output", help="a new folder for CSV files"
    )
    add_command("database-setup", _print_database_setup)
    publish_parser = add_command("publish", _publish, spark_parser, warehouse_parser)
    publish_parser.add_argument(
        "--raw",
        action="store_true",
        help="also copy the raw tables and the ingestion log",
    )
    publish_parser.add_argument(
        "--keyed",
        action="store_true",
        help="stage strictly, with primary and foreign keys",
    )
    add_command("queries", _list_queries)

    query_parser = add_command("query", _run_query, spark_parser)
    query_parser.add_argument("name", type=_validate_query_name)
    query_parser.add_argument(
        "snapshot", help="a folder with one Parquet dataset per table"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result; else its first rows are shown",
    )
    query_parser.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    return parser
