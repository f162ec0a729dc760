"""Export a refreshed warehouse as dashboard CSV files or to a database for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from wardline.jobs.ingest import BAD_VALUES, raw_tables
from wardline.jobs.keyed_staging import publish_keyed
from wardline.plans import dashboard
from wardline.plans.views import POSTGRES_MONTH, VIEWS
from wardline.schema import ANALYTICS_TABLES, PUBLISHED_TABLES
from wardline.session import run_concurrently
from wardline.sources.csv_files import write_csv
from wardline.sources.jdbc import Database
from wardline.sources.logs import audited
from wardline.sources.warehouse import (
    DECLARED_TABLES,
    INGESTION_LOG,
    SCHEMAS,
    Warehouse,
)

# Spark-to-PostgreSQL mapping for type names that differ.
POSTGRES_TYPES = {
    "string": "text",
    "double": "double precision",
    "timestamp_ntz": "timestamp",
}


def load_dashboard_data(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the dashboard's card and chart DataFrames from the warehouse views, keyed by name."""
    charts = {
        chart_fn.__name__: chart_fn(view.read(warehouse))
        for chart_fn, view in dashboard.CHARTS.items()
    }
    return {"cards": dashboard.cards(lambda view: view.read(warehouse)), **charts}


def export_dashboard(warehouse: Warehouse, folder: str) -> None:
    """Write each dashboard dataset as CSV to ``folder/<name>``. The folder must not contain an earlier export."""
    datasets = load_dashboard_data(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda name: write_csv(datasets[name], f"{folder}/{name}"),
        datasets,
    )


def copy_to_database(
    warehouse: Warehouse,
    database: Database,
    *,
    with_raw: bool = False,
    keyed: bool = False,
) -> dict[str, int]:
    """Overwrite the database's staging and analytics tables in one audited run and return their row counts.

    ``with_raw`` also copies the raw tables and the ingestion log. ``keyed`` applies strict cleaning and
    key constraints to the staging tables; once those constraints exist, it must be set on every run.
    """
    with audited(database.create()):
        tables = {
            name: warehouse.read(name)
            for name in (ANALYTICS_TABLES if keyed else PUBLISHED_TABLES)
        }
        if with_raw:
            tables[INGESTION_LOG] = warehouse.read(INGESTION_LOG)
            for table, df in warehouse.layer("raw").items():
                json_columns = (
                    {BAD_VALUES: to_json(BAD_VALUES)}
                    if BAD_VALUES in df.columns
                    else {}
                )
                tables[f"raw.{table.name}"] = df.withColumns(json_columns)
        staged_counts = publish_keyed(raw_tables(warehouse), database) if keyed else {}
        return staged_counts | database.replace_together(tables)


def build_postgres_setup_sql() -> str:
    """Return idempotent DDL that creates the PostgreSQL schemas, tables and views."""

    def build_table_ddl(name: str) -> str:
        column_types = {
            field.name: field.dataType.simpleString() for field in DECLARED_TABLES[name]
        }
        column_defs = ",\n".join(
            f"    {column} {POSTGRES_TYPES.get(spark_type, spark_type)}"
            for column, spark_type in column_types.items()
        )
        return f"CREATE TABLE IF NOT EXISTS {name} (\n{column_defs}\n)"

    statements = [
        *(f"CREATE SCHEMA IF NOT EXISTS {schema}" for schema in SCHEMAS),
        *map(build_table_ddl, DECLARED_TABLES),
        *(view.definition(month=POSTGRES_MONTH) for view in VIEWS),
    ]
    return "\n".join(f"{statement};\n" for statement in statements)
