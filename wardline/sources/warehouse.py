"""The warehouse: four catalog schemas backed by Parquet folders under one root.

Tables are never overwritten in place. Each load writes a new version folder and updates the catalog
location only once the write completes, so a failed load leaves the previous version readable.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.schema import (
    ANALYTICS_TABLES,
    INGESTION_METADATA,
    MONTHLY_DATASETS,
    PROCESSED_DATASETS,
    PUBLISHED_TABLES,
    RUN_AUDIT,
    SOURCE_TABLES,
    Table,
    Tables,
)
from wardline.session import run_concurrently
from wardline.sources.parquet import (
    MONTH_COLUMN,
    Dataset,
    current_version_path,
    link_version,
    next_version_path,
    write_by_month,
)
from wardline.storage import qualify_path, make_folder, glob_paths, new_work_folder

SCHEMAS = ("raw", "staging", "analytics", "reporting")
INGESTION_LOG = f"raw.{INGESTION_METADATA.name}"
AUDIT_LOG = f"raw.{RUN_AUDIT.name}"

# Tables with a fixed schema. All others, such as raw tables, take the schema of their latest load.
DECLARED_TABLES = {
    INGESTION_LOG: INGESTION_METADATA.schema,
    AUDIT_LOG: RUN_AUDIT.schema,
    **{name: PROCESSED_DATASETS[dataset] for name, dataset in PUBLISHED_TABLES.items()},
}

# Fact tables are partitioned by the month of these date columns but do not expose the partition column.
# Each has a view in this schema that exposes it over the same files, which enables partition pruning.
MONTHLY = "monthly"
FACT_DATE_COLUMNS = {
    name: MONTHLY_DATASETS[source]
    for name, source in ANALYTICS_TABLES.items()
    if source in MONTHLY_DATASETS
}


class Warehouse:
    """Manages tables named ``<schema>.<table>`` and stored in ``<root>/<schema>/<table>/<version>``.

    ``prefix`` is prepended to schema names so that several warehouses can share one catalog.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if not re.fullmatch(r"([a-z][a-z0-9_]*)?", prefix):
            raise ValueError(f"{prefix!r} cannot start a schema name")
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the shared checkpoint folder."""
        return cls(
            spark,
            new_work_folder(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        ).create()

    def with_logs(self, legacy_tables: Tables, *logs: Table) -> Warehouse:
        """Import the given log tables from a previous system to preserve their history."""
        run_concurrently(
            self.spark,
            lambda log: self.append(f"raw.{log.name}", legacy_tables[log]),
            logs,
        )
        return self

    def create(self) -> Warehouse:
        """Create any schemas and declared tables missing from the catalog, preserving existing data.

        This also registers an existing warehouse in a session with an empty catalog.
        """
        run_concurrently(self.spark, self._create_schema, (*SCHEMAS, MONTHLY))
        folders = glob_paths(self.spark, f"{self.root}/{{{','.join(SCHEMAS)}}}/*")
        stored_tables = {".".join(folder.split("/")[-2:]) for folder in folders}
        registered_tables = {name for schema in SCHEMAS for name in self.names(schema)}
        run_concurrently(
            self.spark,
            self._open_table,
            (stored_tables | DECLARED_TABLES.keys()) - registered_tables,
        )
        return self

    def qualified(self, name: str) -> str:
        """Return the prefixed catalog name of a schema, table or view."""
        return self.prefix + name

    def location(self, name: str) -> str:
        """Return the folder of a table, or of other files stored in the warehouse."""
        return f"{self.root}/{name.replace('.', '/')}"

    def names(self, schema: str) -> list[str]:
        """List the tables and views registered in a schema."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.qualified(schema)}").collect()
        return sorted(
            f"{schema}.{row.tableName}" for row in tables if not row.isTemporary
        )

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(name))

    def layer(self, schema: str) -> dict[Table, DataFrame]:
        """Read the five source tables from the ``raw`` or ``staging`` layer."""
        return {table: self.read(f"{schema}.{table.name}") for table in SOURCE_TABLES}

    def replace(self, name: str, rows: DataFrame | Dataset) -> int:
        """Replace a table's data and return the row count. Readers see the old version until the write succeeds.

        A dataset already inside the warehouse is linked rather than copied.
        """
        source_path, rows = rows if isinstance(rows, Dataset) else ("", rows)
        if name in DECLARED_TABLES:
            rows = rows.to(DECLARED_TABLES[name])
        version_path = next_version_path(self.spark, self.location(name))
        if source_path.startswith(f"{self.root}/"):
            folder, row_count = source_path, rows.count()
            link_version(
                self.spark, version_path, f"../..{source_path.removeprefix(self.root)}"
            )
        else:
            folder = version_path
            row_count = write_by_month(rows, version_path, FACT_DATE_COLUMNS.get(name))
        table = self.qualified(name)
        if (
            self.spark.catalog.tableExists(table)
            and self.read(name).dtypes == rows.dtypes
        ):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION ?", [folder])
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self._create_table(name, folder, rows.schema)
        self._point_monthly_twin(name, folder)
        return row_count

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a log or staging table. A linked table is first copied to its own folder."""
        if name in FACT_DATE_COLUMNS:
            raise ValueError(f"{name} is stored by month and can only be replaced")
        table_path = self.location(name)
        if not (current_version_path(self.spark, table_path) or table_path).startswith(
            table_path
        ):
            self.replace(name, self.read(name))
        rows.select(DECLARED_TABLES[name].fieldNames()).write.insertInto(
            self.qualified(name)
        )

    def _open_table(self, name: str) -> None:
        """Register a table's current version in the catalog, or an empty table if it is declared but has no data."""
        folder = current_version_path(self.spark, self.location(name))
        if folder is None and name in DECLARED_TABLES:
            folder = f"{self.location(name)}/v000000"
            make_folder(self.spark, folder)
        if folder:
            self._create_table(name, folder, DECLARED_TABLES.get(name))
            self._point_monthly_twin(name, folder)

    def _create_table(self, name: str, folder: str, schema: StructType | None) -> None:
        columns_ddl = f"({schema.toNullable().toDDL()})" if schema else ""
        options = (
            "OPTIONS (recursiveFileLookup true)" if name in PUBLISHED_TABLES else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} {columns_ddl} USING parquet {options} LOCATION ?",
            [folder],
        )

    def _point_monthly_twin(self, name: str, folder: str) -> None:
        """Point a fact table's monthly view at ``folder``.

        Using a view allows an atomic switch to a table whose partitions are already registered.
        """
        if name not in FACT_DATE_COLUMNS:
            return
        view = f"{MONTHLY}.{name.partition('.')[2]}"
        stale_tables = [
            table_name
            for table_name in self.names(MONTHLY)
            if table_name.startswith(f"{view}_")
        ]
        table = self.qualified(f"{view}_{uuid.uuid4().hex[:12]}")
        columns_ddl = DECLARED_TABLES[name].toDDL()
        storage_ddl = f"USING parquet PARTITIONED BY ({MONTH_COLUMN} DATE)"
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) {storage_ddl} LOCATION ?", [folder]
        )
        self.spark.catalog.recoverPartitions(table)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} AS SELECT * FROM {table}"
        )
        for table_name in stale_tables:
            self.spark.sql(f"DROP TABLE {self.qualified(table_name)}")

    def _create_schema(self, schema: str) -> None:
        # Tables are stored outside the schema's location, because DROP SCHEMA deletes that folder.
        name = self.qualified(schema)
        folder = f"{self.root}/schemas/{schema}"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION ?", [folder])
        registered_path = qualify_path(
            self.spark, unquote(self.spark.catalog.getDatabase(name).locationUri)
        )
        if registered_path != unquote(folder):
            raise ValueError(
                f"The schema {name} belongs to another warehouse ({registered_path}); choose a prefix"
            )
