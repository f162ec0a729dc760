"""Generate stage: write synthetic source files to a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    some,
    zeroifnull,
)

from wardline.operators.frames import add_label_columns, union_by_name
from wardline.operators.joins import flag_matched_rows
from wardline.plans.synthetic import Generator
from wardline.schema import PATIENTS, SOURCE_TABLES, Table, Tables, get_foreign_keys
from wardline.sources.landing import Landing, land_tables


def generate(generator: Generator, folder: str, *, replace: bool = False) -> Landing:
    """Write the five source files. Fail if they already exist, unless ``replace`` is set."""
    return land_tables(generator.spark, generator.delivery(), folder, replace=replace)


def describe_generated(generator: Generator, tables: Tables) -> DataFrame:
    """Return row counts and data quality issue counts for each generated table."""
    range_checks = generator.range_checks()

    def profile_table(table: Table) -> DataFrame:
        df, is_orphan = tables[table], lit(False)
        for foreign_key in get_foreign_keys(table):
            parent_df = tables[foreign_key.parent]
            match_col = f"known_{foreign_key.column}"
            df = flag_matched_rows(
                df, parent_df, foreign_key.column, match_col, sample_from=tables[table]
            )
            is_orphan |= isnotnull(foreign_key.column) & ~col(match_col)
        stats_by_key = df.groupBy(table.key).agg(
            count("*").alias("rows"),
            some(isnull("age") if table is PATIENTS else lit(False)).alias("blank_age"),
            count_if(is_orphan).alias("orphans"),
            count_if(~range_checks[table]).alias("out_of_range"),
        )
        return stats_by_key.agg(
            zeroifnull(F.sum("rows")).alias("row_count"),
            count(table.key).alias("distinct_ids"),
            count_if("blank_age").alias("blank_ages"),
            zeroifnull(F.sum("orphans")).alias("orphan_rows"),
            zeroifnull(F.sum("out_of_range")).alias("out_of_range_rows"),
        )

    return union_by_name(
        add_label_columns(profile_table(table), table_name=table.name)
        for table in SOURCE_TABLES
    )
