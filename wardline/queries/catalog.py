"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline.queries import (
    activity,
    billing,
    corrections,
    database,
    files,
    models,
    quality,
    rehearsal,
    reporting,
    staging,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, with ETL jobs before analysis queries."""
    etl_modules = (warehouse, files, database, staging, corrections, streams)
    analysis_modules = (quality, rehearsal, reporting, billing, activity, models)
    return {
        name: member
        for module in (*etl_modules, *analysis_modules)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
