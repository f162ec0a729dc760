"""Export de-identified patient-level metrics for external analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, zeroifnull

from wardline.functions.categories import age_group
from wardline.functions.money import cast_to_total_type
from wardline.operators.anonymity import enforce_k_anonymity
from wardline.operators.frames import sum_by
from wardline.plans import star
from wardline.schema import ADMISSIONS, BILLING, PATIENTS, Tables
from wardline.sources.parquet import read_parquet, write_parquet
from wardline.storage import materialize

# Ordered by priority: the last column is suppressed first.
QUASI_IDENTIFIERS = ("age_group", "gender", "insurance_type", "city")
MIN_GROUP_SIZE = 5


def write_patient_extract(
    raw: Tables, path: str, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Write and read back one row per releasable patient, excluding names, ids, dates and exact ages.

    Rows are partitioned and sorted by the output columns so that row order cannot leak patient ids.
    """
    key = PATIENTS.key
    admissions = raw[ADMISSIONS].select(key, lit(1).alias("admission_count"))
    activity = sum_by([key], admissions, raw[BILLING].select(key, "total_bill"))
    patients = (
        star.staged(raw, PATIENTS)
        .filter(isnotnull(key))
        .withColumn("age_group", age_group())
    )
    metrics = {
        "admission_count": zeroifnull("admission_count"),
        "total_bill": cast_to_total_type("total_bill"),
    }
    enriched_df = materialize(
        patients.join(activity, key, "left")
        .withColumns(metrics)
        .select(key, *QUASI_IDENTIFIERS, *metrics)
    )
    extract = enforce_k_anonymity(
        enriched_df, QUASI_IDENTIFIERS, min_group_size
    ).select(*QUASI_IDENTIFIERS, "hidden_traits", "group_size", *metrics)
    write_parquet(
        extract.hint("rebalance", *extract.columns).sortWithinPartitions(
            extract.columns
        ),
        path,
    )
    return read_parquet(extract.sparkSession, path, extract.schema)
