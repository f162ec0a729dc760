"""K-means that reads the table once for training, and assigns clusters with a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    floor,
    stddev_pop,
    struct,
    zeroifnull,
)

from wardline.storage import materialize_with_aggregate

# Scores grow logarithmically beyond about this many standard deviations, so an outlier does not get its own cluster.
LINEAR_DEVIATIONS = 2.0
CELLS_PER_DEVIATION = 4
CELLS_PER_TASK = 50_000


def standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Return each feature's z-score, with outliers compressed by asinh. Nulls are imputed with the mean."""
    feature_stats = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()

    def standardize(
        feature: Column, mean: float | None, stddev: float | None
    ) -> Column:
        z_score = zeroifnull((feature - (mean or 0.0)) / (stddev or 1.0))
        return LINEAR_DEVIATIONS * asinh(z_score / LINEAR_DEVIATIONS)

    return [
        standardize(feature, *stats)
        for feature, stats in zip(features, feature_stats, strict=True)
    ]


def fit_centres(points: DataFrame, num_clusters: int, seed: int) -> list[list[float]]:
    """Fit up to ``num_clusters`` cluster centres. All columns of ``points`` must be standardized.

    Points are binned into a fine grid, and each cell is aggregated to its mean, weighted by row count.
    MLlib then trains on the cells, whose number does not scale with the table. The cells are sorted,
    so the seed picks the same initial centres regardless of input partitioning.
    """
    cell_keys = {
        f"_cell_{name}": floor(col(name) * CELLS_PER_DEVIATION)
        for name in points.columns
    }
    mean = array([avg(name) for name in points.columns])
    cells = (
        points.withColumns(cell_keys)
        .groupBy(*cell_keys)
        .agg(mean.alias("mean"), count("*").alias("weight"))
    )
    cells, cell_count = materialize_with_aggregate(cells, count("*"))
    if not cell_count:
        return []
    sorted_cells = cells.repartition(
        1 + cell_count // CELLS_PER_TASK, *cell_keys
    ).sortWithinPartitions(*cell_keys)
    training_df = sorted_cells.select(
        array_to_vector("mean").alias("features"), "weight"
    )
    model = KMeans(k=num_clusters, seed=seed, tol=0.01, weightCol="weight").fit(
        training_df
    )
    return [centre.tolist() for centre in model.clusterCenters()]


def find_nearest_centre(
    feature_cols: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of the centre nearest to each row."""

    def squared_distance(centre: Sequence[float]) -> Column:
        diffs = [
            col(name) - value for name, value in zip(feature_cols, centre, strict=True)
        ]
        return sum(diff * diff for diff in diffs)

    distances = array([squared_distance(centre) for centre in centres]).cast(
        "array<double>"
    )
    return array_position(distances, array_min(distances)).cast("int")
