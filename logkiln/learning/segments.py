"""Segment IP addresses by behaviour using unsupervised k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    transform,
)

from logkiln.functions.requests import is_error, path_clean
from logkiln.runtime import cached, checkpoint

_SEED = 17
# Points are quantised to a grid of 0.01 standard deviations before fitting.
_GRID_DECIMALS = 2
_CELLS_PER_TASK = 200_000
# Floating-point sums depend on task order, so parameters are rounded for reproducibility.
_PARAMETER_DECIMALS = 8


def build_address_profiles(requests: DataFrame) -> DataFrame:
    """Compute the request count, distinct paths, error share and non-GET share per address."""
    total = count("*")
    return requests.groupBy("remote_ip").agg(
        total.alias("requests"),
        count_distinct(path_clean()).alias("distinct_paths"),
        (count_if(is_error()) / total).alias("error_share"),
        (count_if(~col("method").eqNullSafe("GET")) / total).alias("non_get_share"),
    )


def segment(requests: DataFrame, segments: int = 5) -> DataFrame:
    """Return ``build_address_profiles`` rows with a ``segment``, numbered by ascending volume."""
    profiles = checkpoint(build_address_profiles(requests))
    features = [
        log1p("requests"),
        log1p("distinct_paths"),
        col("error_share"),
        col("non_get_share"),
    ]
    points = profiles.withColumn(
        "point", array(*_standardise_features(profiles, features))
    )
    centroids = _fit_centroids(points, segments) or [[0.0] * len(features)]

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (col("point")[dim] - value) ** 2 for dim, value in enumerate(centroid)
        )

    nearest = array_position("distances", array_min("distances")) - 1
    return points.withColumn(
        "distances", array(*map(squared_distance, centroids))
    ).select(*profiles.columns, nearest.cast("int").alias("segment"))


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features become 0."""

    def mean_and_stddev(feature: Column) -> Column:
        return array(
            *(F.round(fn(feature), _PARAMETER_DECIMALS) for fn in (avg, stddev_pop))
        )

    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(
            features, df.agg(*map(mean_and_stddev, features)).first(), strict=True
        )
    ]


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Run k-means on weighted grid cells, which are far fewer than the addresses.

    Cells are partitioned and sorted by value so that the seeded initialisation doesn't depend on
    the input partitioning.
    """
    cell = transform("point", lambda value: F.round(value, _GRID_DECIMALS)).alias(
        "cell"
    )
    with cached(points.groupBy(cell).agg(count("*").alias("weight"))) as cells:
        n_cells = cells.count()
        if n_cells <= k:
            return sorted(row.cell for row in cells.take(k))
        train_df = (
            cells.repartition(1 + n_cells // _CELLS_PER_TASK, "cell")
            .sortWithinPartitions("cell")
            .withColumn("features", array_to_vector(col("cell")))
        )
        model = KMeans(k=k, seed=_SEED, weightCol="weight", tol=1e-2).fit(train_df)
    return sorted(
        centroid.round(_PARAMETER_DECIMALS).tolist()
        for centroid in model.clusterCenters()
    )
