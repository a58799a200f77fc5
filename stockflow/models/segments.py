"""Cluster materials by usage pattern so that each segment can share one planning policy."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
)

from stockflow.functions.values import clip_at_zero
from stockflow.schema import STOCK_KEY
from stockflow.session import run_in_parallel
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import Tables, open_tables

_FEATURES = ["demand_level", "stock_level", "active_share"]


def build_usage_profiles(mcba: DataFrame) -> DataFrame:
    """Compute log mean issues, log mean stock and active-month share per location and material."""
    issued = clip_at_zero("issued_quantity")
    return mcba.groupBy(*STOCK_KEY).agg(
        log1p(avg(issued)).alias("demand_level"),
        log1p(avg(clip_at_zero("stock_quantity"))).alias("stock_level"),
        avg((issued > 0).cast("double")).alias("active_share"),
    )


def _standardise_features(profiles: DataFrame) -> list[Column]:
    stats = profiles.agg(*(array(avg(name), stddev_pop(name)) for name in _FEATURES))
    return [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(_FEATURES, stats.first(), strict=True)
    ]


def _nearest_centroid(features: list[Column], model: KMeansModel) -> Column:
    def squared_distance(centroid: Iterable[float]) -> Column:
        return sum(
            (value - float(mean)) ** 2
            for value, mean in zip(features, centroid, strict=True)
        )

    distances = array(*map(squared_distance, model.clusterCenters()))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def segment_materials(
    tables: Tables, num_segments: int = 6, num_runs: int = 3
) -> DataFrame:
    """Return usage profiles with a ``segment`` assigned by k-means on the standardised features.

    K-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` fits is used.
    """
    profiles = materialize(build_usage_profiles(tables["mcba"]))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features = _standardise_features(profiles)
    vectors = profiles.select(array_to_vector(array(*features)).alias("features"))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        return KMeans(
            k=num_segments, seed=seed, maxIter=30, tol=0.01, solver="row"
        ).fit(vectors)

    models = run_in_parallel(profiles.sparkSession, fit, range(num_runs)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return profiles.withColumn("segment", _nearest_centroid(features, best_model))


def run_segment_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`segment_materials` on the tables in ``data_dir``."""
    return segment_materials(open_tables(spark, data_dir))
