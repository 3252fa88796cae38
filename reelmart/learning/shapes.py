"""Cluster movies by the distribution of their audience over their first four weeks."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.learning.features import (
    get_opening_days,
    sum_between_ages,
    vectorise_features,
)
from reelmart.runtime import run_concurrently, materialize

SHARE_COLUMNS = ("share1", "share2", "share3", "share4")

_SEEDS = (1, 2, 3, 4)


def compute_run_shapes(chart: DataFrame) -> DataFrame:
    """Compute each week's share of a movie's four-week audience, excluding zero-audience movies."""
    total = F.sum("audi_cnt")
    shares = [
        F.try_divide(sum_between_ages("audi_cnt", 7 * week, 7 * week + 6), total).alias(
            name
        )
        for week, name in enumerate(SHARE_COLUMNS)
    ]
    return get_opening_days(chart, "audi_cnt").groupBy("movie_cd").agg(*shares).dropna()


def _fit_centroids(shapes: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return the lowest-cost k-means centroids across seeds, weighting shapes by movie count."""
    features = F.array(*SHARE_COLUMNS).alias("features")
    distinct_shapes = materialize(
        shapes.groupBy(features).agg(F.count("*").alias("movies"))
    )
    first_shapes = distinct_shapes.take(num_clusters + 1)
    if len(first_shapes) <= num_clusters:
        return [row.features for row in first_shapes]

    estimators = [
        KMeans(k=num_clusters, seed=seed, weightCol="movies") for seed in _SEEDS
    ]
    train_df = vectorise_features(distinct_shapes)
    models = run_concurrently(
        shapes.sparkSession,
        *(partial(estimator.fit, train_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def cluster_run_shapes(chart: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_no`` to :func:`compute_run_shapes` rows; cluster 0 is the most front-loaded."""
    shapes = materialize(compute_run_shapes(chart))
    squared_distances = [
        sum(
            F.pow(F.col(name) - value, 2)
            for name, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in sorted(_fit_centroids(shapes, num_clusters), reverse=True)
    ]
    distances = F.array(*squared_distances).cast("array<double>")
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return shapes.withColumn("cluster_no", nearest_cluster.cast("int"))
