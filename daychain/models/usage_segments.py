"""Cluster histories into segments by usage level."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from daychain.concurrency import run_concurrently
from daychain.models.features import with_features
from daychain.sources.scratch import materialize

# Usage spans orders of magnitude, so distances are computed on log-transformed features.
_FEATURES = ("log1p(days)", "log1p(sessions)", "log1p(seconds)")
_MIN_STDDEV = 1e-9
_NUM_RESTARTS = 3


def segment_usage(usage: DataFrame, num_segments: int, seed: int = 0) -> DataFrame:
    """Add ``segment`` to the output of :func:`daychain.operators.activity.history_usage`.

    Runs k-means on features scaled to unit variance. Segments are numbered from 0 in ascending
    order of usage. There are fewer than ``num_segments`` if there are too few distinct points.
    """
    usage = materialize(usage)
    count, *stddevs = usage.selectExpr(
        "count(*)", *(f"stddev_pop({f})" for f in _FEATURES)
    ).first()
    if not count:
        return usage.selectExpr("*", "0 AS segment")

    scaled_features = [
        f"{feature} / {stddev}D" if stddev > _MIN_STDDEV else "0"
        for feature, stddev in zip(_FEATURES, stddevs)
    ]
    features_df = with_features(usage, scaled_features)
    model = _fit_best_kmeans(features_df, num_segments, seed)
    usage_levels = [float(centroid.sum()) for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(usage_levels)), key=usage_levels.__getitem__)
    segment = f"int(array_position(array({', '.join(map(str, cluster_order))}), prediction)) - 1"
    return model.transform(features_df).selectExpr(
        *usage.columns, f"{segment} AS segment"
    )


def _fit_best_kmeans(df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model of several runs, as one run can hit a poor local optimum."""
    estimators = [
        KMeans(k=k, seed=seed + n, maxIter=50, tol=0.02) for n in range(_NUM_RESTARTS)
    ]
    models = run_concurrently(
        df.sparkSession, *(partial(kmeans.fit, df) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost)
