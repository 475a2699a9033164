"""Small models fitted with Spark ML and returned as column expressions.

Scoring then runs as ordinary Spark generated code. Coefficients are rounded, because partial sums are
merged in task completion order and would otherwise differ in their low-order bits between runs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log1p,
)

from touchline.runtime import reliable_checkpoint

log = logging.getLogger(__name__)

_DECIMAL_PLACES = 5
# Clip log-odds so the exponential cannot overflow or produce a probability of exactly 0.
_MAX_LOG_ODDS = 30.0
# Training stops at convergence. A warning is logged if it reaches this limit first.
_MAX_ITERATIONS = 500


def fit_classifier(
    train_df: DataFrame, features: Sequence[str], label: str, classes: Sequence[str]
) -> list[Column]:
    """Fit a multinomial logistic regression and return the class probabilities, all positive and summing to 1."""
    label_index = array_position(lit(list(classes)), col(label)) - 1
    examples = _build_training_set(train_df, features, label_index, priors=len(classes))
    model = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=_MAX_ITERATIONS, tol=1e-4
    ).fit(examples)
    _warn_if_not_converged("logistic regression", model.summary.totalIterations)
    exp_logits = [
        exp(
            least(
                greatest(
                    _linear_predictor(intercept, weights, features), lit(-_MAX_LOG_ODDS)
                ),
                lit(_MAX_LOG_ODDS),
            )
        )
        for intercept, weights in zip(
            model.interceptVector, model.coefficientMatrix.toArray()
        )
    ]
    return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]


def fit_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    outlier_factor: float = 30.0,
) -> Column:
    """Fit weighted least squares using the normal equations and return the prediction expression.

    A row is down-weighted as its magnitude passes ``outlier_factor`` times that of a typical row, so
    that a single extreme outlier cannot distort the fit.
    """
    magnitude = greatest(*map(F.abs, [*features, label]))
    typical_magnitude = _round_coefficient(
        train_df.agg(exp(avg(log1p(magnitude)))).first()[0] or 1
    )
    weight = 1 / (1 + (magnitude / (outlier_factor * typical_magnitude)) ** 4)
    examples = _build_training_set(
        train_df, features, col(label), priors=1, weight=weight
    )
    model = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight").fit(
        examples
    )
    return _linear_predictor(model.intercept, model.coefficients, features)


def fit_clusters(points: DataFrame, features: Sequence[str], k: int) -> Column:
    """Fit k-means and return the nearest centroid's index, with centroids ordered by distance from the origin.

    Training runs on the distinct points, each weighted by its frequency.
    """
    num_partitions = points.sparkSession.sparkContext.defaultParallelism
    # Initialisation samples per partition, so partitioning and row order must not depend on the input's.
    point_counts = reliable_checkpoint(
        points.groupBy(*features)
        .count()
        .repartition(num_partitions, *features)
        .sortWithinPartitions(*features)
    )
    if point_counts.isEmpty():
        return lit(0)
    weighted = point_counts.select(
        array_to_vector(array(*features)).alias("features"), "count"
    )
    model = KMeans(
        k=k, seed=1, weightCol="count", maxIter=_MAX_ITERATIONS, tol=1e-3
    ).fit(weighted)
    _warn_if_not_converged("k-means", model.summary.numIter)
    centroids = sorted(
        model.clusterCenters(), key=lambda centroid: float(centroid @ centroid)
    )
    distances = array(
        *(_squared_distance(features, centroid) for centroid in centroids)
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _warn_if_not_converged(algorithm: str, iterations: int) -> None:
    if iterations >= _MAX_ITERATIONS:
        log.warning("%s had not converged after %d iterations", algorithm, iterations)


def _build_training_set(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    priors: int,
    weight: Column | float = 1.0,
) -> DataFrame:
    """Build training vectors, smoothed with one all-zero example per label value so that a fit always exists."""
    observed = train_df.select(
        array(*features).cast("array<double>"), label.cast("double"), lit(weight)
    )
    pseudo_examples = train_df.sparkSession.range(0, priors, 1, 1).select(
        lit([0.0] * len(features)), "id", lit(1.0)
    )
    examples = observed.union(pseudo_examples).toDF("features", "label", "weight")
    return examples.withColumn("features", array_to_vector(col("features")))


def _squared_distance(features: Sequence[str], centroid: Iterable[float]) -> Column:
    return sum(
        (col(name) - _round_coefficient(coord)) ** 2
        for name, coord in zip(features, centroid)
    )


def _linear_predictor(
    intercept: float, weights: Iterable[float], features: Sequence[str]
) -> Column:
    return sum(
        (
            col(name) * _round_coefficient(weight)
            for name, weight in zip(features, weights)
        ),
        lit(_round_coefficient(intercept)),
    )


def _round_coefficient(value: float) -> float:
    return round(float(value), _DECIMAL_PLACES)
