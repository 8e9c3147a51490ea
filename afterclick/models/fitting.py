"""Helpers that fit MLlib models and convert them to plain column expressions.

Scoring with expressions stays within whole-stage codegen. Fitted parameters are rounded to a few decimals, so that
floating-point summation order across tasks does not change the results between runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, expr, lit

from afterclick.session import run_concurrently

_DECIMALS = 6
_KMEANS_SEEDS = (1, 2, 3)
_POINTS_PER_TASK = 200_000


@contextmanager
def _cached_feature_vectors(
    rows: DataFrame, features: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` with an assembled ``features`` vector column, cached for iterative fitting."""
    input_cols = [f"feature_{index}" for index in range(len(features))]
    inputs = rows.selectExpr(
        "*",
        *(
            f"double({feature}) AS {name}"
            for feature, name in zip(features, input_cols)
        ),
    )
    cached = (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(inputs)
        .drop(*input_cols)
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def _double_literal(value: float) -> str:
    return f"({value:.{_DECIMALS}f}D)"


def fit_standard_scores(
    rows: DataFrame, features: Sequence[str], min_stddev: float
) -> list[Column]:
    """Return a z-score expression for each feature, using its mean and standard deviation over ``rows``."""
    moments = rows.agg(
        *(expr(f"array(avg({feature}), stddev_pop({feature}))") for feature in features)
    ).first()
    return [
        expr(
            f"({feature} - {_double_literal(mean or 0)}) / {_double_literal(max(stddev or 0, min_stddev))}"
        )
        for feature, (mean, stddev) in zip(features, moments)
    ]


def fit_regression(
    training: DataFrame, features: Sequence[str], target: str, *, logistic: bool = False
) -> Column:
    """Fit a ridge regression of ``target`` on ``features``, all non-null SQL expressions, and return its prediction.

    The L2 penalty is ``1 / n_rows``, the weight of one row. If the target is constant, the prediction is that value.
    If there are no rows, it is 0.
    """
    with _cached_feature_vectors(
        training.selectExpr("*", f"double({target}) AS target"), features
    ) as rows:
        n_rows, min_target, max_target = rows.agg(
            count("*"), F.min("target"), F.max("target")
        ).first()
        if min_target == max_target:
            return lit(min_target or 0.0)
        family = "binomial" if logistic else "gaussian"
        model = GeneralizedLinearRegression(
            family=family, labelCol="target", regParam=1 / n_rows
        ).fit(rows)
    terms = (
        f"{_double_literal(weight)} * double({feature})"
        for weight, feature in zip(model.coefficients, features)
    )
    linear_predictor = expr(" + ".join([_double_literal(model.intercept), *terms]))
    return 1 / (1 + exp(-linear_predictor)) if logistic else linear_predictor


def fit_clusters(rows: DataFrame, features: Sequence[str], n_clusters: int) -> Column:
    """Fit k-means and return the index of each row's nearest centroid, in ascending order of the first feature.

    Duplicate rows are collapsed into one weighted point. Points are hash-partitioned and sorted by value, so the seeded
    initialization does not depend on the input partitioning. The lowest-cost model across several seeds is used.
    """
    with _cached_feature_vectors(
        rows.groupBy(*rows.columns).count(), features
    ) as points:
        n_points = points.count()
        if n_points == 0:
            return lit(0)
        training = points.repartition(
            n_points // _POINTS_PER_TASK + 1, *rows.columns
        ).sortWithinPartitions(*rows.columns)
        # The default solver fails when there are fewer points than clusters.
        k_means = partial(
            KMeans, k=n_clusters, weightCol="count", initMode="random", solver="row"
        )
        models = run_concurrently(
            rows.sparkSession,
            *(partial(k_means(seed=seed).fit, training) for seed in _KMEANS_SEEDS),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = ", ".join(
        " + ".join(
            f"pow({feature} - {_double_literal(value)}, 2)"
            for feature, value in zip(features, centroid)
        )
        for centroid in sorted(map(tuple, best_model.clusterCenters()))
    )
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )
