"""Linear models persisted as tables, and reporting of their evaluation metrics."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit

from sidelined.errors import SidelinedError
from sidelined.sinks.warehouse import Snapshot, Transaction
from sidelined.storage import materialize

log = logging.getLogger(__name__)

# Enough shrinkage to keep weights finite with collinear features or perfectly separable classes.
REGULARISATION = 0.001
# Floating-point sums vary slightly with row order; rounding the weights makes reruns reproducible.
_WEIGHT_DECIMALS = 6
_INTERCEPT = "(intercept)"
_FITTED = "(fitted)"
MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature. ``fitted`` is false if there were fewer than two distinct labels."""

    intercept: float
    weights: Mapping[str, float]
    fitted: bool = True

    def value(self) -> Column:
        return sum(
            (weight * col(name) for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.value()))

    def store(self, transaction: Transaction, table: str) -> None:
        if not self.fitted:
            log.warning(
                "%s: the examples have fewer than two different labels, so this is only a stand-in",
                table,
            )
        terms = {
            _INTERCEPT: self.intercept,
            _FITTED: float(self.fitted),
            **self.weights,
        }
        _write_key_values(transaction, table, "term", terms)

    @classmethod
    def load(cls, snapshot: Snapshot, table: str) -> LinearModel:
        weights = dict(snapshot.read(table).collect())
        intercept = weights.pop(_INTERCEPT)
        fitted = weights.pop(_FITTED)
        return cls(intercept, weights, bool(fitted))


def fit_regression(
    training_data: DataFrame, feature_cols: Sequence[str]
) -> LinearModel:
    """Fit a least-squares regression on ``label``. If the label is constant, the model predicts that constant."""
    training_data, row_count, min_label, max_label = _prepare_training_data(
        training_data, feature_cols
    )
    if row_count == 0 or min_label == max_label:
        return LinearModel(min_label or 0.0, {}, fitted=False)
    return _fit(
        LinearRegression(
            solver="normal", regParam=REGULARISATION, maxIter=MAX_ITERATIONS
        ),
        training_data,
        feature_cols,
    )


def fit_classifier(
    training_data: DataFrame, feature_cols: Sequence[str]
) -> LinearModel:
    """Fit a logistic regression on a boolean ``label``. With fewer than two classes, use smoothed log-odds."""
    training_data, row_count, min_label, max_label = _prepare_training_data(
        training_data, feature_cols
    )
    if row_count == 0 or min_label == max_label:
        return LinearModel(
            math.log(row_count + 1) * (1 if min_label else -1), {}, fitted=False
        )
    return _fit(
        LogisticRegression(regParam=REGULARISATION, tol=1e-4, maxIter=MAX_ITERATIONS),
        training_data,
        feature_cols,
    )


def require_convergence(iterations: int, max_iterations: int) -> None:
    """Raise if training stopped because it reached the iteration limit."""
    if iterations >= max_iterations:
        raise SidelinedError(
            f"the fit did not converge within {max_iterations} iterations; no model is published"
        )


def report_metrics(
    transaction: Transaction, table: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics and store them as rows of ``measure`` and ``value``."""
    log.info("%s: %s", table, dict(metrics))
    _write_key_values(transaction, table, "measure", metrics)


def _prepare_training_data(
    training_data: DataFrame, feature_cols: Sequence[str]
) -> tuple[DataFrame, int, float | None, float | None]:
    materialized = materialize(
        training_data.select(*feature_cols, col("label").cast("double"))
    )
    return (
        materialized,
        *materialized.agg(count("*"), F.min("label"), F.max("label")).first(),
    )


def _fit(
    estimator: Estimator, training_data: DataFrame, feature_cols: Sequence[str]
) -> LinearModel:
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            training_data
        )
    )
    require_convergence(model.summary.totalIterations, estimator.getMaxIter())
    weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in model.coefficients.toArray()
    )
    return LinearModel(
        round(model.intercept, _WEIGHT_DECIMALS), dict(zip(feature_cols, weights))
    )


def _write_key_values(
    transaction: Transaction,
    table: str,
    key_col: str,
    values_by_key: Mapping[str, float | None],
) -> None:
    schema = pa.schema({key_col: pa.string(), "value": pa.float64()})
    arrow_table = pa.table(
        [list(values_by_key), list(values_by_key.values())], schema=schema
    )
    transaction.replace(table, transaction.root.spark.createDataFrame(arrow_table))
