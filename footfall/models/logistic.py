"""Logistic regression. Duplicate training rows are aggregated into weighted rows before fitting."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, greatest, least, lit

from footfall.functions.base import indicator
from footfall.sources.scratch import cached, create_literal_table

_HASHED_FEATURES = 2**15
_CELLS_PER_TASK = 100_000
_MIN_PROBABILITY = 1e-9

# Fitting stops when the loss converges to this tolerance. Reaching the iteration limit is an error.
TOLERANCE = 1e-7
SAFETY_PASSES = 5_000


@dataclass(frozen=True)
class Features:
    """A model's feature columns. Categories are hashed, so unseen values can be scored."""

    categories: Sequence[str]
    numbers: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.categories, *self.numbers]

    def vectorise(self, rows: DataFrame) -> DataFrame:
        # FeatureHasher skips nulls, but a missing tag is informative, so give it its own level.
        levels = {
            f"{name}_level": concat_ws(":", lit("is"), col(name).cast("string"))
            for name in self.categories
        }
        hasher = FeatureHasher(
            inputCols=[*levels, *self.numbers],
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        )
        return hasher.transform(rows.withColumns(levels)).drop(*levels)


class Classifier:
    """A binary classifier that predicts the probability of a 0/1 ``label``.

    Every coefficient has a normal prior with standard deviation ``prior_std``, which shrinks rare
    values towards the mean. Unless both classes occur, no model is fitted and no rows are scored.
    """

    def __init__(
        self, training: DataFrame, label: str, features: Features, prior_std: float
    ) -> None:
        self._features = features
        self._model: LogisticRegressionModel | None = None
        keys = [*features.columns, label]
        with cached(training.groupBy(*keys).count()) as counts:
            num_groups, num_rows, has_both_classes = counts.agg(
                count("*"), F.sum("count"), F.min(label) < F.max(label)
            ).first()
            if has_both_classes:
                # Deterministic partitioning and ordering keep floating-point sums reproducible.
                num_partitions = math.ceil(num_groups / _CELLS_PER_TASK)
                partitioned = counts.repartition(
                    num_partitions, *keys
                ).sortWithinPartitions(*keys)
                self._model = LogisticRegression(
                    labelCol=label,
                    weightCol="count",
                    regParam=1 / (num_rows * prior_std**2),
                    standardization=False,
                    tol=TOLERANCE,
                    maxIter=SAFETY_PASSES,
                ).fit(features.vectorise(partitioned))
                if self._model.summary.totalIterations >= SAFETY_PASSES:
                    raise ArithmeticError(
                        f"The model did not converge in {SAFETY_PASSES} passes"
                    )

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the predicted probability, strictly between 0 and 1, as the column ``name``."""
        if self._model is None:
            return rows.withColumn(name, lit(None).cast("double")).filter(lit(False))
        prob = vector_to_array(col(self._model.getProbabilityCol()))[1]
        clipped = greatest(
            lit(_MIN_PROBABILITY), least(lit(1 - _MIN_PROBABILITY), prob)
        )
        scored = self._model.transform(self._features.vectorise(rows))
        return scored.select(*rows.columns, clipped.alias(name))


def odds_ratios(
    rows: DataFrame, outcome: Column, terms: Mapping[str, Column], penalty: float = 1.0
) -> DataFrame:
    """Return each binary ``term``'s ``row_count`` and ``odds_ratio``, adjusted for the other terms.

    The model minimises the total log loss plus ``penalty`` times half the sum of squared
    coefficients, excluding the ``intercept``. Spark aggregates the rows to one count per
    combination of terms (at most 65,536), which is sufficient for an exact fit. The result is empty
    unless both outcomes occur.
    """
    if len(terms) > 16:
        raise ValueError("odds_ratios takes at most 16 terms; use Classifier for more")
    flags = [indicator(term).alias(name) for name, term in terms.items()]
    counts = sorted(rows.groupBy(*flags).agg(count("*"), count_if(outcome)).collect())
    table = np.array([(1, *row) for row in counts], dtype=np.int64).reshape(
        -1, len(terms) + 3
    )
    design = table[:, :-2]
    trials = table[:, -2]
    successes = table[:, -1]
    estimates = []
    if 0 < successes.sum() < trials.sum():
        odds = np.exp(_fit_newton(design, trials, successes, penalty))
        estimates = list(
            zip(["intercept", *terms], (trials @ design).tolist(), odds.tolist())
        )
    schema = "term string, row_count bigint, odds_ratio double"
    return create_literal_table(rows.sparkSession, estimates, schema)


def _fit_newton(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    ridge = np.diag([0.0] + [penalty] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(500):
        prob = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (trials * prob - successes) + ridge @ coefficients
        hessian = (design.T * trials * prob * (1 - prob)) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        # Damp the step to avoid overshooting: no row's log odds may change by more than 1.
        coefficients -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(design @ step).max() < 1e-10:
            return coefficients
    raise ArithmeticError("The logistic model did not converge")
