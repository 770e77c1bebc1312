"""Uplift modelling to choose between two tested landing pages by visitor segment.

A single logistic regression has terms for the page, each visitor covariate and each page-covariate
interaction. Its prior shrinks the interaction terms towards zero, so a segment's estimate deviates
from the overall effect only as far as its own data supports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from footfall.models.logistic import Classifier, Features
from footfall.operators.sessions import is_in_sample

_EFFECT_SIZE = 0.2


class PageUpliftModel:
    """Uplift model trained on a randomised landing page A/B test.

    ``sessions`` has one row per session, with its ``covariates``, its ``landing_page`` and a 0/1
    ``ordered`` label. The covariates must be known before the page is served.
    """

    def __init__(
        self, sessions: DataFrame, covariates: Sequence[str], old_url: str, new_url: str
    ) -> None:
        self._traits = covariates
        self._old_url, self._new_url = old_url, new_url
        self._on_page = {
            f"{name}_on_page": concat_ws(" ", "landing_page", col(name).cast("string"))
            for name in covariates
        }
        features = Features(["landing_page", *covariates, *self._on_page])
        training_data = sessions.withColumns(self._on_page)
        self._model = Classifier(training_data, "ordered", features, _EFFECT_SIZE)

    def choose(self, visitors: DataFrame) -> DataFrame:
        """Add each page's predicted order probability, the ``uplift`` and the ``best_page``."""
        for name, url in (
            ("old_page_chance", self._old_url),
            ("new_page_chance", self._new_url),
        ):
            model_input = visitors.withColumn("landing_page", lit(url)).withColumns(
                self._on_page
            )
            visitors = self._model.score(model_input, name).drop(
                "landing_page", *self._on_page
            )
        uplift = col("new_page_chance") - col("old_page_chance")
        best_page = when(uplift > 0, self._new_url).otherwise(self._old_url)
        return visitors.withColumns({"uplift": uplift, "best_page": best_page})


def held_out_uplift(
    sessions: DataFrame,
    covariates: Sequence[str],
    old_url: str,
    new_url: str,
    holdout_fraction: float = 0.5,
) -> DataFrame:
    """Train on part of an A/B test and compare predicted with observed uplift on the holdout set.

    Returns one row per ``best_page``. The recommendations are reliable if ``observed_uplift`` has
    the predicted sign and is a few times its ``standard_error`` in magnitude.
    """
    is_holdout = is_in_sample(holdout_fraction, seed=1)
    model = PageUpliftModel(sessions.filter(~is_holdout), covariates, old_url, new_url)
    control, variant = (
        when(col("served") == url, col("ordered")) for url in (old_url, new_url)
    )
    variance = sum(try_divide(var_pop(arm), count(arm)) for arm in (control, variant))
    return (
        model.choose(
            sessions.filter(is_holdout).withColumnRenamed("landing_page", "served")
        )
        .groupBy("best_page")
        .agg(
            count(control).alias("old_page_sessions"),
            count(variant).alias("new_page_sessions"),
            avg("uplift").alias("predicted_uplift"),
            (avg(variant) - avg(control)).alias("observed_uplift"),
            sqrt(variance).alias("standard_error"),
        )
    )
