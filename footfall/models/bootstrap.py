"""Bootstrap confidence intervals."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.sources.scratch import create_literal_table

_SCHEMA = "old_sessions bigint, new_sessions bigint, lift double, lift_low double, lift_high double"


def lift_interval(
    sessions: DataFrame,
    old_url: str,
    new_url: str,
    confidence: float = 0.95,
    resamples: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the ``lift`` in orders per session between two landing pages, with a percentile CI.

    ``sessions`` has each session's ``landing_page`` and ``order_count``. Resampling an arm with
    replacement is equivalent to one multinomial draw from its histogram of order counts, so the
    sessions are scanned once. The histogram stays small: k distinct counts require at least
    k*(k-1)/2 orders.
    """
    both_arms = sessions.filter(col("landing_page").isin(old_url, new_url))
    histogram = sorted(
        both_arms.groupBy("landing_page", "order_count").count().collect()
    )
    rng = np.random.default_rng(seed)
    sizes, means, bootstrap_means = [], [], []
    for url in (old_url, new_url):
        bins = np.array([row[1:] for row in histogram if row[0] == url], dtype=np.int64)
        order_counts, session_counts = bins.reshape(-1, 2).T
        size = int(session_counts.sum())
        sizes.append(size)
        if size:
            means.append(session_counts @ order_counts / size)
            resampled_counts = rng.multinomial(size, session_counts / size, resamples)
            bootstrap_means.append(resampled_counts @ order_counts / size)

    lift_stats = [None, None, None]
    if all(sizes):
        probs = [(1 - confidence) / 2, (1 + confidence) / 2]
        bounds = np.quantile(
            bootstrap_means[1] - bootstrap_means[0], probs, method="inverted_cdf"
        )
        lift_stats = [float(means[1] - means[0]), *bounds.tolist()]
    return create_literal_table(sessions.sparkSession, [(*sizes, *lift_stats)], _SCHEMA)
