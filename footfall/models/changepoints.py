"""Changepoint detection for rates using optimal partitioning (Jackson et al., 2005)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date
from pyspark.sql.types import StructType

from footfall.operators.conversion import compute_conversion_trend


def buyer_rate_periods(
    sessions: DataFrame, orders: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Segment each group's dates into the best-fitting periods of constant ``buyer_rate``.

    A period's cost is its binomial log loss plus a penalty of ``2 * log(n + 1)``, where n is the
    group's session count. The total cost is minimised exactly. Spark first aggregates to one row
    per group and date, so each task's search space is bounded by the number of days.
    """

    def assign_periods(days: pa.Table) -> pa.Table:
        days = days.sort_by("period")
        trials, successes = (
            np.append(0, np.cumsum(days[name]))
            for name in ("sessions", "buying_sessions")
        )
        penalty = 2 * np.log(trials[-1] + 1)
        min_cost = np.zeros(len(trials))
        last_start = np.zeros(len(trials), int)
        for end in range(1, len(trials)):
            size, buyers = trials[end] - trials[:end], successes[end] - successes[:end]
            loss = sum(
                count * np.log(size / count.clip(1))
                for count in (buyers, size - buyers)
            )
            costs = min_cost[:end] + loss + penalty
            min_cost[end], last_start[end] = costs.min(), costs.argmin()

        is_start = np.zeros(len(days), bool)
        end = len(days)
        while end:
            end = last_start[end]
            is_start[end] = True
        return days.append_column("period_no", pa.array(is_start.cumsum(), pa.int32()))

    daily = compute_conversion_trend(sessions, orders, to_date, by)
    daily = daily.select(*by, "period", "sessions", "buying_sessions")
    output_schema = StructType([*daily.schema.toNullable()]).add("period_no", "integer")
    return (
        daily.groupBy(*by)
        .applyInArrow(assign_periods, output_schema)
        .groupBy(*by, "period_no")
        .agg(
            F.min("period").alias("first_date"),
            F.max("period").alias("last_date"),
            F.sum("sessions").alias("sessions"),
            F.sum("buying_sessions").alias("buying_sessions"),
        )
        .withColumn("buyer_rate", col("buying_sessions") / col("sessions"))
    )
