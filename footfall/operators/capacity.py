"""Concurrent session metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    make_dt_interval,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from footfall.functions.calendar import (
    truncate_to_hour,
    seconds_between,
    time_bucket_index,
)
from footfall.operators.navigation import IDLE_SECONDS
from footfall.operators.visits import sessionize_views


def hourly_concurrency(views: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Return ``peak_sessions``, its first ``peak_time`` and the mean per active ``hour_start``.

    A session is active for ``idle_seconds`` after each view, so concurrency is a running sum of
    visit start and end events. Each interval is summarised by its net ``change`` and its ``peak``
    relative to the concurrency at its start. Timestamps are rolled up to seconds and then to hours,
    so window sizes are bounded by time granularity rather than traffic.
    """
    hour = make_dt_interval(hours=lit(1))
    end = col("visit_end") + make_dt_interval(secs=lit(idle_seconds))
    hour_offsets = sequence(
        lit(0), time_bucket_index(end, 3600) - time_bucket_index("visit_start", 3600)
    )
    hour_starts = transform(
        hour_offsets, lambda offset: truncate_to_hour("visit_start") + hour * offset
    )
    events = posexplode(concat(array("visit_start", end), hour_starts)).alias(
        "kind", "time"
    )
    delta = when(col("kind") == 0, 1).when(col("kind") == 1, -1).otherwise(0)
    seconds_to_hour_end = seconds_between("time", truncate_to_hour("time") + hour)
    intervals = (
        sessionize_views(views, idle_seconds)
        .select(events)
        .groupBy("time")
        .agg(F.sum(delta).alias("change"))
        .withColumns(
            {"peak": col("change"), "seconds": col("change") * seconds_to_hour_end}
        )
    )

    for time_bucket in (time_bucket_index("time", seconds=1), truncate_to_hour("time")):
        baseline = F.sum("change").over(
            Window.partitionBy("wider").orderBy("time")
        ) - col("change")
        intervals = (
            intervals.withColumn("wider", time_bucket)
            .withColumn("peak", baseline + col("peak"))
            .groupBy("wider")
            .agg(
                F.min(struct(-col("peak"), "time"))["time"].alias("time"),
                F.max("peak").alias("peak"),
                F.sum("change").alias("change"),
                F.sum("seconds").alias("seconds"),
            )
        )
    baseline = F.sum("change").over(Window.orderBy("wider")) - col("change")
    return intervals.select(
        col("wider").alias("hour_start"),
        (baseline + col("peak")).alias("peak_sessions"),
        col("time").alias("peak_time"),
        ((baseline * 3600 + col("seconds")).cast("double") / 3600).alias(
            "mean_sessions"
        ),
    ).filter(col("peak_sessions") > 0)
