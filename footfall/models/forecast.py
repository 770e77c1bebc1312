"""Short-term forecasts of daily traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    sort_array,
    struct,
    to_date,
    try_element_at,
    when,
)

from footfall.functions.base import total
from footfall.functions.calendar import TimestampLike, timestamp_literal
from footfall.operators.timeseries import DAY, count_daily_sessions

LEVEL_WEEKS = 4
PROFILE_WEEKS = 26

_YEAR_WEEKS = 52

# Pseudocounts added to session counts before taking ratios, to reduce noise in small counts.
_WEEKDAY_SMOOTHING = 5
_SEASONAL_SMOOTHING = 20


def forecast_sessions(
    sessions: DataFrame, by: Sequence[str], start: TimestampLike, weeks: int = 4
) -> DataFrame:
    """Return daily ``forecast_sessions`` and ``actual_sessions`` per group from the start date.

    The forecast uses only earlier days. It is the product of the group's recent median weekly
    total, its day-of-week share of traffic, and a site-wide seasonal factor from the previous year.
    Medians make it robust to a single outage or spike.
    """
    if not 1 <= weeks <= _YEAR_WEEKS:
        raise ValueError(f"weeks must lie from 1 to {_YEAR_WEEKS}, not {weeks}")
    start_date = to_date(timestamp_literal(start))
    offset = col("offset")
    week = col("week")
    weekday = col("weekday")
    calendar_cols = {
        "week": floor(offset / 7).cast("int"),
        "weekday": pmod(offset, lit(7)),
    }
    daily = (
        count_daily_sessions(sessions, by)
        .withColumn("offset", datediff(DAY, start_date))
        .withColumns(calendar_cols)
    )

    recent_totals = sort_array(
        array(*(_sessions(week == n) for n in range(-LEVEL_WEEKS, 0)))
    )
    level = (
        recent_totals[(LEVEL_WEEKS - 1) // 2] + recent_totals[LEVEL_WEEKS // 2]
    ) / 2
    in_profile = week.between(-PROFILE_WEEKS, -1)
    per_weekday = [
        _sessions(in_profile & (weekday == n)) + _WEEKDAY_SMOOTHING for n in range(7)
    ]
    weekday_baselines = [level * count / sum(per_weekday) for count in per_weekday]
    actuals = when(week.between(0, weeks - 1), struct("offset", "sessions"))
    return (
        daily.groupBy(*by)
        .agg(
            bool_or(offset < 0).alias("has_history"),
            array(*weekday_baselines).alias("usual_days"),
            map_from_entries(collect_list(actuals)).alias("arrived"),
        )
        .filter("has_history")
        .withColumn("season", _seasonal_factors(daily, weeks))
        .withColumn("offset", explode(sequence(lit(0), lit(7 * weeks - 1))))
        .withColumns(calendar_cols)
        .select(
            *by,
            date_add(start_date, offset).alias(DAY),
            coalesce(try_element_at("arrived", offset), lit(0)).alias(
                "actual_sessions"
            ),
            (get("usual_days", weekday) * get("season", week)).alias(
                "forecast_sessions"
            ),
        )
    )


def _sessions(condition: Column) -> Column:
    return total(when(condition, col("sessions")))


def _seasonal_factors(daily: DataFrame, weeks: int) -> Column:
    """Return last year's ratio of each forecast week to the pre-start baseline, or 1 if unknown."""
    week = col("week") + _YEAR_WEEKS
    baseline_counts = [_sessions(week == n) for n in range(-LEVEL_WEEKS, 0)]
    baseline = sum(baseline_counts) / LEVEL_WEEKS + _SEASONAL_SMOOTHING
    ratios = [
        (_sessions(week == n) + _SEASONAL_SMOOTHING) / baseline for n in range(weeks)
    ]
    median_ratios = [coalesce(median(col("ratios")[n]), lit(1.0)) for n in range(weeks)]
    return (
        daily.groupBy("weekday")
        .agg(when(least(*baseline_counts) > 0, array(*ratios)).alias("ratios"))
        .agg(array(*median_ratios))
        .scalar()
    )
