"""Session segmentation by k-means on page depth, duration and funnel progress.

Iterations run over the distinct feature vectors, weighted by session count, as there are far fewer
of them than sessions. Clusters are initialised from page depth buckets. Random initialisation tends
to waste whole clusters on a few crawlers, whereas this is deterministic and can only improve on the
buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    lit,
    log,
    log1p,
    max_by,
    when,
)

from footfall.functions import measures
from footfall.functions.base import indicator, total
from footfall.functions.steps import Step
from footfall.operators.cohorts import aggregate_by_session
from footfall.sources.scratch import cached, materialise

# Inclusive lower bounds on page count for each initial bucket after the first.
DEPTH_BANDS = (2, 3, 5, 8)

_CONVERGENCE_THRESHOLD = 0.01
_MAX_ITERATIONS = 200
_FEATURES = ("depth", "duration", "progress")

Point = Sequence[float]


def session_segments(
    views: DataFrame, steps: Sequence[Step], depth_bands: Sequence[int] = DEPTH_BANDS
) -> DataFrame:
    """Return each session's ``page_count``, ``duration_seconds``, ``steps_seen`` and ``segment``.

    Depth and duration are log-transformed, and all three features are scaled to unit variance.
    There is one segment per initial depth bucket, numbered from 0.
    """
    metrics = (
        measures.page_count(),
        measures.duration_seconds(),
        measures.steps_seen(steps),
    )
    sessions = materialise(aggregate_by_session(views, *metrics), "session-profiles")
    bucket = sum(
        (indicator(col("page_count") >= bound) for bound in depth_bands), lit(0)
    )
    with cached(
        sessions.groupBy("page_count", "duration_seconds", "steps_seen").count()
    ) as points:
        features = _scale_features(points)
        segment = _run_kmeans(
            points.withColumns(features), bucket, len(depth_bands) + 1
        )
    return sessions.withColumns(features).select(
        *sessions.columns, segment.alias("segment")
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("count")) / F.sum("count")


def _scale_features(points: DataFrame) -> dict[str, Column]:
    raw = [
        log("page_count"),
        log1p("duration_seconds"),
        col("steps_seen").cast("double"),
    ]
    variances = points.agg(
        *(_weighted_mean(x * x) - _weighted_mean(x) ** 2 for x in raw)
    ).first()
    scales = [
        variance**-0.5 if (variance or 0) > 1e-12 else 0.0 for variance in variances
    ]
    return {name: value * scale for name, value, scale in zip(_FEATURES, raw, scales)}


def _squared_distances(centroids: Sequence[Point]) -> Column:
    def distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(_FEATURES, centroid)
        )

    return expr(f"array({', '.join(map(distance_sql, centroids))})")


@dataclass(frozen=True)
class _IterationResult:
    means: list[Point]
    moved_share: float
    outlier: Point | None


def _update_centroids(
    points: DataFrame, previous_segment: Column, segment: Column, distance: Column
) -> _IterationResult:
    """Return non-empty segments' centroids, the session reassignment rate and the worst outlier."""
    segment_stats = points.groupBy(segment.alias("segment")).agg(
        array(*(_weighted_mean(col(name)) for name in _FEATURES)).alias("mean"),
        F.sum("count").alias("sessions"),
        total(when(segment != previous_segment, col("count"))).alias("moved"),
        F.max(distance).alias("radius"),
        array(*(max_by(name, distance) for name in _FEATURES)).alias("outlier"),
    )
    rows = sorted(segment_stats.collect())
    widest_segment = max(rows, key=lambda row: row.radius, default=None)
    return _IterationResult(
        means=[row.mean for row in rows],
        moved_share=sum(row.moved for row in rows)
        / max(1, sum(row.sessions for row in rows)),
        outlier=(
            widest_segment.outlier
            if widest_segment and widest_segment.radius > 1e-20
            else None
        ),
    )


def _run_kmeans(points: DataFrame, segment: Column, num_segments: int) -> Column:
    """Reassign points to the nearest centroid until convergence and return the segment column."""
    result = _update_centroids(points, segment, segment, lit(0.0))
    if not result.means:
        return segment
    for iteration in range(_MAX_ITERATIONS):
        # Reseed an empty segment with the point farthest from its assigned centroid.
        seeds = (
            [result.outlier]
            if len(result.means) < num_segments and result.outlier
            else []
        )
        distances = _squared_distances(result.means + seeds)
        nearest = (array_position(distances, array_min(distances)) - 1).cast("int")
        result = _update_centroids(points, segment, nearest, array_min(distances))
        if iteration > 0 and not seeds and result.moved_share <= _CONVERGENCE_THRESHOLD:
            return segment
        segment = nearest
    raise ArithmeticError(f"The segments did not settle in {_MAX_ITERATIONS} passes")
