"""Named intermediate results of a study, for inspecting how a report was computed."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Stages:
    """A group of lazily evaluated intermediate DataFrames."""

    def create_views(self, prefix: str) -> list[str]:
        """Register each stage as temporary view ``<prefix>_<stage>`` and return the view names."""
        views = {
            f"{prefix}_{field.name}": getattr(self, field.name)
            for field in fields(self)
        }
        for name, stage in views.items():
            stage.createOrReplaceTempView(name)
        return list(views)


@dataclass(frozen=True)
class BounceStages(Stages):
    """Intermediate results of the bounce analysis.

    Each stage has one row per session, with the ``week_start`` of its earliest view in the period.
    """

    first_views: DataFrame
    landing_pages: DataFrame
    bounced_sessions: DataFrame


@dataclass(frozen=True)
class FunnelStages(Stages):
    """Intermediate funnel results: per-session step flags and a single row of step counts."""

    flags: DataFrame
    counts: DataFrame
