"""Streaming aggregates over sessions, where a later pageview can change a session's contribution.

This requires two chained aggregations, and the second must retract a session's previous
contribution. Spark's streaming aggregations do not support retractions, so per-session state is
stored in a table.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    min_by,
    struct,
    to_date,
)

from footfall.columns import CREATED_AT, SESSION_ID, URL, VIEW_ID
from footfall.functions.base import indicator
from footfall.functions.ratios import FRACTION, PERCENT
from footfall.functions.steps import Step
from footfall.operators.cohorts import (
    aggregate_by_session,
    deduplicate_sessions,
    drop_null_session_ids,
)
from footfall.operators.experiments import get_arm_views, get_goal_views
from footfall.operators.funnels import build_funnel_flags
from footfall.operators.skew import broadcast_if_small
from footfall.sources.pruning import build_pruning_filter
from footfall.sources.scratch import cached
from footfall.sources.stored import TotalsTable, UpsertTable
from footfall.sources.tables import VIEWS
from footfall.streaming.base import StreamJob


class SessionTotalsJob(StreamJob):
    """Maintain compact per-session state and update totals by the delta from old to new state.

    State consists of minimums, maximums and sets, so updates are idempotent and pageviews need not
    be stored for deduplication. Each task pre-aggregates to one row per session before any shuffle.
    """

    inputs = (VIEWS,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state: str,
        result: str,
        key: Sequence[str],
    ) -> None:
        super().__init__(spark, folder)
        state = f"{SESSION_ID} bigint, {state}"
        self._states = UpsertTable(spark, f"{folder}/sessions", state, [SESSION_ID])
        self._totals = TotalsTable(spark, f"{folder}/result", result, key)

    @abstractmethod
    def _summarise(self, views: DataFrame) -> DataFrame:
        """Compute each session's partial state from the given pageviews only."""

    @abstractmethod
    def _combine(self, states: DataFrame) -> DataFrame:
        """Merge partial states into one state per session."""

    @abstractmethod
    def _contributions(self, states: DataFrame) -> DataFrame:
        """Return each state's contributions to the totals, as key and metric columns."""

    def _rates(self) -> dict[str, Column]:
        """Return expressions for the result columns derived from the totals."""
        return {}

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(self._summarise(batch_df)) as batch_states,
            cached(
                self._states.lookup(batch_states.select(SESSION_ID), before=batch_id)
            ) as old_states,
        ):
            new_states = self._states.upsert(
                batch_id, self._combine(old_states.unionByName(batch_states))
            )
            retractions = self._contributions(old_states)
            metric_cols = [
                name for name in retractions.columns if name not in self._totals.key
            ]
            retractions = retractions.withColumns(
                {name: -col(name) for name in metric_cols}
            )
            deltas = self._contributions(new_states).unionByName(retractions)
            self._totals.add(batch_id, deltas, self._rates())

    def result(self) -> DataFrame:
        return self._totals.read()


class EntryBounce(SessionTotalsJob):
    """Count sessions and bounces per landing page and day.

    A late pageview can retract a bounce or reassign the session to another landing page or day.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            folder,
            state="least_id bigint, greatest_id bigint, landing_date date, landing_page string",
            result="landing_date date, landing_page string, "
            "sessions bigint, bounced_sessions bigint, bounce_rate double",
            key=["landing_date", "landing_page"],
        )

    def _summarise(self, views: DataFrame) -> DataFrame:
        per_view_states = views.select(
            SESSION_ID, VIEW_ID, VIEW_ID, to_date(CREATED_AT), URL
        )
        return self._combine(per_view_states.toDF(*self._states.columns))

    def _combine(self, states: DataFrame) -> DataFrame:
        return aggregate_by_session(
            states,
            F.min("least_id").alias("least_id"),
            F.max("greatest_id").alias("greatest_id"),
            min_by("landing_date", "least_id").alias("landing_date"),
            min_by("landing_page", "least_id").alias("landing_page"),
        )

    def _contributions(self, states: DataFrame) -> DataFrame:
        return states.select(
            "landing_date",
            "landing_page",
            lit(1).alias("sessions"),
            indicator(col("least_id") == col("greatest_id")).alias("bounced_sessions"),
        )

    def _rates(self) -> dict[str, Column]:
        return {"bounce_rate": FRACTION("bounced_sessions", "sessions")}


class DailyFunnel(SessionTotalsJob):
    """Count a cohort's sessions at each funnel step, grouped by session start date."""

    def __init__(
        self, spark: SparkSession, folder: str, cohort: DataFrame, steps: Sequence[Step]
    ) -> None:
        super().__init__(
            spark,
            folder,
            state="session_date date, "
            + ", ".join(f"{step.flag_column} int" for step in steps),
            result="session_date date, total_sessions bigint, "
            + ", ".join(f"{step.count_column} bigint" for step in steps),
            key=["session_date"],
        )
        self._cohort = cohort
        self._steps = steps

    def _summarise(self, views: DataFrame) -> DataFrame:
        pruned_cohort = self._cohort.filter(
            build_pruning_filter(
                drop_null_session_ids(views).select(SESSION_ID), self._cohort
            )
        )
        session_dates = deduplicate_sessions(
            pruned_cohort, to_date(CREATED_AT).alias("session_date")
        )
        return build_funnel_flags(views, self._steps).join(session_dates, SESSION_ID)

    def _combine(self, states: DataFrame) -> DataFrame:
        return aggregate_by_session(
            states, *(F.max(name).alias(name) for name in self._states.columns[1:])
        )

    def _contributions(self, states: DataFrame) -> DataFrame:
        return states.select(
            "session_date",
            lit(1).alias("total_sessions"),
            *(col(step.flag_column).alias(step.count_column) for step in self._steps),
        )


class PageTestScoreboard(SessionTotalsJob):
    """Compute session counts and goal conversion rates for each arm of each A/B test.

    The arm and goal pageviews may occur in either order. A session's state holds the arms and goal
    pages it has viewed, so its size is bounded by the test configuration.
    """

    def __init__(self, spark: SparkSession, folder: str, tests: DataFrame) -> None:
        super().__init__(
            spark,
            folder,
            state="arms array<struct<test_name: string, arm: string>>, goals array<string>",
            result="test_name string, arm string, "
            "sessions bigint, goal_sessions bigint, goal_rate_percent double",
            key=["test_name", "arm"],
        )
        self._tests = tests

    def _summarise(self, views: DataFrame) -> DataFrame:
        arm = struct("test_name", "arm").alias("seen_arm")
        arm_views = get_arm_views(views, self._tests).select(SESSION_ID, arm)
        goal_views = get_goal_views(views, self._tests).select(SESSION_ID, "goal_url")
        return aggregate_by_session(
            arm_views.unionByName(goal_views, allowMissingColumns=True),
            collect_set("seen_arm").alias("arms"),
            collect_set("goal_url").alias("goals"),
        )

    def _combine(self, states: DataFrame) -> DataFrame:
        def union_arrays(name: str) -> Column:
            return array_distinct(flatten(collect_list(name))).alias(name)

        return aggregate_by_session(states, union_arrays("arms"), union_arrays("goals"))

    def _contributions(self, states: DataFrame) -> DataFrame:
        reached_goal = array_contains("goals", col("goal_url"))
        return (
            states.select(inline("arms"), "goals")
            .join(broadcast_if_small(self._tests), "test_name")
            .select(
                "test_name",
                "arm",
                lit(1).alias("sessions"),
                indicator(reached_goal).alias("goal_sessions"),
            )
        )

    def _rates(self) -> dict[str, Column]:
        return {"goal_rate_percent": PERCENT("goal_sessions", "sessions")}
