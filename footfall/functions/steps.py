"""Funnel steps and expressions for matching page views to them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from footfall.columns import URL


@dataclass(frozen=True)
class Step:
    """A funnel step, matched by a view of its primary URL or any alternative URL."""

    name: str
    url: str
    alternatives: tuple[str, ...] = ()

    @property
    def urls(self) -> tuple[str, ...]:
        return (self.url, *self.alternatives)

    @property
    def flag_column(self) -> str:
        return f"{self.name}_made_it"

    @property
    def count_column(self) -> str:
        return f"to_{self.name}"

    @property
    def rate_column(self) -> str:
        return f"to_{self.name}_rate"

    def is_met(self) -> Column:
        return col(URL).isin(*self.urls)


def matches_any_step(steps: Sequence[Step]) -> Column:
    return col(URL).isin([url for step in steps for url in step.urls])


def step_number(steps: Sequence[Step]) -> Column:
    """Return the 1-based index of the last step that a view matches, or 0 if none match."""
    numbers = [
        when(step.is_met(), number) for number, step in enumerate(steps, start=1)
    ]
    return coalesce(*reversed(numbers), lit(0))
