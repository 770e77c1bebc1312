"""Ratios of counts with exact rounding."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import call_function, when

from footfall.functions.base import ColumnOrName, as_column


@dataclass(frozen=True)
class Ratio:
    """A ratio of two counts as a fraction or percentage, rounded to ``places`` decimal places.

    The quotient is rounded half up in integer arithmetic. Rounding a floating-point quotient gets
    ties wrong: 23 / 160 would yield 14.37% instead of 14.38%. A zero denominator returns null.
    """

    places: int
    percent: bool = False

    def __call__(self, numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
        scale = 10**self.places
        num = as_column(numerator).cast("decimal(19,0)") * (
            scale * 100 if self.percent else scale
        )
        denom = as_column(denominator).cast("decimal(19,0)")
        return (
            call_function("div", num * 2 + denom, when(denom != 0, denom * 2)) / scale
        )


FRACTION = Ratio(places=4)
PERCENT = Ratio(places=2, percent=True)
