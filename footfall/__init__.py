"""Web and marketing analytics over sessions, page views and orders, on Apache Spark."""

from footfall.functions.calendar import Period
from footfall.functions.ratios import Ratio
from footfall.sources.clickstream import Clickstream

__all__ = ["Clickstream", "Period", "Ratio"]
