"""Rule-based assignment of marketing channels to sessions.

A rule specifies the source, campaign and referrer that a session must have. ``WILDCARD`` matches
any value, including null, and None matches only null. The first matching rule wins.
"""

import json
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, get, lit, month, when, year
from pyspark.sql.types import ArrayType

from footfall.columns import CAMPAIGN, REFERRER, SESSION_ID, SOURCE
from footfall.functions.calendar import month_of
from footfall.operators.conversion import compute_conversion_trend
from footfall.sources.scratch import materialise

WILDCARD = "*"
RULES_AT_ONCE = 2_000

_ATTRIBUTES = (SOURCE, CAMPAIGN, REFERRER)


class ChannelRule(NamedTuple):
    channel_group: str
    source: str | None = WILDCARD
    campaign: str | None = WILDCARD
    referrer: str | None = WILDCARD

    def matches(self) -> Column:
        condition = lit(True)
        for name, value in zip(
            _ATTRIBUTES, (self.source, self.campaign, self.referrer)
        ):
            if value != WILDCARD:
                condition &= col(name).eqNullSafe(value)
        return condition


def classify_channel(rows: DataFrame, rules: Sequence[ChannelRule]) -> DataFrame:
    """Add ``channel_group`` using rules defined in code; null where no rule matches."""
    cases = [when(rule.matches(), rule.channel_group) for rule in rules]
    return rows.withColumn("channel_group", coalesce(*cases, lit(None).cast("string")))


def assign_channels(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each session's first matching ``rule_id`` and ``channel_group`` from a rules table.

    The rules are embedded in the query plan as an ordered array, which avoids a shuffle on source,
    campaign or referrer. Larger tables are applied in batches of ``RULES_AT_ONCE`` rules.
    """

    def matches(rule: Column) -> Column:
        conditions = [
            rule[name].eqNullSafe(WILDCARD) | rule[name].eqNullSafe(col(name))
            for name in _ATTRIBUTES
        ]
        return reduce(and_, conditions)

    rules = rules.select("rule_id", "channel_group", *_ATTRIBUTES)
    schema = rules.schema.toNullable()
    classified = sessions.select(
        SESSION_ID, *_ATTRIBUTES, lit(None).cast(schema).alias("rule")
    )
    while True:
        batch = [row.asDict() for row in rules.orderBy("rule_id").take(RULES_AT_ONCE)]
        rule_array = from_json(lit(json.dumps(batch)), ArrayType(schema))
        classified = classified.withColumn(
            "rule", coalesce("rule", get(F.filter(rule_array, matches), 0))
        )
        if len(batch) < RULES_AT_ONCE:
            return classified.select(
                SESSION_ID, "rule.rule_id", "rule.channel_group"
            ).distinct()
        classified = materialise(classified, "channels")
        rules = rules.filter(col("rule_id") > batch[-1]["rule_id"])


def channel_mix(
    sessions: DataFrame, orders: DataFrame, rules: Sequence[ChannelRule]
) -> DataFrame:
    """Compute monthly conversion, ``session_share`` and session ``growth`` per channel.

    Growth is relative to the previous calendar month, and is null if that month had no sessions.
    """
    monthly = compute_conversion_trend(
        classify_channel(sessions, rules), orders, month_of, by=["channel_group"]
    )
    month_index = year("period") * 12 + month("period")
    prev_month_window = (
        Window.partitionBy("channel_group").orderBy(month_index).rangeBetween(-1, -1)
    )
    prev_month_sessions = F.sum("sessions").over(prev_month_window)
    month_total = F.sum("sessions").over(Window.partitionBy("period"))
    return monthly.withColumns(
        {
            "session_share": col("sessions") / month_total,
            "growth": (col("sessions") - prev_month_sessions) / prev_month_sessions,
        }
    )
