"""Input table definitions and schemas.

The three exports have at-least-once delivery: IDs and timestamps are never null, and rows with the
same ID are exact duplicates. All other columns are nullable. The other three tables hold
configuration that analysts maintain manually.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Table:
    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        """The name of the first column, which is the ID in export tables."""
        return self.columns[0]

    def ddl(self, *columns: str) -> str:
        """Return the DDL schema string for the given columns, defaulting to all columns."""
        return StructType(
            [self.schema[name] for name in columns or self.columns]
        ).toDDL()


def _define_table(name: str, /, **columns: DataType) -> Table:
    return Table(name, StructType([StructField(*column) for column in columns.items()]))


SESSIONS = _define_table(
    "website_sessions",
    website_session_id=LongType(),
    created_at=TimestampNTZType(),
    utm_source=StringType(),
    utm_campaign=StringType(),
    utm_content=StringType(),
    device_type=StringType(),
    http_referer=StringType(),
)

VIEWS = _define_table(
    "website_pageviews",
    website_pageview_id=LongType(),
    created_at=TimestampNTZType(),
    website_session_id=LongType(),
    pageview_url=StringType(),
)

ORDERS = _define_table(
    "web_orders",
    order_id=LongType(),
    created_at=TimestampNTZType(),
    website_session_id=LongType(),
    price_cents=LongType(),
)

FUNNEL_STEPS = _define_table(
    "funnel_steps",
    funnel_name=StringType(),
    step_no=IntegerType(),
    pageview_url=StringType(),
)

PAGE_TESTS = _define_table(
    "page_tests",
    test_name=StringType(),
    control_url=StringType(),
    variant_url=StringType(),
    goal_url=StringType(),
    starts_at=TimestampNTZType(),
    ends_at=TimestampNTZType(),
)

CHANNEL_RULES = _define_table(
    "channel_rules",
    rule_id=LongType(),
    channel_group=StringType(),
    utm_source=StringType(),
    utm_campaign=StringType(),
    http_referer=StringType(),
)

EXPORTS = (SESSIONS, VIEWS, ORDERS)
CONFIG_TABLES = (FUNNEL_STEPS, PAGE_TESTS, CHANNEL_RULES)
ALL_TABLES = (*EXPORTS, *CONFIG_TABLES)
