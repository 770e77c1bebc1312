"""Monthly and daily trends in traffic and conversion."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.columns import CAMPAIGN, CREATED_AT, DEVICE, SOURCE
from footfall.functions.calendar import ALL_TIME, Period, month_label, month_of
from footfall.functions.ratios import PERCENT, Ratio
from footfall.models.changepoints import buyer_rate_periods
from footfall.operators import capacity, conversion, timeseries
from footfall.operators.cohorts import session_cohort
from footfall.plans import shop
from footfall.sources.clickstream import Clickstream

FIRST_MONTHS = Period("2012-03-01", "2012-11-30")
HIGH_PRECISION_PERCENT = Ratio(places=4, percent=True)


@dataclass(frozen=True)
class MonthlyTrend:
    """Session filters, grouping and output format for a monthly conversion report."""

    tags: Mapping[str, str] = field(default_factory=dict)
    first_months_only: bool = False
    by: Sequence[str] = ()
    rate_name: str = "cvr_percent"
    ratio: Ratio = PERCENT

    def report(
        self, spark: SparkSession, data: str, totals: DataFrame | None
    ) -> DataFrame:
        """Compute the monthly conversion trend.

        Roll up ``totals`` from ``compute_monthly_totals`` if given; otherwise read only the
        matching sessions.
        """
        if totals is None:
            site = Clickstream(spark, data)
            period = FIRST_MONTHS if self.first_months_only else ALL_TIME
            cohort = session_cohort(site.sessions, period, **self.tags)
            trend = conversion.compute_conversion_trend(
                cohort, site.orders, month_of, self.by, self.ratio
            )
        else:
            totals = (
                totals.filter("in_first_months") if self.first_months_only else totals
            )
            cohort_totals = session_cohort(totals, **self.tags)
            trend = conversion.roll_up_conversion(
                cohort_totals, ["period", *self.by], self.ratio
            )
        return trend.select(
            month_label("period").alias("years_months"),
            *self.by,
            col("sessions").alias("session_count"),
            "order_count",
            col("cvr").alias(self.rate_name),
        ).orderBy("years_months", *self.by)


def compute_monthly_totals(site: Clickstream) -> DataFrame:
    """Pre-aggregate totals for all five monthly trends, so a study joins the source tables once."""
    group_columns = [
        FIRST_MONTHS.contains(CREATED_AT).alias("in_first_months"),
        SOURCE,
        CAMPAIGN,
        DEVICE,
    ]
    return conversion.compute_conversion_trend(
        site.sessions, site.orders, month_of, group_columns
    )


def monthly_gsearch_cvr(
    spark: SparkSession, data: str, totals: DataFrame | None = None
) -> DataFrame:
    """Return monthly sessions, orders and conversion rate for gsearch traffic."""
    trend = MonthlyTrend(
        {SOURCE: shop.GSEARCH}, rate_name="cvr", ratio=HIGH_PRECISION_PERCENT
    )
    report = trend.report(spark, data, totals)
    return report.select("session_count", "order_count", "cvr", "years_months")


def monthly_campaign_cvr(
    spark: SparkSession, data: str, totals: DataFrame | None = None
) -> DataFrame:
    """Return the monthly gsearch conversion rate by campaign, to track brand growth."""
    trend = MonthlyTrend(
        {SOURCE: shop.GSEARCH},
        by=[CAMPAIGN],
        rate_name="cvr",
        ratio=HIGH_PRECISION_PERCENT,
    )
    return trend.report(spark, data, totals)


def monthly_device_cvr(
    spark: SparkSession, data: str, totals: DataFrame | None = None
) -> DataFrame:
    """Return the monthly conversion rate of paid nonbrand search by device type."""
    return MonthlyTrend(shop.PAID_SEARCH, by=[DEVICE]).report(spark, data, totals)


def monthly_source_cvr(
    spark: SparkSession, data: str, totals: DataFrame | None = None
) -> DataFrame:
    """Return the monthly conversion rate by source, with organic and direct traffic under null."""
    report = MonthlyTrend(by=[SOURCE]).report(spark, data, totals)
    return report.withColumnRenamed(SOURCE, "channel_type")


def monthly_site_cvr(
    spark: SparkSession, data: str, totals: DataFrame | None = None
) -> DataFrame:
    """Return the site-wide monthly conversion rate during ``FIRST_MONTHS``."""
    return MonthlyTrend(first_months_only=True).report(spark, data, totals)


def conversion_change_causes(spark: SparkSession, data: str) -> DataFrame:
    """Decompose month-over-month conversion changes into rate and traffic mix effects."""
    site = Clickstream(spark, data)
    monthly_trend = conversion.compute_conversion_trend(
        site.sessions, site.orders, month_of, [SOURCE, DEVICE]
    )
    effects = timeseries.decompose_monthly_change(monthly_trend, [SOURCE, DEVICE])
    return effects.select(
        month_label("period").alias("years_months"), *effects.columns[1:]
    )


def order_delays(spark: SparkSession, data: str) -> DataFrame:
    """Compute the session-to-order lag in days, which shows when daily metrics become final."""
    site = Clickstream(spark, data)
    return timeseries.compute_order_delays(site.sessions, site.orders)


def conversion_cube(spark: SparkSession, data: str) -> DataFrame:
    """Build a cube of sessions, buyers, orders and revenue by month, source, campaign and device."""
    site = Clickstream(spark, data)
    dimensions = [month_of(CREATED_AT).alias("month"), SOURCE, CAMPAIGN, DEVICE]
    return conversion.compute_conversion_cube(
        site.sessions, site.orders, dimensions
    ).select(
        "rolled_up",
        month_label("month").alias("years_months"),
        *dimensions[1:],
        *conversion.TOTALS,
        "cvr",
    )


def rolling_conversion(spark: SparkSession, data: str) -> DataFrame:
    """Return daily sessions, orders and the 28-day rolling conversion rate by source."""
    site = Clickstream(spark, data)
    return timeseries.compute_rolling_conversion(
        site.sessions, site.orders, [SOURCE], days=28
    )


def traffic_anomalies(spark: SparkSession, data: str) -> DataFrame:
    """Detect outages and spikes in each source's daily traffic against its day-of-week baseline."""
    return timeseries.detect_traffic_anomalies(
        Clickstream(spark, data).sessions, [SOURCE]
    )


def conversion_shifts(spark: SparkSession, data: str) -> DataFrame:
    """Return the stable periods between changepoints in each source's buyer rate."""
    site = Clickstream(spark, data)
    return buyer_rate_periods(site.sessions, site.orders, [SOURCE])


def concurrent_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Return peak and mean concurrent sessions per hour, for capacity planning."""
    return capacity.hourly_concurrency(Clickstream(spark, data).views)
