"""Cart abandonment detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    date_add,
    explode,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    struct,
    to_date,
    when,
)

from footfall.columns import CREATED_AT, SESSION_ID, URL, VIEW_ID
from footfall.operators.cohorts import drop_null_session_ids
from footfall.sources.scratch import materialise


def cart_window_end() -> Column:
    """Return the inclusive cutoff for attributing an order or a later cart view to a cart."""
    return col("cart_time") + make_dt_interval(hours=lit(24))


def daily_carts(
    views: DataFrame, orders: DataFrame, cart_url: str, among: DataFrame | None = None
) -> DataFrame:
    """Return the last cart view per session and ``day``, with ``last_page`` and ``abandoned``.

    A cart is abandoned if no order or other cart view follows within 24 hours; ``last_page`` is the
    last URL viewed in that window. Earlier cart views on the same day cannot be abandoned, so each
    event joins to at most two carts regardless of session length. ``among`` optionally restricts
    the result to the given session and ``day`` pairs.
    """
    day = to_date(CREATED_AT)
    sort_key = struct(CREATED_AT, VIEW_ID)
    carts = drop_null_session_ids(views).filter(col(URL) == cart_url)
    carts = carts.groupBy(SESSION_ID, day.alias("day")).agg(
        F.max(sort_key).alias("cart")
    )
    if among is not None:
        carts = carts.join(among, [SESSION_ID, "day"], "left_semi")
    # Materialise the carts so both join sides are plain shuffles and AQE can split a skewed day.
    window_days = explode(array("day", date_add("day", 1)))
    cart_windows = materialise(carts, "carts").withColumn("event_day", window_days)

    events = views.select(SESSION_ID, CREATED_AT, VIEW_ID, URL).unionByName(
        orders.select(SESSION_ID, CREATED_AT), allowMissingColumns=True
    )
    is_order = isnull(VIEW_ID)
    is_later_cart = col(URL).eqNullSafe(cart_url) & (sort_key > col("cart"))
    return (
        events.withColumn("event_day", day)
        .join(cart_windows.hint("shuffle_hash"), [SESSION_ID, "event_day"])
        .withColumn("cart_time", col("cart")[CREATED_AT])
        .filter(col(CREATED_AT).between(col("cart_time"), cart_window_end()))
        .groupBy(SESSION_ID, "day", "cart_time", col("cart")[VIEW_ID].alias(VIEW_ID))
        .agg(
            max_by(URL, when(~is_order, sort_key)).alias("last_page"),
            bool_and(~is_order & ~is_later_cart).alias("abandoned"),
        )
    )
