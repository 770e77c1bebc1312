"""Order propensity models that score a session at landing and at its first cart view.

Both models train on sessions before a cut-off and score the later ones. To avoid data leakage, they
use only features available at prediction time, so scores can be evaluated against actual outcomes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    greatest,
    hour,
    lit,
    log10,
    tanh,
    to_date,
)

from footfall.columns import (
    CAMPAIGN,
    CONTENT,
    CREATED_AT,
    DEVICE,
    REFERRER,
    SESSION_ID,
    SOURCE,
    URL,
    VIEW_ID,
)
from footfall.functions import measures
from footfall.functions.base import indicator
from footfall.functions.calendar import TimestampLike, Period, timestamp_literal
from footfall.functions.urls import extract_host, extract_section
from footfall.models.logistic import Classifier, Features
from footfall.operators.cohorts import aggregate_by_session, deduplicate_sessions
from footfall.operators.conversion import with_orders
from footfall.operators.skew import join_sessions
from footfall.sources.scratch import materialise

_VISITOR_COLUMNS = (DEVICE, SOURCE, CAMPAIGN, "at_night")

_LANDING_FEATURES = Features(
    categories=[*_VISITOR_COLUMNS, CONTENT, "referrer_host", "landing_section"],
    numbers=["age"],
)
_CART_FEATURES = Features(
    categories=[*_VISITOR_COLUMNS, "landing_section"],
    numbers=["age", "views_scale", "time_scale"],
)


def at_night() -> Column:
    return (hour(CREATED_AT) < 6).alias("at_night")


def _build_visitor_features(sessions: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Build the features available at the start of each session.

    Conversion drifts as the site changes. ``age`` is the number of quarters before the cut-off and
    is 0 afterwards, so new sessions are scored at the latest conversion level.
    """
    days_before_cutoff = datediff(
        to_date(timestamp_literal(cutoff)), to_date(CREATED_AT)
    )
    return deduplicate_sessions(
        sessions,
        DEVICE,
        SOURCE,
        CAMPAIGN,
        CONTENT,
        at_night(),
        extract_host(REFERRER).alias("referrer_host"),
        greatest(lit(0), floor(days_before_cutoff / 91)).alias("age"),
        Period.before(cutoff).contains(CREATED_AT).alias("is_training"),
    )


def _train_and_score(
    examples: DataFrame,
    label: str,
    features: Features,
    prior_std: float,
    output_col: str,
) -> DataFrame:
    examples = materialise(examples, "examples")
    model = Classifier(examples.filter("is_training"), label, features, prior_std)
    return model.score(examples.filter(~col("is_training")), output_col)


def order_propensity(
    sessions: DataFrame, views: DataFrame, orders: DataFrame, cutoff: TimestampLike
) -> DataFrame:
    """Return ``order_probability`` and the ``ordered`` label for sessions from the cut-off on."""
    landings = aggregate_by_session(
        views, extract_section(measures.landing_page()).alias("landing_section")
    )
    examples = with_orders(
        _build_visitor_features(sessions, cutoff).join(landings, SESSION_ID, "left"),
        orders,
    )
    examples = examples.withColumn("ordered", indicator(col("order_count") > 0))
    scored = _train_and_score(
        examples, "ordered", _LANDING_FEATURES, 0.3, "order_probability"
    )
    return scored.select(SESSION_ID, "ordered", "order_probability")


def abandonment_risk(
    sessions: DataFrame,
    views: DataFrame,
    orders: DataFrame,
    cart_url: str,
    cutoff: TimestampLike,
) -> DataFrame:
    """Predict the abandonment ``risk`` of each session from the cut-off on that viewed the cart.

    ``views_so_far`` counts views up to and including the first cart view, and ``abandoned`` is the
    observed outcome (no order placed).
    """
    carts = aggregate_by_session(
        views.filter(col(URL) == cart_url), F.min(VIEW_ID).alias("cart_view_id")
    )
    cart_features = aggregate_by_session(
        join_sessions(views, carts).filter(col(VIEW_ID) <= col("cart_view_id")),
        measures.page_count().alias("views_so_far"),
        measures.duration_seconds(),
        extract_section(measures.landing_page()).alias("landing_section"),
    )
    examples = with_orders(
        _build_visitor_features(sessions, cutoff).join(cart_features, SESSION_ID),
        orders,
    )
    examples = examples.withColumns(
        {
            "abandoned": indicator(col("order_count") == 0),
            "views_scale": F.round(tanh(col("views_so_far") / 10) * 10),
            "time_scale": F.round(log10(col("duration_seconds") + 1)),
        }
    ).select(
        SESSION_ID, "is_training", "abandoned", "views_so_far", *_CART_FEATURES.columns
    )
    scored = _train_and_score(examples, "abandoned", _CART_FEATURES, 0.2, "risk")
    return scored.select(SESSION_ID, "abandoned", "views_so_far", "risk")
