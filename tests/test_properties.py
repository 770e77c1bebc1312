"""Property-based tests comparing operators with plain Python on duplicated, unordered rows."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.operators.conversion import compute_conversion
from footfall.operators.landing import bounce_rate, landing_pages
from footfall.sources.tables import ORDERS, SESSIONS, VIEWS
from tests.support import assert_same_rows, make_timestamp, make_dataframe

SESSION_IDS = st.none() | st.integers(0, 6)
TIME = make_timestamp("2013-01-01")


def rows_with_duplicates(value_strategy):
    """Return a strategy for lists of (id, value) rows in any order, possibly with duplicates."""
    unique_rows = st.dictionaries(
        st.integers(-(2**63), 2**63 - 1), value_strategy, min_size=1, max_size=15
    )
    return unique_rows.flatmap(
        lambda values_by_id: st.lists(
            st.sampled_from(list(values_by_id.items())), max_size=40
        )
    )


@settings(max_examples=15, deadline=None)
@given(
    rows_with_duplicates(
        st.tuples(SESSION_IDS, st.sampled_from(["/a", "/b", "", None]))
    )
)
def test_bounce_counts_match_reference(spark, view_rows):
    routes = defaultdict(list)
    for _, (session_id, url) in sorted(dict(view_rows).items()):
        if session_id is not None:
            routes[session_id].append(url)
    landing_counts = Counter(route[0] for route in routes.values())
    bounce_counts = Counter(route[0] for route in routes.values() if len(route) == 1)

    views = make_dataframe(
        spark, VIEWS, [(view_id, TIME, *values) for view_id, values in view_rows]
    )
    result = bounce_rate(landing_pages(views), ["landing_page"]).drop("bounce_rate")
    assert_same_rows(
        result,
        [
            (url, session_count, bounce_counts[url])
            for url, session_count in landing_counts.items()
        ],
    )


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1), rows_with_duplicates(SESSION_IDS))
def test_conversion_metrics_match_reference(spark, session_ids, order_rows):
    order_session_ids = [
        session_id
        for session_id in dict(order_rows).values()
        if session_id in session_ids
    ]
    sessions = make_dataframe(
        spark, SESSIONS, [(session_id, TIME, *[None] * 5) for session_id in session_ids]
    )
    orders = make_dataframe(
        spark,
        ORDERS,
        [(order_id, TIME, session_id, 5) for order_id, session_id in order_rows],
    )
    assert_same_rows(
        compute_conversion(sessions, orders, by=[]).drop("cvr"),
        [
            (
                len(set(session_ids)),
                len(set(order_session_ids)),
                len(order_session_ids),
                5 * len(order_session_ids),
            )
        ],
    )
