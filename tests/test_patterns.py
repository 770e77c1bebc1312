"""Test the size of intermediate results in frequent sequence mining."""

from itertools import combinations

from footfall.operators.patterns import mine_frequent_sequences
from footfall.sources.tables import ORDERS, VIEWS
from tests.support import (
    assert_same_rows,
    make_dataframe,
    recorded_writes,
    make_views_from_routes,
)


def test_routes_with_common_suffix_share_intermediate_rows(spark):
    start_pages = [f"/start/{n}" for n in range(10)]
    suffix = ["/a", "/b", "/c"]
    routes = [
        [first, second, *suffix] for first, second in combinations(start_pages, 2)
    ]
    single_page_routes = [[page] for page in start_pages] * 20
    views = make_dataframe(
        spark, VIEWS, make_views_from_routes(*routes, *single_page_routes)
    )
    with recorded_writes() as writes:
        sequences = mine_frequent_sequences(views, make_dataframe(spark, ORDERS, []))
    expected = [
        (list(pages), 45, 0, 45 / 245)
        for length in (2, 3)
        for pages in combinations(suffix, length)
    ]
    assert_same_rows(sequences, expected)
    assert max(write.rows for write in writes) < 2 * len(routes)
