"""A small synthetic shop dataset covering the edge cases that the schemas allow.

Includes timestamps at and near every report's boundaries and during DST transitions, fractional
seconds, ties, positive and negative IDs out of timestamp order, dirty strings, orphan records, a
skewed session with a third of the pageviews and many orders, and rows duplicated hundreds of times.
"""

import random
from datetime import datetime, timedelta
from functools import cache

from footfall.plans import shop
from footfall.sources.tables import (
    CHANNEL_RULES,
    FUNNEL_STEPS,
    ORDERS,
    PAGE_TESTS,
    SESSIONS,
    VIEWS,
    Table,
)
from tests.support import make_timestamp

MONITOR_SESSION_ID = 7

_PERIOD_BOUNDARIES = """
    2012-03-01 2012-06-01 2012-06-19 2012-07-04 2012-07-28 2012-08-05 2012-08-22 2012-08-31
    2012-09-05 2012-09-10 2012-09-18 2012-10-30 2012-11-04 2012-11-10 2012-11-29 2012-11-30
    2012-12-23 2012-12-30 2013-03-10T02:00 2013-10-01 2013-11-03T01:00 2014-01-01 2014-02-01
    2014-02-03
""".split()
_OFFSETS = [-86_400, -90, -1, -0.000001, 0, 0, 0.000001, 1, 40_000]
_PAUSES = [0, 0, 0.4, 1, 3, 20, 59.999999, 60, 1800, 1800.000001, 200_000, -2.5]

_SOURCES = ["gsearch"] * 8 + [
    "bsearch",
    "bsearch",
    None,
    None,
    None,
    "",
    "NULL",
    "GSearch",
    "*",
]
_CAMPAIGNS = ["nonbrand"] * 7 + ["brand", None, None, " nonbrand"]
_CONTENTS = ["ad_1", "ad_2", None, "", "café", "café", 'say "hi", ok']
_DEVICES = ["desktop", "desktop", "mobile", "mobile", "tablet", "Mobile", None]
_REFERRERS = [
    None,
    "https://www.gsearch.example",
    "https://www.bsearch.example",
    "HTTP://WWW.www.Äb.Example:8080/x?to=http://other.example",
    "https://blog.example#top",
    "https://www.",
    "no-scheme.example",
    "",
]
_LANDINGS = [
    shop.HOME,
    shop.HOME,
    shop.LANDER_1,
    shop.LANDER_1,
    shop.LANDER_2,
    shop.CART,
    None,
]
_EDGE_CASE_URLS = [
    None,
    "",
    " ",
    "/a",
    "/b",
    "/a > /b",
    "/ｇ",
    "/\U0001f9f8",
    "/Cart",
    shop.BILLING_2,
]

CONFIG_ROWS = {
    FUNNEL_STEPS: [
        *(("checkout", 10 * n, step.url) for n, step in enumerate(shop.CHECKOUT)),
        ("checkout", 40, shop.BILLING_2),
        ("checkout", 40, shop.BILLING_2),
        ("twice", 5, shop.PRODUCTS),
        ("twice", -1, shop.PRODUCTS),
        ("twice", 7, shop.CART),
        ("twice", 7, shop.PRODUCTS),
        ("never", 1, "/never-served"),
        ("never", 2, shop.CART),
        ("single", 1, ""),
    ],
    PAGE_TESTS: [
        (
            "lander",
            shop.HOME,
            shop.LANDER_1,
            shop.CART,
            make_timestamp("2012-06-19"),
            make_timestamp("2012-07-28"),
        ),
        (
            "billing",
            shop.BILLING,
            shop.BILLING_2,
            shop.THANK_YOU,
            make_timestamp("2012-09-10"),
            None,
        ),
        (
            "same_page",
            shop.CART,
            shop.CART,
            shop.SHIPPING,
            make_timestamp("2012-01-01"),
            None,
        ),
        (
            "goal_is_arm",
            shop.PRODUCTS,
            "/a",
            shop.PRODUCTS,
            make_timestamp("2012-01-01"),
            make_timestamp("2013-01-01"),
        ),
        (
            "one_arm",
            shop.HOME,
            "/never-served",
            shop.CART,
            make_timestamp("2012-01-01"),
            None,
        ),
        (
            "no_goals",
            shop.HOME,
            shop.LANDER_2,
            "/never-served",
            make_timestamp("2012-01-01"),
            None,
        ),
        (
            "not_begun",
            shop.HOME,
            shop.LANDER_1,
            shop.CART,
            make_timestamp("2020-01-01"),
            None,
        ),
    ],
    CHANNEL_RULES: [
        (30, "paid", "*", "nonbrand", "*"),
        (10, "organic", None, "*", "https://www.gsearch.example"),
        (11, "shadowed", None, "*", "https://www.gsearch.example"),
        (20, "direct", None, None, None),
        (-5, "blank", "", "*", "*"),
        (40, "text_null", "NULL", "*", "*"),
    ],
}


@cache
def tables(seed: int = 0, session_count: int = 900) -> dict[Table, list[tuple]]:
    rng = random.Random(seed)
    sessions, views, orders = [], [], []
    view_ids = iter(
        sorted({rng.getrandbits(64) - 2**63 for _ in range(40 * session_count)})[::2]
    )

    def add_visit(
        session_id: int | None, event_time: datetime, route: list, pauses: list[float]
    ) -> None:
        ids = [next(view_ids) for _ in route]
        if rng.random() < 0.15:
            rng.shuffle(ids)
        for view_id, url in zip(ids, route):
            views.append(
                (
                    ~view_id if rng.random() < 0.03 else view_id,
                    event_time,
                    session_id,
                    url,
                )
            )
            order_count = (
                rng.choice([0, 1, 1, 2])
                if url == shop.THANK_YOU
                else rng.random() < 0.03
            )
            for _ in range(order_count):
                order_time = event_time + timedelta(
                    seconds=rng.choice([-100.5, 0, 30, 900_000])
                )
                orders.append(
                    (
                        len(orders),
                        order_time,
                        session_id,
                        rng.choice([None, 0, 4999, 10**10]),
                    )
                )
            event_time += timedelta(seconds=rng.choice(pauses))

    for i in range(session_count):
        session_id = (i - session_count // 2) * 1_000_003
        start = make_timestamp(rng.choice(_PERIOD_BOUNDARIES), rng.choice(_OFFSETS))
        attributes = map(
            rng.choice, (_SOURCES, _CAMPAIGNS, _CONTENTS, _DEVICES, _REFERRERS)
        )
        if rng.random() < 0.95:
            sessions.append((session_id, start, *attributes))
        if i % 100 == 0:
            add_visit(
                session_id,
                start,
                rng.choices(_EDGE_CASE_URLS, k=rng.choice([19, 20, 21, 45])),
                [3, 3.2],
            )
        elif rng.random() < 0.95:
            add_visit(
                session_id if rng.random() < 0.97 else None,
                start,
                _generate_route(rng),
                _PAUSES,
            )
        if i % 2 == 0:
            add_visit(MONITOR_SESSION_ID, start, _generate_route(rng), _PAUSES)
    sessions.append(
        (
            MONITOR_SESSION_ID,
            make_timestamp("2012-06-20"),
            "gsearch",
            "nonbrand",
            "ad_1",
            "desktop",
            None,
        )
    )

    exports = {SESSIONS: sessions, VIEWS: views, ORDERS: orders}
    for rows in exports.values():
        rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 300
        rng.shuffle(rows)
    return exports | CONFIG_ROWS


def _generate_route(rng: random.Random) -> list[str | None]:
    route = [rng.choice(_LANDINGS)]
    for step in shop.CHECKOUT[: rng.choice([0, 0, 1, 2, 3, 5, 6, 6])]:
        route += rng.choice(
            [[step.url]] * 5 + [[], [step.url] * 2, [rng.choice(_EDGE_CASE_URLS)]]
        )
    return route
