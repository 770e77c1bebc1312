"""Navigation metrics: page transitions, exits, dwell time, page value and top routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from footfall.columns import CREATED_AT, SESSION_ID, URL, VIEW_ID
from footfall.functions.calendar import seconds_between
from footfall.functions.ratios import FRACTION
from footfall.operators.cohorts import aggregate_by_session, drop_null_session_ids
from footfall.operators.conversion import (
    order_totals,
    build_session_aggregates,
    with_orders,
)
from footfall.operators.sequence import (
    CHUNK_ROWS,
    SessionSplitPoints,
    with_reverse_cumulative_sums,
    with_next_view,
    with_positions,
)
from footfall.operators.skew import SessionSet
from footfall.sources.scratch import collect_if_small

IDLE_SECONDS = 1800
ROUTE_SEPARATOR = " > "
LONG_ROUTE_BYTES = 65_536


def filter_valid_views(views: DataFrame) -> DataFrame:
    """Return the views with a non-null session id and URL."""
    return drop_null_session_ids(views).filter(isnotnull(URL))


def count_page_transitions(views: DataFrame, piece_rows: int = CHUNK_ROWS) -> DataFrame:
    """Count transitions (``moves``) per ``from_url`` and ``to_url``, which is null for an exit.

    Views are ordered by id, and a reload counts as a transition from a page to itself.
    """
    valid_views = filter_valid_views(views).select(SESSION_ID, VIEW_ID, URL)
    return (
        with_next_view(valid_views, [VIEW_ID], piece_rows)
        .groupBy(col(URL).alias("from_url"), col(f"next_{URL}").alias("to_url"))
        .agg(count("*").alias("moves"))
    )


def with_transition_share(transitions: DataFrame) -> DataFrame:
    """Add ``move_share``, each transition's share of all transitions from its source page.

    One page can lead to millions of URLs, so this uses a join instead of a window. Rebalancing the
    totals gives both join sides a plain shuffle, which AQE needs to split skewed partitions.
    """
    totals = (
        transitions.groupBy("from_url")
        .agg(F.sum("moves").alias("all_moves"))
        .hint("rebalance")
    )
    return (
        transitions.join(totals, "from_url")
        .withColumn("move_share", col("moves") / col("all_moves"))
        .drop("all_moves")
    )


def compute_exit_and_dwell_metrics(
    views: DataFrame, idle_seconds: int = IDLE_SECONDS, piece_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute exits, exit rate and mean dwell time per URL, ordering views by timestamp.

    A view contributes to dwell time only if the next view follows within ``idle_seconds``.
    """
    session_views = drop_null_session_ids(views).select(
        SESSION_ID, CREATED_AT, VIEW_ID, URL
    )
    dwell = seconds_between(CREATED_AT, f"next_{CREATED_AT}").cast("double")
    active_dwell = when(col("dwell") <= idle_seconds, col("dwell"))
    exit_count = count_if(isnull("dwell"))
    return (
        with_next_view(session_views, [CREATED_AT, VIEW_ID], piece_rows)
        .withColumn("dwell", dwell)
        .groupBy(URL)
        .agg(
            count("*").alias("view_count"),
            exit_count.alias("exits"),
            FRACTION(exit_count, count("*")).alias("exit_rate"),
            count(active_dwell).alias("timed_views"),
            avg(active_dwell).alias("mean_dwell_seconds"),
        )
    )


def compute_page_value(
    views: DataFrame, orders: DataFrame, piece_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute the session count and the attributed orders and revenue per URL.

    An order is attributed in full to every URL its session viewed at or before the order time.
    """
    valid_views = filter_valid_views(views)
    first_views = valid_views.groupBy(SESSION_ID, URL).agg(
        F.min(CREATED_AT).alias(CREATED_AT)
    )
    purchases = order_totals(orders, by=[SESSION_ID, CREATED_AT]).drop("priced_orders")
    timestamps = [
        df.select(SESSION_ID, CREATED_AT)
        for df in (valid_views, drop_null_session_ids(orders))
    ]
    split_points = SessionSplitPoints(
        timestamps[0].union(timestamps[1]), [CREATED_AT], piece_rows
    )
    return (
        with_reverse_cumulative_sums(first_views, purchases, split_points)
        .groupBy(URL)
        .agg(*build_session_aggregates())
        .drop("buying_sessions")
        .withColumn("cents_per_session", col("revenue_cents") / col("sessions"))
    )


def get_top_routes(
    views: DataFrame,
    orders: DataFrame,
    limit: int,
    min_sessions: int = 2,
    long_route_bytes: int = LONG_ROUTE_BYTES,
) -> DataFrame:
    """Return the most common full routes with ``rank_no``, ``sessions`` and ``buying_sessions``.

    Routes are never truncated. A very long route, such as a monitoring bot's, is built as a string
    only if it could rank in the top N: enough sessions must share its exact length and its digest.
    """
    valid_views = filter_valid_views(views).select(SESSION_ID, VIEW_ID, URL)

    def find_long_routes(df: DataFrame) -> DataFrame:
        length = F.sum(octet_length(URL) + len(ROUTE_SEPARATOR)).alias("length")
        return aggregate_by_session(df, length).filter(col("length") > long_route_bytes)

    def aggregate_top_routes(df: DataFrame) -> DataFrame:
        urls = sort_array(collect_set(struct(VIEW_ID, URL)))[URL]
        routes = aggregate_by_session(
            df, array_join(urls, ROUTE_SEPARATOR).alias("route")
        )
        return (
            with_orders(routes, orders)
            .groupBy("route")
            .agg(*build_session_aggregates())
            .filter(col("sessions") >= min_sessions)
            .select("route", "sessions", "buying_sessions")
            .orderBy(desc("sessions"), "route")
            .limit(limit)
        )

    # Duplicates can only inflate a length, so deduplicate and recheck only sessions over the limit.
    possibly_long_sessions = SessionSet(find_long_routes(valid_views))
    long_routes = find_long_routes(
        possibly_long_sessions.inside(valid_views).distinct()
    )
    top_short_routes = collect_if_small(
        aggregate_top_routes(SessionSet(long_routes).outside(valid_views)), limit
    )

    top_n_cutoff = top_short_routes.agg(
        when(count("*") == limit, F.min("sessions"))
    ).scalar()
    min_count = coalesce(top_n_cutoff, lit(min_sessions))
    same_length_views = _find_sessions_with_frequent_value(
        long_routes, "length", min_count
    ).inside(valid_views)
    if same_length_views.isEmpty():
        return _numbered(top_short_routes, limit)
    candidate_views = _find_sessions_with_frequent_value(
        compute_route_digests(same_length_views), "digest", min_count
    ).inside(valid_views)
    return _numbered(
        top_short_routes.union(aggregate_top_routes(candidate_views)), limit
    )


def compute_route_digests(views: DataFrame, piece_rows: int = CHUNK_ROWS) -> DataFrame:
    """Compute a ``digest`` of each session's route without building the route string.

    A URL may itself contain the separator, so space-delimited tokens are hashed instead of URLs.
    """
    token_array = split(concat(URL, lit(ROUTE_SEPARATOR.rstrip())), " ")
    tokens = views.distinct().select(
        SESSION_ID, VIEW_ID, posexplode(token_array).alias("index", "word")
    )
    indexed_tokens = with_positions(tokens, [VIEW_ID, "index"], piece_rows)
    return aggregate_by_session(
        indexed_tokens, bit_xor(xxhash64("position", "word")).alias("digest")
    )


def _find_sessions_with_frequent_value(
    sessions: DataFrame, column: str, min_count: Column
) -> SessionSet:
    """Return the sessions whose value in ``column`` occurs at least ``min_count`` times."""
    frequent_values = (
        sessions.groupBy(column)
        .count()
        .filter(col("count") >= min_count)
        .hint("rebalance")
    )
    return SessionSet(sessions.join(frequent_values, column, "left_semi"))


def _numbered(routes: DataFrame, limit: int) -> DataFrame:
    entry = struct((-col("sessions")).alias("order"), *routes.columns)
    ranking = F.slice(sort_array(collect_list(entry)), 1, limit)
    return (
        routes.agg(ranking.alias("ranking"))
        .select(posexplode("ranking").alias("index", "entry"))
        .select((col("index") + 1).alias("rank_no"), "entry.*")
        .drop("order")
    )
