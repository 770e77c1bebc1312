"""Page similarity based on co-occurrence within sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    xxhash64,
)

from footfall.columns import SESSION_ID, URL
from footfall.operators.cohorts import aggregate_by_session
from footfall.operators.lookup import lookup
from footfall.operators.navigation import filter_valid_views
from footfall.operators.skew import join_sessions, find_sessions_with_min_rows
from footfall.sources.scratch import create_literal_table, materialise

URLS_PER_LANE = 200
LONG_SESSION_VIEWS = 1_000

_PAIR = ["page", "related"]
_MASK_BITS = 63


def related_pages(views: DataFrame, limit: int = 10, min_shared: int = 5) -> DataFrame:
    """Return each URL's top ``related_url`` values, with ``rank_no`` by session Jaccard similarity.

    A pair of URLs must share at least ``min_shared`` sessions. This allows prefix filtering: each
    URL can exclude ``min_shared - 1`` of the site's widest sessions (most distinct URLs) from the
    self-join, and a qualifying pair still co-occurs in another session. That avoids pairing a
    crawler's rare pages with one another. For the candidate pairs found, the excluded sessions are
    counted using bitmasks.
    """
    session_urls = materialise(
        _deduplicate_url_sets(filter_valid_views(views).select(SESSION_ID, URL)),
        "audiences",
    )
    session_urls = session_urls.join(
        broadcast(_assign_wide_session_bits(session_urls)), SESSION_ID, "left"
    ).fillna({"bit": 0})
    pages = materialise(_pages(session_urls, min_shared), "audience-sizes")
    candidates = lookup(session_urls, pages, URL, spread=SESSION_ID).filter(
        "(bit & aside) = 0"
    )
    candidates = materialise(candidates.drop(URL, "audience", "bit"), "audiences")
    pairs = _count_cooccurrences(candidates).filter(
        col("shared_sessions") >= min_shared
    )
    return _rank_by_similarity(
        materialise(_symmetrize_pairs(pairs), "related"), pages, limit
    )


def _deduplicate_url_sets(views: DataFrame) -> DataFrame:
    """Return one row per session and URL, with the session's distinct URL count as ``width``.

    Short sessions with the same URL set collapse into one representative, weighted by ``sessions``.
    """
    long_sessions = find_sessions_with_min_rows(views, LONG_SESSION_VIEWS)
    urls = sort_array(collect_set(URL)).alias("urls")
    short_session_urls = (
        aggregate_by_session(long_sessions.outside(views).repartition(SESSION_ID), urls)
        .groupBy("urls")
        .agg(F.min(SESSION_ID).alias(SESSION_ID), count("*").alias("sessions"))
        .select(
            SESSION_ID,
            explode("urls").alias(URL),
            size("urls").alias("width"),
            "sessions",
        )
    )
    long_session_urls = materialise(long_sessions.inside(views).distinct(), "audiences")
    long_session_urls = join_sessions(
        long_session_urls,
        long_session_urls.groupBy(SESSION_ID).agg(count("*").alias("width")),
    )
    return short_session_urls.unionByName(
        long_session_urls.withColumn("sessions", lit(1))
    )


def _assign_wide_session_bits(session_urls: DataFrame) -> DataFrame:
    """Assign a ``bit`` to each of the widest sessions of weight 1; the widest gets the lowest."""
    singletons = (
        session_urls.filter(col("sessions") == 1).select(SESSION_ID, "width").distinct()
    )
    widest_sessions = singletons.orderBy(desc("width"), SESSION_ID).take(_MASK_BITS)
    bits = [(row[SESSION_ID], 1 << index) for index, row in enumerate(widest_sessions)]
    return create_literal_table(
        session_urls.sparkSession, bits, f"{SESSION_ID} bigint, bit bigint"
    )


def _pages(session_urls: DataFrame, min_shared: int) -> DataFrame:
    """Return URLs with an ``audience`` of at least ``min_shared``, each with a numeric ``page`` id.

    ``seen_by`` is the bitmask of the widest sessions that viewed the URL. ``aside`` holds its lowest
    ``min_shared - 1`` set bits, marking the sessions excluded from the self-join.
    """
    iterations = array_repeat(lit(0), min(min_shared - 1, _MASK_BITS))
    remaining_bits = aggregate(
        iterations, "seen_by", lambda bits, _: bits.bitwiseAND(bits - 1)
    )
    return (
        session_urls.groupBy(URL)
        .agg(F.sum("sessions").alias("audience"), bit_or("bit").alias("seen_by"))
        .filter(col("audience") >= min_shared)
        .withColumn("aside", col("seen_by") - remaining_bits)
        .withColumn("page", monotonically_increasing_id())
    )


def _count_cooccurrences(candidates: DataFrame) -> DataFrame:
    """Count ``shared_sessions`` per page pair, salting wide sessions to reduce self-join skew."""
    num_salts = ceil(col("width") / URLS_PER_LANE)
    left = candidates.withColumn("lane", pmod(xxhash64("page"), num_salts))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    right = candidates.select(SESSION_ID, all_salts, "page", "seen_by", "aside")
    right = right.toDF(
        SESSION_ID, "lane", "related", "related_seen_by", "related_aside"
    )
    excluded_count = expr(
        "bit_count((aside | related_aside) & seen_by & related_seen_by)"
    )
    return (
        left.join(right, [SESSION_ID, "lane"])
        .filter(col("page") < col("related"))
        .groupBy(*_PAIR)
        .agg((F.sum("sessions") + F.max(excluded_count)).alias("shared_sessions"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), *_PAIR, *reversed(_PAIR)).alias(*_PAIR)
    return pairs.select(both_directions, *pairs.columns[2:])


def _rank_by_similarity(pairs: DataFrame, pages: DataFrame, limit: int) -> DataFrame:
    sizes = pages.select("page", URL, "audience")
    for key, other_key, url_col in ((*_PAIR, URL), (*reversed(_PAIR), "related_url")):
        pairs = lookup(
            pairs, sizes.toDF(key, url_col, f"{key}_sessions"), key, spread=other_key
        )
    union_size = sum(col(f"{key}_sessions") for key in _PAIR) - col("shared_sessions")
    rank_window = Window.partitionBy(URL).orderBy(desc("similarity"), "related_url")
    return (
        pairs.withColumn("similarity", col("shared_sessions") / union_size)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= limit)
        .select(URL, "rank_no", "related_url", "shared_sessions", "similarity")
    )
