"""Skew-resistant joins for views and orders where a session id or URL is a hot key.

A site monitor or crawler can produce a large share of all rows under one session id. Adaptive query
execution (AQE) does not split a skewed key when the other side of the join is aggregated on that
key, as it nearly always is here. These helpers may eagerly trigger a small Spark job.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from footfall.columns import SESSION_ID
from footfall.functions.base import total
from footfall.sources.files import estimate_size_bytes
from footfall.sources.scratch import collect_if_small

HOT_SESSION_ROWS = 5_000
MAX_HOT_SESSIONS = 1_000
MAX_BROADCAST_IDS = 250_000
MAX_BROADCAST_BYTES = 2**20

_SAMPLES_PER_HOT_SESSION = 10

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def _will_be_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits Spark's auto-broadcast threshold, so a join needs no shuffle."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_small(config_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a config table if it is small, even when auto-broadcast is disabled.

    Config tables are joined on URLs and tags, which have hot keys, so a shuffle would be skewed.
    The optimizer assumes a table without statistics is huge, so its size is measured directly.
    """
    size_bytes = estimate_size_bytes(config_df)
    if size_bytes > MAX_BROADCAST_BYTES:
        size_bytes = config_df.agg(total(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(config_df) if size_bytes <= MAX_BROADCAST_BYTES else config_df


def find_hot_sessions(rows: DataFrame, min_rows: int = HOT_SESSION_ROWS) -> list[int]:
    """Sample the input to find the largest sessions with about ``min_rows`` or more, by id."""
    return _find_hot_keys(rows, SESSION_ID, min_rows)


def _find_hot_keys(rows: DataFrame, key_col: str, min_rows: int) -> list[int]:
    fraction = min(1.0, _SAMPLES_PER_HOT_SESSION / min_rows)
    hot_key_counts = (
        rows.select(key_col)
        .dropna()
        .sample(fraction, seed=0)
        .groupBy(key_col)
        .count()
        .filter(col("count") >= min_rows * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_SESSIONS)
    )
    return [row[key_col] for row in hot_key_counts.collect()]


def deduplicate_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows with a hot key, recording each output row's input count in ``copies``.

    Other duplicates are kept. This avoids skew in a later shuffle by key without a full shuffle.
    """
    is_hot = isnotnull(key) & col(key).isin(_find_hot_keys(rows, key, HOT_SESSION_ROWS))
    deduplicated = (
        rows.filter(is_hot).groupBy(*rows.columns).agg(count("*").alias("copies"))
    )
    return deduplicated.unionByName(rows.filter(~is_hot).withColumn("copies", lit(1)))


def join_sessions(
    rows: DataFrame,
    sessions: DataFrame,
    how: JoinType = "inner",
    hot_rows: int = HOT_SESSION_ROWS,
) -> DataFrame:
    """Join rows to a table with one row per session, salting hot and null session ids.

    The salt comes from the input partition id. Unlike a random salt it is stable across task
    retries, and unlike a row hash it also distributes exact duplicates.
    """
    if _will_be_broadcast(sessions):
        return rows.join(sessions, SESSION_ID, how)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = isnull(SESSION_ID) | col(SESSION_ID).isin(
        find_hot_sessions(rows, hot_rows)
    )
    row_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        rows.withColumn("salt", row_salt)
        .join(sessions.withColumn("salt", exploded_salts), [SESSION_ID, "salt"], how)
        .drop("salt")
    )


def flag_rare_sessions(rows: DataFrame, sessions: DataFrame, name: str) -> DataFrame:
    """Add a flag column that is true for rows whose session is in ``sessions``, and null otherwise.

    ``sessions`` must be a materialized table of distinct ids, and may be too large to broadcast.
    A bounded Bloom-style bitmap rules out most non-matching rows without a shuffle, so only the
    remaining candidates are joined.
    """
    id_hash = xxhash64(SESSION_ID)
    word_index = pmod(shiftright(id_hash, 6), lit(MAX_BROADCAST_IDS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = sessions.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_miss = nvl("_bits", lit(0)).bitwiseAND(mask) == 0
    misses, candidates = (
        probed.filter(cond).select(rows.columns) for cond in (is_miss, ~is_miss)
    )
    joined = join_sessions(candidates, sessions.withColumn(name, lit(True)), "left")
    return misses.unionByName(joined, allowMissingColumns=True)


class SessionSet:
    """A set of session ids, expected to be small, for filtering views or orders.

    The ids are counted up front. Small sets use a broadcast join, and larger ones a salted join.
    """

    def __init__(
        self, sessions: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS
    ) -> None:
        self._ids = sessions.select(SESSION_ID)
        self._few_ids = collect_if_small(self._ids, max_broadcast)

    def inside(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_anti")

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a flag column that is true if the row's session is in the set, and null otherwise."""
        return self._join(rows, "left", lit(True).alias(name))

    def _join(self, rows: DataFrame, how: JoinType, *extra_cols: Column) -> DataFrame:
        if self._few_ids is None:
            return join_sessions(rows, self._ids.select("*", *extra_cols), how)
        return rows.join(
            broadcast(self._few_ids.select("*", *extra_cols)), SESSION_ID, how
        )


def find_sessions_with_min_rows(rows: DataFrame, min_rows: int) -> SessionSet:
    """Return the sessions with at least ``min_rows`` rows, including duplicates."""
    return SessionSet(rows.groupBy(SESSION_ID).count().filter(col("count") >= min_rows))
