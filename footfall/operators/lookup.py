"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from footfall.sources.files import estimate_size_bytes

MAX_BROADCAST_BYTES = 4 * 2**20


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    key: str,
    spread: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a materialised lookup table that has one row per join key.

    The table is broadcast if its files are small. Otherwise, if ``spread`` is given, rows are salted
    by a hash of that column to mitigate skew, and each lookup row is replicated for its key's salts.
    """
    if estimate_size_bytes(lookup_table) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_table), key, how)
    if spread is None:
        return rows.join(lookup_table, key, how)
    salted_rows = rows.withColumn(
        "salt", pmod(xxhash64(spread), lit(get_shuffle_partitions(rows)))
    )
    salted_lookup = salted_rows.select(key, "salt").distinct().join(lookup_table, key)
    return salted_rows.join(salted_lookup, [key, "salt"], how).drop("salt")
