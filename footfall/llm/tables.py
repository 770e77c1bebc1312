"""DataFrame transformations shared by the corpus operators. They use built-in functions only.

Each is robust to data skew, where a single key accounts for a large fraction of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from footfall.operators.lookup import lookup
from footfall.sources.scratch import materialise

# A key is hot if it occurs at least CROWDED_IN_SAMPLE times in a SAMPLE_FRACTION sample of rows.
SAMPLE_FRACTION = 0.02
CROWDED_IN_SAMPLE = 8
MAX_CROWDED_VALUES = 20_000

_ROWS_PER_PARTITION_ID = 2**33


def find_hot_keys(sample_df: DataFrame, value: str, *agg_exprs: Column) -> DataFrame:
    """Return a sample's hot keys for broadcasting, each with a unique positive id in ``crowd``.

    A minimum relative frequency caps the result at ``MAX_CROWDED_VALUES`` keys. The list is only a
    hint for skew handling; results must not depend on its contents.
    """
    counts_df = sample_df.groupBy(value).agg(count("*").alias("seen"), *agg_exprs)
    frequent_df = materialise(
        counts_df.filter(col("seen") >= CROWDED_IN_SAMPLE), "frequent"
    )
    min_count = frequent_df.agg(F.sum("seen") / MAX_CROWDED_VALUES).scalar()
    hot_key_id = monotonically_increasing_id() + 1
    hot_keys_df = (
        frequent_df.filter(col("seen") >= min_count)
        .withColumn("crowd", hot_key_id)
        .drop("seen")
    )
    return broadcast(materialise(hot_keys_df, "crowded"))


def prefilter_by_hash(rows: DataFrame, hash_col: Column, places: int) -> DataFrame:
    """Keep roughly the ``2 * places`` rows with the smallest ``hash_col``, a 64-bit hash.

    Use this on a materialised table before sorting by the hash and taking ``places`` rows. A limit
    alone would send that many rows from every partition to a single task.
    """
    fraction = (2 * places + 100) / max(1, rows.count())
    return rows.filter(hash_col <= (fraction - 0.5) * 2.0**64)


def numbered(rows: DataFrame, *order_by: Column) -> tuple[DataFrame, int]:
    """Return each row as a ``row`` struct with a global, zero-based ``number``, plus the row count.

    Rows are range-partitioned, sorted and materialised, which keeps their numbers stable. Ties may
    span partitions.
    """
    keys = [f"key_{index}" for index in range(len(order_by) + 1)]
    key_exprs = [
        column.alias(key)
        for column, key in zip([*order_by, spark_partition_id()], keys)
    ]
    keyed_df = rows.select(struct("*").alias("row"), *key_exprs)
    sorted_df = keyed_df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    local_index = monotonically_increasing_id() % _ROWS_PER_PARTITION_ID
    indexed_df = sorted_df.select(
        "row", spark_partition_id().alias("part"), local_index.alias("place")
    )
    indexed_df = materialise(indexed_df, "numbered")

    # These tables have one row per partition, regardless of the input size.
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets_df = materialise(
        indexed_df.groupBy("part").count().withColumn("earlier", offset), "ranges"
    )
    row_number = (col("earlier") + col("place")).alias("number")
    row_count = offsets_df.agg(F.sum("count")).first()[0] or 0
    return (
        indexed_df.join(broadcast(offsets_df), "part").select("row", row_number),
        row_count,
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key from the id and a text hash, which disambiguates duplicate or null ids.

    Keys sort by id with nulls last, and are null-safe in joins.
    """
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("variant"),
    ).alias("document")


def select_kept_documents(
    docs: DataFrame, verdicts_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per kept document, with all of its original columns.

    ``verdicts_df`` holds the ``document`` key and a ``kept`` flag for every input row.
    """
    is_duplicate = col("count") > 1
    is_dropped = ~col("kept")
    counts_df = verdicts_df.groupBy("document", "kept").count()
    exceptions_df = materialise(
        counts_df.filter(is_duplicate | is_dropped), "exceptions"
    )
    keyed_df = docs.select(document_key(id_col, text_col), struct("*").alias("row"))
    if not exceptions_df.filter(is_duplicate).isEmpty():
        keyed_df = keyed_df.dropDuplicates(["document"])
    joined_df = lookup(keyed_df, exceptions_df, "document", how="left")
    return joined_df.filter(coalesce("kept", lit(True))).select("row.*")
