"""Exact deduplication by deterministic block naming, using only built-in Spark functions.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer ID
(``name``). Adjacent IDs are then paired and assigned new IDs in the same way, until each document
has a single ID (based on Karp, Miller and Rosenberg, 1972). Two documents share a content ID only
if all their bytes are equal, and no shuffled row is larger than a block.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    replace,
    sequence,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from footfall.llm.tables import (
    SAMPLE_FRACTION,
    find_hot_keys,
    document_key,
    select_kept_documents,
)
from footfall.operators.lookup import lookup
from footfall.sources.scratch import materialise

BLOCK_BYTES = 1024

_WHITESPACE = " \t\n\x0b\x0c\r"


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text. Null is treated as empty."""
    text = coalesce(text.cast("string"), lit(""))
    return reduce(lambda acc, char: replace(acc, lit(char)), _WHITESPACE, text)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each input row's ID, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are compared with whitespace removed, so null, empty and blank texts form one duplicate
    group. Each group keeps its longest original text, with ties broken by smallest ID, nulls last.
    Duplicate rows are each counted and get the same result. ``digest`` is the SHA-256 of the
    normalised text, for use across runs; it is not used in the comparison. Texts can be any length
    and other columns are ignored. Empty input returns an empty result.
    """
    return _flag_duplicates(docs, id_col, text_col, block_bytes).select(
        col("document.id").alias(id_col),
        col("keeper.id").alias("keep_id"),
        "group_size",
        "kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, unchanged. Duplicate rows appear once."""
    return select_kept_documents(
        docs, _flag_duplicates(docs, id_col, text_col, block_bytes), id_col, text_col
    )


def _flag_duplicates(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> DataFrame:
    def to_blocks(df: DataFrame) -> DataFrame:
        return _split_into_blocks(df, id_col, text_col, block_bytes)

    block_ids = _assign_value_ids(
        to_blocks(docs), to_blocks(docs.sample(SAMPLE_FRACTION, seed=0))
    )
    content_ids = materialise(
        _with_content_ids(block_ids).select("owner.*", "place", "identity"),
        "identities",
    )
    sort_key = struct((-col("length")).alias("shortness"), "document")
    groups = content_ids.groupBy("identity").agg(
        count("*").alias("group_size"), F.min(sort_key)["document"].alias("keeper")
    )
    duplicate_groups = materialise(groups.filter(col("group_size") > 1), "copy-groups")
    joined = lookup(
        content_ids, duplicate_groups, "identity", spread="place", how="left"
    ).withColumns(
        {
            "keeper": coalesce("keeper", "document"),
            "group_size": nvl("group_size", lit(1)),
        }
    )
    return joined.withColumn("kept", col("document") == col("keeper"))


def _split_into_blocks(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> DataFrame:
    """Return one row per block with ``value``, ``owner``, ``position`` and ``last`` position."""
    normalised = docs.select(
        document_key(id_col, text_col),
        coalesce(length(text_col), lit(0)).alias("length"),
        remove_whitespace(col(text_col)).cast("binary").alias("content"),
    )
    metadata = struct("document", "length", unhex(sha2("content", 256)).alias("digest"))
    last_position = (greatest(length("content") - 1, lit(0)) / block_bytes).cast("int")
    with_metadata = normalised.select(
        metadata.alias("owner"), last_position.alias("last"), "content"
    )
    blocks = transform(
        sequence(lit(0), "last"),
        lambda index: substring("content", index * block_bytes + 1, block_bytes),
    )
    return with_metadata.select(
        "owner", "last", posexplode(blocks).alias("position", "value")
    )


def _assign_value_ids(blocks: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each ``value`` with an ID (``name``) that is unique per distinct value.

    The ID is the row ID of the value's first occurrence after sorting. To avoid skew, hot keys get
    negative IDs from the hot key list instead, and their bytes are dropped before the shuffle.
    """
    is_hot_key = col("crowd").isNotNull()
    salted = blocks.join(find_hot_keys(sample, "value"), "value", "left").withColumns(
        {
            "value": when(~is_hot_key, col("value")),
            "lane": when(
                is_hot_key, xxhash64("owner", "position", spark_partition_id())
            ),
        }
    )
    partition_cols = ["value", "lane"]
    sorted_blocks = salted.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols
    )
    with_row_ids = sorted_blocks.withColumn("place", monotonically_increasing_id())
    value_id = coalesce(
        -col("crowd"), F.min("place").over(Window.partitionBy(*partition_cols))
    )
    block_ids = with_row_ids.select(
        "owner", "position", "last", "place", value_id.alias("name")
    )
    return materialise(block_ids, "block-names")


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Pair each block at an even position with the next, if any. Also collapses duplicate rows."""
    is_left = col("position") % 2 == 0
    parent_positions = [
        shiftright(column, 1).alias(column) for column in ("position", "last")
    ]
    pair = struct(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
    )
    return block_ids.groupBy("owner", *parent_positions).agg(pair.alias("value"))


def _with_content_ids(blocks: DataFrame) -> DataFrame:
    """Return each row's first block with a content ID (``identity``): its final level and ID."""
    content_id = struct(coalesce("level", lit(0)), coalesce("top_name", "name"))
    block_ids, roots_by_level = blocks, []
    while (
        not (pending := block_ids.filter(col("last") > 0)).isEmpty()
        or not roots_by_level
    ):
        in_sample = pmod(xxhash64("owner"), lit(round(1 / SAMPLE_FRACTION))) == 0
        block_ids = _assign_value_ids(
            _pair_adjacent_blocks(pending),
            _pair_adjacent_blocks(pending.filter(in_sample)),
        )
        root_cols = [
            lit(len(roots_by_level) + 1).alias("level"),
            col("name").alias("top_name"),
        ]
        roots_by_level.append(
            block_ids.filter(col("last") == 0).select("owner", *root_cols)
        )
    first_blocks = blocks.filter(col("position") == 0)
    joined = lookup(
        first_blocks,
        reduce(DataFrame.union, roots_by_level),
        "owner",
        spread="place",
        how="left",
    )
    return joined.withColumn("identity", content_id)
