"""Pairwise comparison within index buckets, in tasks of bounded size.

A large bucket is split into blocks, and each pair of blocks is compared in one tile. Row pairs
exist only as indexes within a task, one chunk at a time; the caller's function decides what to
emit, which should be small.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from footfall.llm.batches import concat_ranges, slice_by_weight
from footfall.operators.lookup import lookup
from footfall.sources.scratch import materialise

BLOCK_ROWS = 512

_PAIRS_PER_CHUNK = 2**15
_TILE_KEY = ("bucket", "low", "high")

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
PairComparator = Callable[[pa.RecordBatch, Pairs], Iterator[pa.RecordBatch]]
PairSelector = Callable[[pa.RecordBatch, Pairs], Pairs]


def assign_tiles(
    df: DataFrame, group_col: str | None = None, weight: Column | None = None
) -> DataFrame:
    """Replicate rows across tiles so that each pair in a bucket is compared once.

    ``df`` must have ``bucket`` and ``node`` columns. Pass ``group_col`` if rows in the same group
    need no comparison; a large bucket's largest group is then compared only with the other groups.
    Use ``weight`` to count a row that will carry a large payload as several rows.
    """
    row_count = F.sum(lit(1) if weight is None else least(weight, lit(BLOCK_ROWS)))
    if group_col:
        groups_df = df.groupBy("bucket", group_col).agg(row_count.alias("rows"))
        sizes_df = groups_df.groupBy("bucket").agg(
            (F.sum("rows") - F.max("rows")).alias("loose"),
            F.max("rows").alias("settled"),
            F.max(struct("rows", group_col))[group_col].alias("largest"),
        )
        in_largest = col(group_col) == col("largest")
    else:
        sizes_df = df.groupBy("bucket").agg(
            row_count.alias("loose"), lit(0).alias("settled")
        )
        in_largest = lit(False)
    block_counts = {
        name: ceil(col(name) / BLOCK_ROWS).cast("int") for name in ("loose", "settled")
    }
    large_buckets_df = sizes_df.filter(
        col("loose") + col("settled") > BLOCK_ROWS
    ).withColumns(block_counts)
    large_buckets_df = materialise(large_buckets_df, "large-buckets")
    joined_df = lookup(df, large_buckets_df, "bucket", spread="node", how="left")

    # The blocks of the largest group ("settled") are numbered after the others ("loose").
    other_blocks = coalesce("loose", lit(1))
    largest_group_blocks = coalesce("settled", lit(0))
    row_hash = F.hash("node", "bucket")
    block = when(
        in_largest, other_blocks + pmod(row_hash, largest_group_blocks)
    ).otherwise(pmod(row_hash, other_blocks))
    num_partners = when(in_largest, other_blocks).otherwise(
        other_blocks + largest_group_blocks
    )
    partner_block = explode(when(num_partners > 0, sequence(lit(0), num_partners - 1)))
    return joined_df.select(
        *df.columns, block.alias("block"), partner_block.alias("partner")
    ).select(
        *df.columns,
        "block",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )


def compare_in_tiles(
    tiles_df: DataFrame, comparator: PairComparator, schema: StructType | str
) -> DataFrame:
    """Call ``comparator`` on batches of complete tiles, passing pairs as chunks of row indexes."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from comparator(batch, _generate_pairs(batch))

    return (
        tiles_df.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
        .mapInArrow(compare_partition, schema)
    )


def screened(tiles_df: DataFrame, selector: PairSelector) -> DataFrame:
    """Keep the rows that are in a selected pair, so large payloads are shuffled only for those."""

    def filter_batch(batch: pa.RecordBatch, pairs: Pairs) -> Iterator[pa.RecordBatch]:
        is_selected = np.zeros(batch.num_rows, bool)
        for left, right in selector(batch, pairs):
            is_selected[left] = is_selected[right] = True
        yield batch.filter(is_selected)

    return materialise(
        compare_in_tiles(tiles_df, filter_batch, tiles_df.schema), "screened"
    )


def _run_bounds(batch: pa.RecordBatch, key_cols: tuple[str, ...]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    keys = [batch[name].to_numpy() for name in key_cols]
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_start = _run_bounds(batch, _TILE_KEY)[-2]
        if last_start:
            yield batch.slice(0, last_start)
        pending = [batch.slice(last_start)]
    yield from pending


def _generate_pairs(batch: pa.RecordBatch) -> Pairs:
    """Pair each row with the later rows of its tile, or with the later block in two-block tiles."""
    tile_end, block_end = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (
            _run_bounds(batch, _TILE_KEY),
            _run_bounds(batch, (*_TILE_KEY, "block")),
        )
    )
    row_index = np.arange(batch.num_rows)
    partner_start = np.where(
        batch["low"].to_numpy() == batch["high"].to_numpy(), row_index + 1, block_end
    )
    counts = tile_end - partner_start
    for chunk in slice_by_weight(counts, _PAIRS_PER_CHUNK):
        yield np.repeat(row_index[chunk], counts[chunk]), concat_ranges(
            partner_start[chunk], counts[chunk]
        )
