"""A reproducible shuffle of a corpus into shards, using a Feistel permutation of its row numbers.

A row's shard and slot are an invertible function of its row number, given the row count and a seed.
A data loader can therefore determine which row comes at any step without reading an index.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, call_function, col, lit, struct, xxhash64

from footfall.llm.batches import GOLDEN_RATIO_64, mix64
from footfall.llm.tables import numbered

_ROUNDS = 8


@dataclass(frozen=True)
class Feistel:
    """A seeded permutation of ``range(size)``.

    The network's domain is ``size`` rounded up to a power of four. Out-of-range values are permuted
    again until they are in range (cycle walking; Black and Rogaway, 2002).
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their positions in the shuffled order."""
        return self._walk(row_numbers, self._network(self._keys()))

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers. A position is ``slot * shards + shard``."""
        return self._walk(positions, self._network(self._keys()[::-1]))

    def _keys(self) -> np.ndarray:
        seeds = mix64(np.full(_ROUNDS, self.seed % 2**64, np.uint64))
        return mix64(
            seeds + np.arange(1, _ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )

    def _network(self, round_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)

        def permute(values: np.ndarray) -> np.ndarray:
            left, right = values >> half_bits, values & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            return (right << half_bits) | left

        return permute

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only values from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot``. Shard sizes differ by at most one row.

    Rows are numbered by id, with nulls first and ties broken by a hash of all columns, so the
    result doesn't depend on input order or partitioning. Every row gets a unique position, even if
    it is duplicated, null, empty or very long. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df, row_count = numbered(
        df, col(id_col), xxhash64(struct("*").cast("string"))
    )
    permutation = Feistel(row_count, seed)

    @arrow_udf("bigint")
    def compute_positions(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    positions_df = numbered_df.select(
        "row", compute_positions("number").alias("position")
    )
    shard = (col("position") % num_shards).cast("int")
    slot = call_function("div", col("position"), lit(num_shards))
    row = col("row").withField("shard", shard).withField("slot", slot)
    return positions_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet partitioned by ``shard``.

    Multiple tasks write each shard. Reading its files in name order gives its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
