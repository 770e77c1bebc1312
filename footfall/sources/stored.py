"""Parquet tables updated incrementally in numbered batches, without rewriting existing data.

Each batch is written to its own directory and is committed once Spark writes the _SUCCESS marker.
Writes are idempotent: a retried batch overwrites its directory and reads only earlier batches, so
an interrupted job neither loses nor duplicates data. Concurrent writers are not supported.

To limit small files and superseded rows, each full generation of batches is compacted into files
sorted by key. Compaction also merges preceding compacted tables that span no more generations, like
the carry in a binary counter, so a million generations leave at most twenty tables to read. Cleanup
of obsolete directories is left to the storage retention policy.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
)
from pyspark.sql.types import IntegralType, StructType

from footfall.operators.skew import deduplicate_hot_keys
from footfall.sources import files
from footfall.sources.pruning import build_pruning_filter
from footfall.sources.scratch import cached, create_literal_table

BATCHES_PER_GENERATION = 32

# IDs that differ only in this many low-order bits form a block, which one task deduplicates and
# writes. Blocks are much smaller than a partition, so hash partitioning distributes them evenly.
_BLOCK_BITS = 14


class _BatchedTable:
    _bookkeeping = ""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._stored_schema = StructType.fromDDL(schema + self._bookkeeping)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ``before``."""
        return self._visible(self._latest(self._scan(before)))

    def lookup(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``lookup_df``. The lookup column must be immutable."""
        matched_df = self._scan_near(lookup_df, before).join(
            lookup_df, lookup_df.columns, "left_semi"
        )
        return self._visible(self._latest(matched_df))

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        for generation in reversed(self._numbered(self.path, "generation-")):
            for batch_id in reversed(
                self._numbered(self._generation(generation), "batch-")
            ):
                if self._is_complete(self._batch(batch_id)):
                    return batch_id + 1
        return 0

    def _latest(self, stored_df: DataFrame) -> DataFrame:
        """Return the latest version of each stored row."""
        return stored_df

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(self.columns)

    def _write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        if not 0 <= self.next_batch() - batch_id <= 1:
            raise ValueError(
                f"Batch {batch_id} is out of turn for {self.path}; was part of the job's folder lost?"
            )
        if batch_id > 0 and batch_id % BATCHES_PER_GENERATION == 0:
            self._compact(batch_id // BATCHES_PER_GENERATION - 1)
        return self._visible(self._write_folder(rows, self._batch(batch_id)))

    def _compact(self, generation: int) -> None:
        if not self._is_complete(self._compacted(generation)):
            first_batch_id = generation * BATCHES_PER_GENERATION
            batch_paths = [
                self._batch(first_batch_id + n) for n in range(BATCHES_PER_GENERATION)
            ]
            retained_paths = self._compacted_before(generation + 1)
            paths_to_merge = [
                path
                for path in self._compacted_before(generation)
                if path not in retained_paths
            ]
            rows = self._latest(self._read_folders([*paths_to_merge, *batch_paths]))
            self._write_folder(
                rows.repartitionByRange(*self.key), self._compacted(generation)
            )

    def _write_folder(self, rows: DataFrame, folder: str) -> DataFrame:
        (
            rows.to(self._stored_schema)
            .sortWithinPartitions(*self.key)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(folder, mode="overwrite")
        )
        return self._read_folders([folder])

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_table(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(*folders)

    def _scan(self, before: int | None) -> DataFrame:
        """Read the batches of the snapshot's last generation and all earlier compacted data."""
        end_batch_id = max(0, self.next_batch() if before is None else before)
        last_generation = max(0, end_batch_id - 1) // BATCHES_PER_GENERATION
        batch_paths = map(
            self._batch, range(last_generation * BATCHES_PER_GENERATION, end_batch_id)
        )
        return self._read_folders(
            [*self._compacted_before(last_generation), *batch_paths]
        )

    def _scan_near(self, lookup_df: DataFrame, before: int | None) -> DataFrame:
        stored_df = self._scan(before)
        return stored_df.filter(build_pruning_filter(lookup_df, stored_df))

    def _generation(self, generation: int) -> str:
        return f"{self.path}/generation-{generation}"

    def _compacted(self, generation: int) -> str:
        return f"{self._generation(generation)}/compacted"

    def _compacted_before(self, generation: int) -> list[str]:
        """Return the compacted paths covering everything before ``generation``, one per set bit."""
        set_bits = [
            bit for bit in range(generation.bit_length()) if generation >> bit & 1
        ]
        return [self._compacted((generation >> bit << bit) - 1) for bit in set_bits]

    def _batch(self, batch_id: int) -> str:
        return (
            f"{self._generation(batch_id // BATCHES_PER_GENERATION)}/batch-{batch_id}"
        )

    def _numbered(self, folder: str, prefix: str) -> list[int]:
        names = files.list_directory(self.spark, folder)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def _is_complete(self, folder: str) -> bool:
        return files.exists(self.spark, f"{folder}/_SUCCESS")


class AppendTable(_BatchedTable):
    """An append-only table of immutable rows with unique IDs."""

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append rows that are known to be new and return them as stored."""
        return self._write(batch_id, rows)

    def append_unseen(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Deduplicate by ID within and across batches, then append and return the new rows.

        Adjacent IDs are co-located, so they compress well and can be aggregated before a shuffle.
        """
        (key,) = self.key
        existing_ids = (
            self._scan_near(rows.select(key), before=batch_id).select(key).dropna()
        )
        incoming_df = deduplicate_hot_keys(rows.select(self.columns), key).drop(
            "copies"
        )
        is_integral = isinstance(self._stored_schema[key].dataType, IntegralType)
        # Put the ID first so that one sort serves both the window and the write. Including the
        # block lets the window reuse the partitioning by block without another shuffle.
        dedup_window = Window.partitionBy(key, "_block").orderBy(desc("_seen"))
        new_df = (
            incoming_df.unionByName(
                existing_ids.withColumn("_seen", lit(True)), allowMissingColumns=True
            )
            .withColumn(
                "_block", shiftright(key, _BLOCK_BITS) if is_integral else col(key)
            )
            .repartition("_block")
            .withColumn("_copy", row_number().over(dedup_window))
            .filter((col("_copy") == 1) & isnull("_seen"))
        )
        return self.append(batch_id, new_df.select(self.columns))


class UpsertTable(_BatchedTable):
    """A merge-on-read table that supports upserts and deletes by key."""

    _bookkeeping = ", _batch bigint, _deleted boolean"

    def upsert(
        self, batch_id: int, rows: DataFrame, delete_if: Column | None = None
    ) -> DataFrame:
        """Upsert rows, which must be unique by key, and return them as stored.

        Rows matching ``delete_if`` are written as tombstones that delete their keys.
        """
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        return self._write(
            batch_id,
            rows.withColumns({"_batch": lit(batch_id), "_deleted": is_deleted}),
        )

    def _latest(self, stored_df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in self._stored_schema.fieldNames() if name not in self.key
        ]
        return stored_df.groupBy(*self.key).agg(
            *(max_by(c, "_batch").alias(c) for c in value_cols)
        )

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(~col("_deleted")).select(self.columns)


class TotalsTable(UpsertTable):
    """Running totals per key. A row is deleted when all of its totals return to zero."""

    def add(
        self,
        batch_id: int,
        deltas: DataFrame,
        derived_cols: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Apply signed deltas, recompute ``derived_cols``, and return the changed rows."""
        metric_cols = [name for name in deltas.columns if name not in self.key]
        sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
        all_zero = reduce(and_, [col(name) == 0 for name in metric_cols])
        with cached(
            deltas.groupBy(*self.key).agg(*sum_exprs).filter(~all_zero)
        ) as net_deltas:
            totals = (
                net_deltas.union(self._so_far(net_deltas, batch_id))
                .groupBy(*self.key)
                .agg(*sum_exprs)
            )
            return self.upsert(
                batch_id,
                totals.withColumns(dict(derived_cols or {})),
                delete_if=all_zero,
            )

    def _so_far(self, net_deltas: DataFrame, batch_id: int) -> DataFrame:
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = struct(*self.key)
        stored_df = self._scan_near(net_deltas.select(self.key[0]), before=batch_id)
        matched_df = stored_df.join(
            net_deltas.select(join_key.alias("_key")),
            join_key == col("_key"),
            "left_semi",
        )
        return self._visible(self._latest(matched_df)).select(net_deltas.columns)
