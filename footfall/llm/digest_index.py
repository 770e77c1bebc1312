"""A string lookup index backed by memory-mapped files of sorted 64-bit digests.

Tasks hash, sort and write the strings in segments of bounded size. Each executor fetches the files
once and its workers share the mapped pages, so the index can be larger than a worker's memory.
"""

import math
from dataclasses import dataclass
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, shiftright, xxhash64

from footfall.llm.batches import (
    build_binary_column,
    flatten_binary_column,
    concat_ranges,
)
from footfall.sources.scratch import make_scratch_path

SEGMENT_BYTES = 16 * 2**20

# Maximum index size on each executor's disk, enough for about 150 million hosts.
MAX_INDEX_BYTES = 8 * 2**30

_WORD = 8


def digest(key: Column) -> Column:
    return xxhash64(key)


@dataclass(frozen=True)
class DigestIndex:
    """Index handle holding the names of the segment files distributed to executors.

    Each segment stores its entry count, digests, values and key offsets as 64-bit words, followed
    by the key bytes. A segment covers one range of digests, sorted in ascending order.
    """

    segments: tuple[str, ...]

    def probe(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Look up each key's value from within a task, returning -1 for missing keys.

        Digest matches are verified against the stored key to rule out hash collisions.
        """
        values = np.full(len(digests), -1, np.int64)
        order = np.argsort(digests)
        sorted_digests = digests[order]
        keys = keys.cast(pa.large_binary())
        for segment in self.segments:
            stored, stored_values, stored_keys = _mmap_segment(segment)
            query_idx = order[
                sorted_digests.searchsorted(stored[0]) : sorted_digests.searchsorted(
                    stored[-1], "right"
                )
            ]
            starts = np.searchsorted(stored, digests[query_idx])
            match_counts = np.searchsorted(stored, digests[query_idx], "right") - starts
            query_idx = np.repeat(query_idx, match_counts)
            entry_idx = concat_ranges(starts, match_counts)
            keys_match = np.asarray(
                pc.equal(keys.take(query_idx), stored_keys.take(entry_idx))
            )
            values[query_idx[keys_match]] = stored_values[entry_idx[keys_match]]
        return values


def build_index(entries: DataFrame, max_bytes: int = MAX_INDEX_BYTES) -> DigestIndex:
    """Build an index from rows with a unique string ``key`` and a non-negative integer ``value``.

    Raises ``ValueError`` if the index would exceed ``max_bytes`` on each executor.
    """
    spark = entries.sparkSession
    size = entries.agg(F.sum(octet_length("key") + 3 * _WORD)).first()[0] or 1
    if size > max_bytes:
        raise ValueError(
            f"The index would take {size} bytes on each executor; at most {max_bytes}"
        )
    prefix_bits = max(1, math.ceil(math.log2(size / SEGMENT_BYTES)))
    key, value = col("key"), col("value")
    hashed = entries.select(
        digest(key).alias("digest"), key.cast("binary"), value.cast("bigint")
    )
    packed = hashed.groupBy(shiftright("digest", 64 - prefix_bits)).applyInArrow(
        _pack_segment, "segment binary"
    )

    # Executors added later also fetch the files, so keep them for the lifetime of the application.
    index_dir = make_scratch_path(spark, "digests", lasting=True)
    # The text writer outputs each value's raw bytes, followed by a newline.
    segment_strings = packed.select(col("segment").cast("string"))
    segment_strings.write.option("maxRecordsPerFile", 1).text(
        index_dir, compression="none"
    )
    files = spark.read.format("binaryFile").load(index_dir).filter(col("length") > 0)
    paths = sorted(path for (path,) in files.select("path").collect())
    for path in paths:
        spark.sparkContext.addFile(path)
    return DigestIndex(tuple(PurePosixPath(path).name for path in paths))


def _pack_segment(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("digest")
    keys, offsets = flatten_binary_column(entries["key"].combine_chunks())
    columns = (entries[name].to_numpy() for name in ("digest", "value"))
    words = np.concatenate([[len(entries)], *columns, offsets])
    return pa.table({"segment": [words.astype("<i8").tobytes() + keys.tobytes()]})


def _mmap_segment(segment: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Memory-map a segment and return its digests, values and keys. Pages are read on demand."""
    buffer = np.memmap(SparkFiles.get(segment), np.uint8, "r")
    count = int(buffer[:_WORD].view("<i8")[0])
    bounds = _WORD * np.cumsum([1, count, count, count + 1])
    _, digests, values, offsets, keys = np.split(buffer, bounds)
    return (
        digests.view("<i8"),
        values.view("<i8"),
        build_binary_column(keys, offsets.view("<i8")),
    )
