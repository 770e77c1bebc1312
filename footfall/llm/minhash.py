"""b-bit MinHash signatures, with multi-index hashing to find all pairs within a Hamming radius.

A signature keeps 16 bits of each minimum hash (Li and König, 2010). The Hamming distance between
two signatures is the number of symbols in which they differ. When split into ``m`` chunks, two
signatures less than ``2 * m`` apart must, by the pigeonhole principle, have a chunk with at most
one mismatch (Norouzi, Punjani and Fleet, 2012). Each chunk is therefore indexed once per possible
mismatch position, with that position masked.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    overlay,
    pmod,
    sequence,
    shiftright,
    size,
    substring,
    xxhash64,
)

from footfall.llm.batches import flatten_binary_column, map_texts, mix64
from footfall.llm.features import shingle_sets

Sizes = TypeVar("Sizes", int, np.ndarray, Column)

_SYMBOL_DTYPE = np.dtype("<u2")
_SHINGLES_PER_CHUNK = 1024

# Approximate ratio of the search radius to the expected distance at the similarity threshold.
_HEADROOM = 1.6
_MAX_CHUNK_SYMBOLS = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash scheme for matching texts with word-shingle Jaccard similarity >= ``threshold``.

    The signature length is chosen so that a pair exactly at the threshold falls outside the radius
    with probability at most ``miss_chance``. This false negative rate drops steeply above the
    threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_chance: float = 2.5e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.1 <= self.threshold <= 1
            and 0 < self.miss_chance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "Needs a threshold from 0.1 to 1, a chance inside (0, 1) and some words"
            )

    @cached_property
    def chunk_symbols(self) -> int:
        error_rate = max(_HEADROOM * (1 - self.threshold), 2 / _MAX_CHUNK_SYMBOLS)
        return max(2, round(2 / error_rate))

    @cached_property
    def chunks(self) -> int:
        return next(
            num_chunks
            for num_chunks in count(1)
            if self._misses(num_chunks) <= self.miss_chance
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """Maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return 2 * self.chunks - 1

    def sketch(self, text: Column) -> Column:
        """Return a text's ``n_shingles``, 128-bit shingle set ``fingerprint`` and ``signature``."""
        schema = "n_shingles bigint, fingerprint binary, signature binary"
        return map_texts(self._sketch, schema, text)

    def shingles(self, text: Column) -> Column:
        """Return a text's full shingle set as an array of 64-bit hashes."""
        return map_texts(self._shingles, "array<bigint>", text)

    def bucket(self, signature: Column, masked_index: Column) -> Column:
        """Return the bucket key of the chunk containing ``masked_index``, ignoring that symbol.

        The key modulo the number of symbols equals ``masked_index``.
        """
        width = _SYMBOL_DTYPE.itemsize
        index_in_chunk = masked_index % self.chunk_symbols
        chunk = substring(
            signature,
            (masked_index - index_in_chunk) * width + 1,
            self.chunk_symbols * width,
        )
        key = shiftright(
            xxhash64(overlay(chunk, lit(bytes(width)), index_in_chunk * width + 1)), 1
        )
        return key - pmod(key, lit(self.symbols)) + masked_index

    def meet_first_in(self, buckets: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
        """Check whether each bucket is the first its pair shares, given per-symbol mismatches."""
        by_chunk = mismatches.reshape(-1, self.chunks, self.chunk_symbols)
        shares_bucket = by_chunk.sum(axis=2, keepdims=True) == by_chunk
        return (
            shares_bucket.reshape(mismatches.shape).argmax(axis=1)
            == buckets % self.symbols
        )

    def distance(self, left: Column, right: Column) -> Column:
        width = _SYMBOL_DTYPE.itemsize

        def differs(start: Column) -> Column:
            return substring(left, start, width) != substring(right, start, width)

        return size(F.filter(sequence(lit(1), length(left), lit(width)), differs))

    def as_matrix(self, signatures: pa.Array) -> np.ndarray:
        return (
            flatten_binary_column(signatures)[0]
            .view(_SYMBOL_DTYPE)
            .reshape(-1, self.symbols)
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two sorted, non-empty shingle sets meet the Jaccard threshold."""
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return self.reaches_threshold(
            intersection_size, len(left) + len(right) - intersection_size
        )

    def reaches_threshold(self, intersection_size: Sizes, union_size: Sizes) -> Sizes:
        """Check the threshold in integer arithmetic, so a pair exactly at the threshold passes."""
        return (
            intersection_size * self._fraction.denominator
            >= union_size * self._fraction.numerator
        )

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _misses(self, num_chunks: int) -> float:
        num_symbols = num_chunks * self.chunk_symbols
        mismatch_prob = 1 - self.threshold
        return sum(
            math.comb(num_symbols, distance)
            * mismatch_prob**distance
            * self.threshold ** (num_symbols - distance)
            for distance in range(2 * num_chunks, num_symbols + 1)
        )

    def _sketch(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        rng = np.random.default_rng(self.seed)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        multipliers = rng.integers(2**32, size=(self.symbols, 1), dtype=np.uint32) | 1
        minima = np.full((len(sets), self.symbols), 2**32 - 1, np.uint32)
        for row_minima, shingles in zip(minima, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
                shingle_chunk = (
                    shingles[start : start + _SHINGLES_PER_CHUNK].astype(np.uint32) | 1
                )
                np.minimum(
                    row_minima,
                    (multipliers * shingle_chunk).min(axis=1),
                    out=row_minima,
                )
        signatures = mix64(minima.astype(np.uint64)).astype(_SYMBOL_DTYPE)
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "signature": pa.array(map(np.ndarray.tobytes, signatures), pa.binary()),
        }
        return pa.record_batch(fields).to_struct_array()

    def _shingles(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
        )
