"""Feature hashing of words, shingles and character n-grams for batches of texts.

A text's features are independent of the other texts in its batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm.batches import (
    GOLDEN_RATIO_64,
    flatten_binary_column,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """One list of integers per text, stored as a flat array with row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights indexed by each text's values, for each row of ``weights``."""
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        indices = self.values.astype(np.intp)
        totals = np.zeros((len(non_empty), len(weights)))
        for column, weight in enumerate(weights):
            totals[non_empty, column] = np.add.reduceat(
                weight.take(indices), starts, dtype=np.float64
            )
        return totals


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split texts on ASCII whitespace, lowercase A-Z and return a 64-bit hash of each word."""
    data, offsets = flatten_binary_column(texts)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    prev_in_word = np.append(False, in_word)
    next_in_word = np.append(in_word, False)
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    lengths = np.flatnonzero(is_boundary & prev_in_word) - starts

    # Read words in 8-byte chunks, using a strided view with a uint64 at every byte offset.
    padded = data.tobytes().lower() + bytes(8)
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = (
        uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = mix64(mix64(chunks) + remaining.astype(np.uint64) * GOLDEN_RATIO_64)
    return RaggedArray(
        np.add.reduceat(hashes, counts_to_offsets(chunk_counts)[:-1]),
        np.searchsorted(starts, offsets),
    )


def hash_word_bigrams(word_hashes: RaggedArray) -> RaggedArray:
    """Hash each pair of adjacent words. All bigrams of two identical words share the same hash."""
    deltas = np.diff(word_hashes.values, prepend=np.uint64(0))
    has_previous = concat_ranges(0, word_hashes.sizes) > 0
    return RaggedArray(
        mix64(deltas[has_previous]),
        counts_to_offsets(np.maximum(word_hashes.sizes - 1, 0)),
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    word_hashes = hash_words(texts)
    positions = concat_ranges(0, word_hashes.sizes)
    remaining = np.repeat(word_hashes.sizes, word_hashes.sizes) - positions
    hashes = word_hashes.values
    for shift in range(1, width):
        hashes = mix64(hashes) + np.where(
            remaining > shift, np.roll(word_hashes.values, -shift), 0
        )
    counts = np.maximum(word_hashes.sizes - width + 1, word_hashes.sizes > 0)
    shingles = RaggedArray(
        mix64(hashes[(remaining >= width) | (positions == 0)]),
        counts_to_offsets(counts),
    )
    return [_sorted_distinct(shingles[row]) for row in range(len(texts))]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode binary texts as UTF-8. Invalid bytes become replacement characters."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def hash_char_ngrams(
    texts: Sequence[str], orders: Sequence[int], bits: int
) -> list[RaggedArray]:
    """Hash the character n-grams of space-padded texts to ``bits`` bits, one array per order."""
    padding = " " * (max(orders) - 1)
    code_points = np.frombuffer(
        padding.join(["", *texts, ""]).encode("utf-32-le"), "<u4"
    )
    offsets = counts_to_offsets([len(padding) + len(text) for text in texts])
    hashes = np.ones(offsets[-1], np.uint32)
    ngrams = []
    for order in range(1, max(orders) + 1):
        hashes ^= hashes >> 15
        hashes += code_points[order - 1 :][: len(hashes)]
        hashes *= np.uint32(GOLDEN_RATIO_64 >> 32)
        if order in orders:
            ngrams.append(RaggedArray(hashes >> (32 - bits), offsets))
    return ngrams
