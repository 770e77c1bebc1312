"""Sampled SentencePiece encoding and decoding for subword regularisation.

Texts are not normalised, and out-of-vocabulary characters use byte fallback, so every encoding
decodes to exactly the original text.
"""

import os
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from footfall.llm.batches import (
    GOLDEN_RATIO_64,
    build_binary_column,
    flatten_binary_column,
    map_texts,
    mix64,
    counts_to_offsets,
)
from footfall.llm.gumbel_search import GumbelSearch, Sample
from footfall.llm.lattice import Lattice
from footfall.llm.vocabulary import Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

# The words of a slice share one lattice, so larger slices repeat less work. A slice needs about
# eighty times its size in memory.
_SLICE_BYTES = 2**20
_ENCODINGS_SCHEMA = "array<struct<ids:array<int>,log_chance:double,log_inclusion:double,lossless:boolean>>"


@dataclass(frozen=True)
class SamplingConfig:
    """Draw ``samples`` distinct segmentations. A lower ``alpha`` flattens their distribution."""

    samples: int = 3
    alpha: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.samples < 1 or self.alpha < 0:
            raise ValueError(
                "There must be at least one sample, and alpha must not be negative"
            )


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a ``.model`` file from any Spark-readable path, by default from ``TOKENIZER_DIR``."""
    path = (
        path or f"file://{Path(os.environ['TOKENIZER_DIR'], DEFAULT_MODEL).absolute()}"
    )
    return Vocabulary.from_model(
        bytes(spark.read.format("binaryFile").load(path).first().content)
    )


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Add ``encodings``: distinct segmentations of the full text, sampled without replacement.

    Each has its piece ``ids``, ``log_chance`` (log probability in a single draw), ``log_inclusion``
    (log inclusion probability) and ``lossless`` (whether the ids decode to the original text).
    Weighting by ``exp(log_chance - log_inclusion)`` gives unbiased estimates of means over all
    segmentations.

    Samples depend only on the seed, id (which may be null) and text, so duplicate rows get the same
    samples. A text with fewer segmentations than requested gets all of them; a null or empty text
    gets one encoding with no ids. Texts may have any length. All rows are preserved, and empty
    input gives empty output.
    """

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        lattice, samples = _sample_segmentations(
            texts, seeds.to_numpy().view(np.uint64), vocabulary, sampling
        )
        return _build_encodings(texts, samples, lattice, vocabulary)

    seed = xxhash64(lit(sampling.seed), id_col)
    encodings = map_texts(
        encode, _ENCODINGS_SCHEMA, col(text_col), seed, slice_bytes=_SLICE_BYTES
    )
    return docs.withColumn("encodings", encodings)


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Null and special ids are skipped, and invalid UTF-8 bytes become replacement characters.
    An id outside the vocabulary raises an error.
    """

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(id_lists.is_valid(), vocabulary.decode(id_lists), None).cast(
            pa.binary()
        )

    return make_valid_utf8(decode(ids).cast("string"))


def _sample_segmentations(
    texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, sampling: SamplingConfig
) -> tuple[Lattice, list[list[Sample]]]:
    """Return a lattice of the batch's distinct words and each text's sampled paths through it."""
    prefixed = pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix)
    data, offsets = flatten_binary_column(
        pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
    )
    bounds = _word_bounds(data, offsets, vocabulary)
    words = build_binary_column(data, bounds).dictionary_encode()
    lattice = Lattice.build(words.dictionary, vocabulary, sampling.alpha)

    entry_nodes = lattice.entry[words.indices.to_numpy()]
    word_counts = np.diff(np.searchsorted(bounds, offsets))
    draws = np.full((sampling.samples, len(data)), -1, np.int32)
    for draw_index, draw in enumerate(draws):
        # Cancel out each text's offset so that its draws don't depend on how texts are batched.
        noise = (
            mix64(mix64(seeds) + draw_index)
            - offsets[:-1].astype(np.uint64) * GOLDEN_RATIO_64
        )
        lattice.descend(entry_nodes, bounds[:-1], np.repeat(noise, word_counts), draw)
    return lattice, [
        GumbelSearch(lattice, seed).top(draws[:, start:end])
        for seed, (start, end) in zip(seeds.tolist(), pairwise(offsets.tolist()))
    ]


def _build_encodings(
    texts: pa.Array,
    samples: list[list[Sample]],
    lattice: Lattice,
    vocabulary: Vocabulary,
) -> pa.Array:
    counts = [len(text_samples) for text_samples in samples]
    paths, log_probs, log_inclusion_probs = zip(*chain(*samples))
    pieces = lattice.piece.take(np.concatenate(paths))
    ids = pa.ListArray.from_arrays(
        counts_to_offsets([len(path) for path in paths]), pieces
    )
    originals = texts.take(np.repeat(np.arange(len(texts)), counts))
    fields = {
        "ids": ids,
        "log_chance": log_probs,
        "log_inclusion": log_inclusion_probs,
        "lossless": pc.equal(vocabulary.decode(ids), originals),
    }
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts), pa.record_batch(fields).to_struct_array()
    )


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return byte offsets that no piece can span. Words between them are segmented independently."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
