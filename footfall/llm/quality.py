"""A quality classifier based on supervised subword embeddings (after Joulin et al., 2016).

Hashed words, word bigrams and character n-grams each have a learned embedding. A document is
represented by the mean of its embeddings, with every feature type weighted equally, and a softmax
layer maps that to the probabilities of the two labels.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, length, lit, xxhash64

from footfall.llm.batches import map_texts
from footfall.llm.features import (
    RaggedArray,
    hash_char_ngrams,
    decode_texts,
    hash_word_bigrams,
    hash_words,
)
from footfall.llm.tables import prefilter_by_hash
from footfall.operators.lookup import lookup
from footfall.sources.scratch import create_literal_table, materialise

_NGRAM_ORDERS = (2, 3, 4)
_EXAMPLES_PER_CHUNK = 1_000

# Learning rate multiplier for the embeddings, since each has only a small weight in the mean.
_EMBEDDING_BOOST = 30


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a random sample capped at ``max_rows`` and ``max_bytes`` of text."""

    max_rows: int = 4_000
    max_bytes: int = 16 * 2**20
    bucket_bits: int = 18
    dimensions: int = 16
    epochs: int = 5
    least_steps: int = 5_000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """``embeddings`` has a row per hash bucket; ``output`` and ``bias`` have one per label."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the untruncated text. Null is scored as empty."""
        # The layers are linear, so each bucket's contribution to the log odds can be precomputed.
        bucket_log_odds = (self.embeddings @ (self.output[1] - self.output[0]))[None, :]
        bias = float(self.bias[1] - self.bias[0])
        bits = len(self.embeddings).bit_length() - 1

        def predict_proba(texts: pa.Array) -> pa.Array:
            bags = _features(texts, bits)
            means = [
                bag.totals(bucket_log_odds)[:, 0] / bag.sizes.clip(1) for bag in bags
            ]
            log_odds = np.mean(means, axis=0) + bias
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return map_texts(predict_proba, "double", text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a binary classifier on the labelled documents, using only their full text.

    Labels other than 0 or 1, and labels with no id or matching document, are ignored. Examples are
    deduplicated by text and label. With no training examples, every text scores 0.5.
    """
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    labels_df = (
        labels_df.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    text = coalesce(col(text_col).cast("string"), lit("")).cast("binary")
    texts_df = docs.select(col(id_col).alias("id"), text.alias("text"))
    return _fit(
        _sample_training_examples(texts_df, materialise(labels_df, "labels"), training),
        training,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least 0.5, else 0) to every row."""
    scored_df = docs.withColumn("score", model.score(col(text_col)))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose text scores at least ``min_score``, leaving the columns unchanged."""
    return docs.filter(model.score(col(text_col)) >= min_score)


def _sample_training_examples(
    texts_df: DataFrame, labels_df: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Sample examples by hash and size, then collect only the sampled texts."""
    hashed_df = texts_df.withColumn("lot", xxhash64(lit(training.seed), "text"))
    eligible_df = hashed_df.withColumn("size", length("text")).filter(
        col("size") <= training.max_bytes
    )
    examples_df = (
        lookup(eligible_df, labels_df, "id").select("lot", "label", "size").distinct()
    )
    candidates_df = prefilter_by_hash(
        materialise(examples_df, "examples"), col("lot"), training.max_rows
    )
    rows = candidates_df.orderBy("lot", "label").take(training.max_rows)
    sample_size = bisect_right(
        list(accumulate(row.size for row in rows)), training.max_bytes
    )
    keys_df = create_literal_table(
        texts_df.sparkSession, rows[:sample_size], examples_df.schema
    )
    sample_df = (
        hashed_df.join(broadcast(keys_df), "lot")
        .select("lot", "label", "text")
        .distinct()
    )
    return sample_df.toArrow().sort_by([("lot", "ascending"), ("label", "ascending")])


def _features(texts: pa.Array, bits: int) -> list[RaggedArray]:
    """Return the hash bucket indexes for each feature type."""
    word_hashes = hash_words(texts)
    word_features = [
        RaggedArray(bag.values >> (64 - bits), bag.offsets)
        for bag in (word_hashes, hash_word_bigrams(word_hashes))
    ]
    return [*word_features, *hash_char_ngrams(decode_texts(texts), _NGRAM_ORDERS, bits)]


def _compute_bucket_weights(text: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a single text's distinct buckets and their weights in its mean embedding."""
    features = [bag.values.astype(np.int32) for bag in _features(text, bits)]
    sizes = np.array([len(values) for values in features])
    buckets, inverse = np.unique(np.concatenate(features), return_inverse=True)
    weights = np.bincount(
        inverse, np.repeat(1 / (len(features) * sizes.clip(1)), sizes)
    )
    return buckets, weights.astype(np.float32)


def _visits(
    examples: pa.Table, epochs: int, training: TrainingConfig, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each example's features and label ``epochs`` times, shuffled within each chunk.

    Features take ten times the memory of their text, so they are cached for one chunk at a time.
    """
    for start in range(0, len(examples), _EXAMPLES_PER_CHUNK):
        chunk = examples.slice(start, _EXAMPLES_PER_CHUNK)
        texts = chunk["text"].combine_chunks()
        labels = chunk["label"].to_pylist()
        feature_cache = {}
        for row in chain(*(rng.permutation(len(chunk)) for _ in range(epochs))):
            if row not in feature_cache:
                feature_cache[row] = _compute_bucket_weights(
                    texts.slice(row, 1), training.bucket_bits
                )
            yield *feature_cache[row], labels[row]


def _fit(examples: pa.Table, training: TrainingConfig) -> QualityModel:
    """Minimise cross-entropy by stochastic gradient descent with linear learning rate decay."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((2**training.bucket_bits, training.dimensions), np.float32)
    output = rng.normal(
        0, training.dimensions**-0.5, (2, training.dimensions)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = max(
        training.epochs, math.ceil(training.least_steps / max(1, len(examples)))
    )
    for step, (buckets, weights, label) in enumerate(
        _visits(examples, epochs, training, rng)
    ):
        lr = training.learning_rate * (1 - step / (epochs * len(examples)))
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = output @ hidden + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        embeddings[buckets] = vectors - np.outer(
            weights, _EMBEDDING_BOOST * lr * error @ output
        )
        output -= lr * np.outer(error, hidden)
        bias -= lr * error
    return QualityModel(embeddings, output, bias)
