"""Character n-gram model of per-language text likelihoods, trained on a labelled corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower

from footfall.llm.batches import SLICE_BYTES, map_texts, slice_by_weight
from footfall.llm.features import RaggedArray, hash_char_ngrams, decode_texts
from footfall.sources.scratch import materialise

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (1, 2, 3)
_BUCKET_BITS = 16

# Probability mass spread uniformly over the buckets, so an unseen n-gram can't rule out a language.
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of character n-gram hash buckets."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def likelihoods(self, text: Column) -> Column:
        """Return the full text's per-language likelihoods, normalised to sum to 1.

        The result is null if the text contains no letters.
        """
        return map_texts(self._likelihoods, "array<double>", text)

    def _likelihoods(self, texts: pa.Array) -> pa.Array:
        normalised = _normalize_texts(texts)
        # All n-gram orders cover the same characters, so average them instead of summing.
        log_likelihoods = np.mean(
            [ngrams.totals(self.log_chances) for ngrams in _extract_ngrams(normalised)],
            axis=0,
        )
        probs = np.exp(
            log_likelihoods
            - np.logaddexp.reduce(log_likelihoods, axis=1, keepdims=True)
        )
        null_mask = pa.array([not any(map(str.isalpha, text)) for text in normalised])
        offsets = np.arange(len(texts) + 1) * len(self.languages)
        return pa.ListArray.from_arrays(offsets, probs.ravel(), mask=null_mask)


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train a model on full-text n-gram counts, skipping rows with null or empty text or language.

    If no rows remain, the model's only language is ``und``. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    text = col(text_col).cast("string").cast("binary")
    labelled = docs.select(lower(lang_col).alias("lang"), text.alias("text"))
    labelled = labelled.filter((length("lang") > 0) & (length("text") > 0))
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, grams bigint"
    )
    counts_df = partial_counts.groupBy("lang", "bucket").agg(
        F.sum("grams").alias("grams")
    )
    counts_df = materialise(counts_df, "grams")
    languages = sorted(
        lang for (lang,) in counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang_col} has more than {MAX_LANGUAGES} languages")

    table = counts_df.toArrow()
    counts = np.zeros((len(languages) or 1, 2**_BUCKET_BITS))
    lang_indices = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), table["bucket"].to_numpy()] = table[
        "grams"
    ].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(1)
    probs = (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT / counts.shape[1]
    return LanguageModel(
        tuple(languages or [UNDETERMINED]), np.log(probs).astype(np.float32)
    )


def _normalize_texts(texts: pa.Array) -> list[str]:
    """Lowercase and collapse whitespace, since case and layout carry no language signal."""
    return [" ".join(text.lower().split()) for text in decode_texts(texts)]


def _extract_ngrams(texts: list[str]) -> list[RaggedArray]:
    return hash_char_ngrams(texts, _NGRAM_ORDERS, _BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = sum(
                np.bincount(ngrams.values, minlength=2**_BUCKET_BITS)
                for row_slice in slice_by_weight(
                    pc.binary_length(texts).to_numpy(), SLICE_BYTES
                )
                for ngrams in _extract_ngrams(_normalize_texts(texts[row_slice]))
            )
            nonzero_buckets = np.flatnonzero(counts)
            columns = [
                pa.repeat(lang, len(nonzero_buckets)),
                nonzero_buckets,
                counts[nonzero_buckets],
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "grams"])
