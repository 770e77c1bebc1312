import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit
from sentencepiece import SentencePieceProcessor

from footfall.llm import reports
from footfall.llm.corpus import read_table
from footfall.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SamplingConfig,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from footfall.llm.vocabulary import Vocabulary
from footfall.sources.scratch import create_literal_table
from tests.llm.support import EDGE_CASE_ROWS, assert_columns_preserved, make_documents

# Synthetic vocabulary mapping each piece to its weight.
WEIGHTS = {"a": 0.3, "b": 0.2, "ab": 0.15, "ba": 0.1, "aba": 0.02, " ": 0.2, " a": 0.03}
PIECES = [*(bytes([byte]) for byte in range(256)), *map(str.encode, WEIGHTS)]
TINY_VOCABULARY = Vocabulary.of(
    PIECES, np.log([0.01] * 256 + [*WEIGHTS.values()]), list(range(256)), b""
)
TEXT = "aba?b ab"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


def enumerate_segmentations(text):
    """Return the probability of every segmentation of `text` under the synthetic vocabulary."""

    def segment(suffix):
        if not suffix:
            yield (), 1.0
            return
        prefix_matches = [
            (256 + n, piece)
            for n, piece in enumerate(WEIGHTS)
            if suffix.startswith(piece)
        ]
        for piece_id, piece in prefix_matches or [(ord(suffix[0]), suffix[0])]:
            for ids, weight in segment(suffix[len(piece) :]):
                yield (piece_id, *ids), WEIGHTS.get(piece, 1) * weight

    weights = dict(segment(text))
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def sample_test_encodings(spark, num_rows, samples):
    docs_df = spark.range(num_rows, numPartitions=2).select(
        col("id").alias("doc_id"), lit(TEXT)
    )
    encoded_df = encode_pieces(
        docs_df.toDF("doc_id", "text"),
        TINY_VOCABULARY,
        sampling=SamplingConfig(samples, alpha=1),
    )
    return encoded_df.toArrow()["encodings"].to_pylist()


def test_returns_each_segmentation_once_when_sample_size_exceeds_population(spark):
    expected = enumerate_segmentations(TEXT)
    for encodings in sample_test_encodings(spark, 20, samples=len(expected) + 5):
        assert len(encodings) == len(expected)
        probs = {
            tuple(encoding["ids"]): math.exp(encoding["log_chance"])
            for encoding in encodings
        }
        assert probs == pytest.approx(expected)
        assert all(
            encoding["log_inclusion"] == 0 and encoding["lossless"]
            for encoding in encodings
        )


def test_distribution_matches_sampling_without_replacement(spark):
    probs = enumerate_segmentations(TEXT)
    num_rows = 20_000
    pair_counts, estimates = Counter(), Counter()
    for encodings in sample_test_encodings(spark, num_rows, samples=3):
        ids = [tuple(encoding["ids"]) for encoding in encodings]
        assert len(set(ids)) == 3
        pair_counts[ids[0], ids[1]] += 1
        for key, encoding in zip(ids, encodings):
            estimates[key] += (
                math.exp(encoding["log_chance"] - encoding["log_inclusion"]) / num_rows
            )
    for first in probs:
        for second in probs.keys() - {first}:
            expected = num_rows * probs[first] * probs[second] / (1 - probs[first])
            assert abs(pair_counts[first, second] - expected) < 4.5 * math.sqrt(
                expected
            )
    assert estimates == pytest.approx(probs, abs=0.006)


def test_encodings_interoperate_with_sentencepiece(spark, corpus_data, vocabulary):
    processor = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    texts = dict(
        read_table(spark, corpus_data, "documents").select("doc_id", "text").collect()
    )
    encoded_rows = reports.piece_encodings(spark, corpus_data).toArrow().to_pylist()
    assert len(encoded_rows) == len(texts) and all(
        row["round_trip"] for row in encoded_rows
    )
    for row in encoded_rows:
        samples = [encoding["ids"] for encoding in row["encodings"]]
        assert len(set(map(tuple, samples))) == len(samples)
        assert set(processor.decode(samples, num_threads=1)) == {texts[row["doc_id"]]}

    reference_rows = [
        (text, processor.encode(text, add_bos=True)) for text in texts.values()
    ]
    edge_cases = [
        (None, None),
        ("", []),
        ("", [None]),
        ("�", [processor.piece_to_id("<0xFF>")]),
    ]
    input_df = create_literal_table(
        spark, reference_rows + edge_cases, "text string, ids array<int>"
    ).coalesce(2)
    assert input_df.filter(
        ~decode_pieces(col("ids"), vocabulary).eqNullSafe(col("text"))
    ).isEmpty()


def test_edge_cases_round_trip_and_samples_are_independent_of_row_order(
    spark, vocabulary
):
    rows = [*EDGE_CASE_ROWS, (11, "a" * 3000 + " " * 100), (12, "<s> <0x41> <unk>")]
    docs_df = make_documents(spark, rows)
    encoded_df = encode_pieces(docs_df, vocabulary)
    assert_columns_preserved(encoded_df, docs_df, "encodings")

    def summarise_encodings(df):
        samples_df = df.select("doc_id", "text", inline("encodings"))
        matches_text = decode_pieces(col("ids"), vocabulary) == coalesce(
            "text", lit("")
        )
        return Counter(
            samples_df.select(
                "doc_id", F.hash("ids"), matches_text & col("lossless")
            ).collect()
        )

    summary = summarise_encodings(encoded_df)
    assert all(is_lossless for *_, is_lossless in summary)
    assert {row[0] for row in summary} == {row[0] for row in rows}
    assert summary == summarise_encodings(
        encode_pieces(make_documents(spark, rows[::-1]), vocabulary)
    )


def test_handles_empty_input(no_docs, vocabulary):
    assert not encode_pieces(no_docs, vocabulary).collect()
