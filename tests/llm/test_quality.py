import pytest

from footfall.llm import corpus, quality, reports
from footfall.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from footfall.sources.scratch import create_literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    prose,
)

FAST_TRAINING = TrainingConfig(bucket_bits=14, least_steps=1000)


def make_labels(spark, rows):
    return create_literal_table(spark, rows, "doc_id bigint, quality int")


def junk(seed, words):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [(100 + n, (junk, prose)[n % 2](n, 60)) for n in range(40)]
    edge_case_labels = [(None, 1), (1, 0), (2, None), (3, 7), (4, 1), (4, 1), (999, 0)]
    labels_df = make_labels(
        spark, [(n, n % 2) for n, _ in training_rows] + edge_case_labels
    )
    return train_quality_model(
        make_documents(spark, training_rows + EDGE_CASE_ROWS),
        labels_df,
        training=FAST_TRAINING,
    )


def test_achieves_high_per_class_recall_on_held_out_documents(spark, corpus_data):
    labels = {
        row.doc_id: row.quality
        for row in corpus.read_table(spark, corpus_data, "labels").collect()
    }
    training_ids = {
        row.doc_id for row in corpus.training_labels(spark, corpus_data).collect()
    }
    scored_rows = [
        row
        for row in reports.quality_scores(spark, corpus_data).collect()
        if row[0] in labels
    ]
    assert {row.doc_id for row in scored_rows if not row.held_out} == training_ids
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels[row.doc_id] == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_scores_full_document_text(spark, model):
    rows = [
        (1, prose(1, 3000) + junk(2, 30_000)),
        (2, junk(3, 3000) + prose(4, 30_000)),
    ]
    assert [
        row.doc_id
        for row in drop_low_quality(make_documents(spark, rows), model).collect()
    ] == [2]


def test_edge_case_scores_depend_only_on_text(spark, odd_docs, model):
    scored_df = score_quality(odd_docs, model)
    assert_columns_preserved(scored_df, odd_docs, "score", "predicted")
    reordered_df = score_quality(make_documents(spark, EDGE_CASE_ROWS[::-1]), model)
    scores = {
        (row.text or "", row.score) for row in scored_df.union(reordered_df).collect()
    }
    assert len(scores) == len({text or "" for _, text, _ in EDGE_CASE_ROWS})
    assert all(0 <= score <= 1 for _, score in scores)


def test_scores_default_to_half_without_training_examples(spark, odd_docs, no_docs):
    untrained_model = train_quality_model(
        no_docs, make_labels(spark, []), training=FAST_TRAINING
    )
    assert {
        row.score for row in score_quality(odd_docs, untrained_model).collect()
    } == {0.5}
    assert not score_quality(no_docs, untrained_model).collect()


@pytest.mark.parametrize(
    ("bound", "rows"), [({"max_rows": 7}, 7), ({"max_bytes": 35}, 3)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, rows):
    monkeypatch.setattr(quality, "_fit", lambda examples, training: examples)
    docs_df = make_documents(spark, [(n, f"{n:10}") for n in range(50)])
    labels_df = make_labels(spark, [(n, 1) for n in range(50)])
    assert (
        train_quality_model(
            docs_df, labels_df, training=TrainingConfig(**bound)
        ).num_rows
        == rows
    )
