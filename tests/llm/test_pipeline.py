import pytest

import corpus_pipeline
from footfall.sources.files import write_table
from footfall.sources.scratch import create_literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    prose,
)

CLEAN_DOCS = [(100 + n, prose(100 + n, 80), "abc"[n % 3]) for n in range(30)]
# Deliberately corrupted synthetic texts.
LOW_QUALITY_DOCS = [
    (200 + n, prose(200 + n, 80).replace(" ", "### "), "a") for n in range(12)
]
EXACT_DUPLICATE = (300, CLEAN_DOCS[0][1].replace(" ", "\n"), "b")
NEAR_DUPLICATE = (301, CLEAN_DOCS[1][1] + " more", "c")


def write_corpus(spark, output_dir, rows):
    make_documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    labels = [(row[0], int(row not in LOW_QUALITY_DOCS)) for row in rows]
    create_literal_table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture
def written(monkeypatch):
    """Capture the output of each pipeline stage, keyed by stage name."""
    stage_outputs = {}

    def write_and_capture(df, output_dir):
        stage, _ = corpus_pipeline.STAGES[len(stage_outputs)]
        return stage_outputs.setdefault(stage, write_table(df, output_dir))

    monkeypatch.setattr(corpus_pipeline, "write_table", write_and_capture)
    return stage_outputs


def test_applies_every_stage_to_corpus_with_edge_cases(
    spark, tmp_path, odd_docs, written
):
    rows = [
        *EDGE_CASE_ROWS,
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        EXACT_DUPLICATE,
        NEAR_DUPLICATE,
    ]
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    ids_by_stage = {
        stage: [row[0] for row in df.select("doc_id").collect()]
        for stage, df in written.items()
    }

    clean_ids = [row[0] for row in CLEAN_DOCS]
    regular_ids = {
        stage: sorted(n for n in ids if n in range(100, 400))
        for stage, ids in ids_by_stage.items()
    }
    assert regular_ids["quality"] == [*clean_ids, 300, 301]
    assert regular_ids["exact_dedup"] == [*clean_ids, 301]
    assert regular_ids["near_dedup"] == clean_ids
    assert [
        ids_by_stage[stage].count(2**63 - 1)
        for stage in ("quality", "exact_dedup", "near_dedup")
    ] == [2, 1, 0]
    assert max(map(regular_ids["mix"].count, clean_ids)) == 3
    assert regular_ids["encode"] == regular_ids["mix"]
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        assert_columns_preserved(written[stage], odd_docs)
    assert all(
        all(row.lossless) for row in result_df.select("encodings.lossless").collect()
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
