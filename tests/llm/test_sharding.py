import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import reports
from footfall.llm.sharding import Feistel, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, assert_columns_preserved, make_documents
from tests.support import assert_same_rows, collect_sorted_rows


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(-(2**63), 2**63))
def test_feistel_is_invertible_permutation_for_any_size(size, seed):
    permutation = Feistel(size, seed)
    positions = permutation.positions(np.arange(size))
    assert (
        sorted(positions)
        == permutation.numbers(positions).tolist()
        == list(range(size))
    )


def test_positions_are_uncorrelated_across_adjacent_indices_and_seeds():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        Feistel(10**12, seed).positions(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, positions_a, np.roll(positions_a, 1), positions_b])
            - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError, match="from 0 to 9"):
        Feistel(10).positions(np.array([10]))


def test_derives_shard_and_slot_from_document_index(spark, corpus_data):
    rows = sorted(reports.document_shards(spark, corpus_data).collect())
    positions = Feistel(len(rows)).positions(np.arange(len(rows)))
    assert [(row.slot, row.shard) for row in rows] == [divmod(n, 40) for n in positions]


def test_assigns_unique_positions_to_edge_cases_regardless_of_row_order(
    spark, odd_docs, as_if_huge
):
    sharded_df = assign_shards(odd_docs, 5)
    assert_columns_preserved(sharded_df, odd_docs, "shard", "slot")
    columns = ["slot", "shard", "doc_id", "text", "source"]
    actual = collect_sorted_rows(sharded_df.select(columns))
    assert [row[:2] for row in actual] == [
        divmod(n, 5) for n in range(len(EDGE_CASE_ROWS))
    ]
    assert_same_rows([row[2:] for row in actual], EDGE_CASE_ROWS)
    assert actual == collect_sorted_rows(
        assign_shards(make_documents(spark, EDGE_CASE_ROWS[::-1]), 5).select(columns)
    )


def test_sizes_and_checksums_use_utf8_bytes_and_treat_null_as_empty(
    spark, odd_docs, tmp_path
):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = reports.document_shards(spark, str(tmp_path)).select(
        "doc_id", "size", "text_crc32"
    )
    encoded_texts = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        result_df,
        [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded_texts],
    )


def test_writes_shard_rows_in_slot_order(spark, tmp_path, as_if_huge):
    write_shards(assign_shards(spark.range(100), 3, id_col="id"), str(tmp_path / "out"))
    for shard, size in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_handles_empty_input(no_docs):
    assert not assign_shards(no_docs, 3).collect()
