import hashlib
import itertools

from footfall.llm import reports
from footfall.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows


def brute_force_dedup(rows):
    def get_dedup_key(row):
        return "".join(split_words(row[1]))

    for row in rows:
        group = [other for other in rows if get_dedup_key(other) == get_dedup_key(row)]
        canonical = min(
            group,
            key=lambda member: (-len(member[1] or ""), member[0] is None, member[0]),
        )
        digest = hashlib.sha256(get_dedup_key(row).encode()).digest()
        yield row[0], canonical[0], len(group), row[:2] == canonical[:2], digest


def test_report_matches_reference_sql(spark, corpus_data, built_ins_only):
    assert_matches_sql(
        reports.exact_copies(spark, corpus_data), reports.exact_copies, corpus_data
    )


def test_edge_cases_match_brute_force(odd_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs, block_bytes=2**16),
        brute_force_dedup(EDGE_CASE_ROWS),
    )


def test_distinguishes_texts_with_shared_blocks_under_skew(spark, as_if_huge):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("aé", repeat=length)
    ]
    rows = list(
        enumerate([*texts, *(" ".join(text) for text in texts), *["aaéaé"] * 200])
    )
    assert_same_rows(
        find_exact_duplicates(make_documents(spark, rows), block_bytes=2),
        brute_force_dedup(rows),
    )


def test_dedup_keeps_one_unchanged_row_per_group(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs, block_bytes=2**18)
    assert_columns_preserved(deduped_df, odd_docs)
    expected = {
        row
        for row, result in zip(EDGE_CASE_ROWS, brute_force_dedup(EDGE_CASE_ROWS))
        if result[3]
    }
    assert_same_rows(deduped_df.select("doc_id", "text", "source"), expected)


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
