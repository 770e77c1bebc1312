import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrays_overlap, col, lit, sequence, transform

from footfall.llm import reports
from footfall.llm.components import connected_components
from footfall.llm.features import shingle_sets
from footfall.llm.minhash import MinHash
from footfall.llm.near_dedup import find_near_duplicates
from footfall.llm.tiles import compare_in_tiles, assign_tiles
from footfall.sources.scratch import create_literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    find_connected_components,
    prose,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_near_dedup(rows):
    all_shingles = [shingles(row[1]) for row in rows]
    pairs = itertools.combinations(enumerate(all_shingles), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]
    for row, row_shingles, component in zip(
        rows, all_shingles, find_connected_components(len(rows), edges)
    ):
        min_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        yield row[0], len(row_shingles), min_id, row[0] == min_id


def apply_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_report_matches_reference_sql(spark, corpus_data):
    assert_matches_sql(
        reports.near_copies(spark, corpus_data), reports.near_copies, corpus_data
    )


def test_edge_cases_clusters_chains_and_near_misses_match_brute_force(
    spark, as_if_huge
):
    chain_words = prose(1, 300).split()
    boundary_words = prose(2, 44).split()
    texts = [
        *(apply_edits(prose(3, 150), 1, seed) for seed in range(120)),
        *(apply_edits(prose(4, 100), 2, seed) for seed in range(40)),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 240, 7)),
        *(f"{prose(5, 60)} {prose(100 + seed, 6 + seed % 12)}" for seed in range(90)),
        # Sharing 30 of 40 shingles meets the Jaccard threshold; sharing 29 does not.
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:34], boundary_words[11:])
        ),
    ]
    ids = random.Random(0).sample(range(100, 1000), len(texts))
    rows = [*EDGE_CASE_ROWS, *zip(ids, texts)]
    assert_same_rows(
        find_near_duplicates(make_documents(spark, rows)), brute_force_near_dedup(rows)
    )


def test_handles_empty_input(no_docs):
    assert not find_near_duplicates(no_docs).collect()


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé\x00 \t\x0b ", max_size=40), min_size=2, max_size=4))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = shingle_sets(pa.array([text.encode() for text in texts]), 5)
    for (text_a, hashes_a), (text_b, hashes_b) in itertools.product(
        zip(texts, hashed), repeat=2
    ):
        assert len(np.intersect1d(hashes_a, hashes_b)) == len(
            shingles(text_a) & shingles(text_b)
        )


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9])
def test_signatures_within_radius_always_share_a_bucket(spark, threshold):
    minhash = MinHash(threshold)
    rng = np.random.default_rng(0)
    rows = []
    for _ in range(50):
        # Worst case: two mismatched symbols in every chunk but one.
        chunks = rng.permuted(
            np.arange(minhash.symbols).reshape(minhash.chunks, -1), axis=1
        )
        signature = rng.integers(2**16, size=minhash.symbols, dtype=np.uint16)
        perturbed = signature.copy()
        perturbed[rng.permutation(chunks[:, :2].ravel())[1:]] ^= 0x101
        rows.append((signature.tobytes(), perturbed.tobytes()))

    def compute_buckets(col_name):
        positions = sequence(lit(0), lit(minhash.symbols - 1))
        return transform(
            positions, lambda position: minhash.bucket(col(col_name), position)
        )

    result_df = create_literal_table(spark, rows, "a binary, b binary").select(
        minhash.distance(col("a"), col("b")),
        arrays_overlap(compute_buckets("a"), compute_buckets("b")),
    )
    assert set(collect_sorted_rows(result_df)) == {(minhash.radius, True)}


def test_tiles_emit_each_pair_once_and_skip_pairs_within_largest_group(
    spark, as_if_huge
):
    def emit_pairs(batch, pairs):
        nodes = batch["node"].to_numpy()
        for left, right in pairs:
            yield pa.record_batch({"a": nodes[left], "b": nodes[right]})

    rows = [(7, node, max(node, 49)) for node in range(90)] + [
        (8, 100, 1),
        (8, 101, 2),
        (9, 1, 1),
    ]
    members_df = create_literal_table(
        spark, rows, "bucket bigint, node bigint, root bigint"
    )
    candidate_pairs = compare_in_tiles(
        assign_tiles(members_df, "root"), emit_pairs, "a bigint, b bigint"
    ).collect()
    expected = [pair for pair in itertools.combinations(range(90), 2) if pair[1] >= 50]
    assert sorted(tuple(sorted(pair)) for pair in candidate_pairs) == [
        *expected,
        (100, 101),
    ]


def test_finds_connected_components_of_path_and_star_graphs(spark, as_if_huge):
    nodes = random.Random(1).sample(range(700), 700)
    edges = [
        *itertools.pairwise(nodes[:400]),
        *((nodes[400], node) for node in nodes[400:]),
    ]
    components_df = connected_components(
        create_literal_table(spark, edges, "a bigint, b bigint")
    )
    expected_roots = enumerate(map(min, find_connected_components(700, edges)))
    assert_same_rows(
        components_df, [(node, root) for node, root in expected_roots if node != root]
    )
