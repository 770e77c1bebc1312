import math

import numpy as np
import pytest

from footfall.llm.embedding_dedup import find_near_vectors
from footfall.llm.quantiser import fit_quantiser, learn_rotation, l2_normalise
from footfall.sources.scratch import create_literal_table
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows


def table(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "vec_id bigint, embedding array<double>")
    )


def rotate_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_clusters_chains_and_near_misses_match_brute_force(spark, as_if_huge):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalise(rng.normal(size=(200, 32)))
    chain = [base_vectors[:1]]
    for _ in range(15):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    cluster = rotate_vectors(base_vectors[[1] * 90], 0.977, rng)
    matches = rotate_vectors(base_vectors[2:30], 0.951, rng)
    near_misses = rotate_vectors(base_vectors[30:60], 0.9499999, rng)
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, *chain, cluster, 3 * matches, near_misses, matches[:3]]
        )
    )

    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95
    min_ids = list(
        map(
            min,
            find_connected_components(len(vectors), np.argwhere(adjacency).tolist()),
        )
    )
    expected = [
        (n, adjacency[n].sum() - 1, min_ids[n], n == min_ids[n])
        for n in range(len(vectors))
    ]
    assert_same_rows(
        find_near_vectors(table(spark, list(enumerate(vectors.tolist())))), expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1.1e300]),
        (None, [1e-300, 1e-300]),
        (22, [-1.0, -1.0]),
        (None, [1.0, -1.0]),
        (23, [1.0, 1.0, 0.0]),
        (24, [1.0] * 50_000),
        (25, [2.0] * 50_000),
    ]
    expected = [
        *((n, 0, n, True) for n in (*range(len(invalid_vectors)), 22, None, 23)),
        *((n, 3, 20, n == 20) for n in (20, 20, 21, None)),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert_same_rows(find_near_vectors(table(spark, rows)), expected)


def test_handles_empty_input(spark):
    assert find_near_vectors(table(spark, [])).isEmpty()


@pytest.mark.parametrize("rows", [10**3, 10**8])
def test_maintains_recall_at_threshold_across_index_sizes(rows):
    rng = np.random.default_rng(1)
    anisotropic = l2_normalise(
        rng.normal(0.3, np.linspace(0.3, 1.5, 32), size=(3000, 32))
    )
    sample = anisotropic[:500]
    held_out = anisotropic[500:]
    quantiser = fit_quantiser(sample, rows, threshold=0.95, recall=0.999, seed=0)
    codes, prefixes = quantiser.encode(held_out)
    near_codes, near_prefixes = quantiser.encode(rotate_vectors(held_out, 0.95, rng))
    hamming_distances = np.bitwise_count(codes ^ near_codes)
    is_candidate = (hamming_distances.min(axis=1) == 0) & (
        hamming_distances.sum(axis=1) <= quantiser.radius
    )

    def is_within_prefix_radius(other_prefixes):
        return (
            np.bitwise_count(prefixes ^ other_prefixes).sum(axis=1)
            <= quantiser.prefix_radius
        )

    assert (is_candidate & is_within_prefix_radius(near_prefixes)).mean() > 0.99
    assert is_within_prefix_radius(near_prefixes[::-1]).mean() < 0.02
    assert prefixes[0].nbytes == 16
    assert np.abs((codes & 1).mean(axis=0) - 0.5).max() < 0.12


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(2)
    projected = rng.normal(0, np.linspace(0.1, 2, 8), size=(500, 8))
    rotation = learn_rotation(projected, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(8), abs=1e-12)
    random_rotations = np.linalg.qr(rng.normal(size=(20, 8, 8))).Q
    assert (
        np.abs(projected @ rotation).sum()
        > np.abs(projected @ random_rotations).sum(axis=(1, 2)).max()
    )
