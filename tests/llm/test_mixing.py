import math
import random
from collections import Counter, defaultdict

import pytest

from footfall.llm import mixing, reports
from footfall.llm.corpus import read_table
from footfall.llm.mixing import assign_cyclic_weights, mix_sources, plan_copies
from footfall.sources.scratch import create_literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    split_words,
)


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                source
                for source in weights
                if weights[source] * scale > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_exponentially_tilted_rates_meet_source_targets(
    spark, corpus_data, built_ins_only
):
    docs_by_id = {
        row.doc_id: row for row in read_table(spark, corpus_data, "documents").collect()
    }
    by_source = defaultdict(list)
    for row in reports.source_mix(spark, corpus_data).collect():
        assert row.size == len(split_words(docs_by_id[row.doc_id].text))
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        by_source[docs_by_id.pop(row.doc_id).source].append(row)
    assert not docs_by_id

    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = by_source[source]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            target, abs=0.3
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 0 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_matches_plan_with_edge_cases_and_skewed_source(spark, as_if_huge):
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (100 + n, "word " * rng.randint(1, 900), "hot") for n in range(300)
    ]
    docs_df = make_documents(spark, rows)
    weights_df = assign_cyclic_weights(docs_df, [1, 2, 3])
    plan = plan_copies(docs_df, weights_df).collect()

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[src], round(targets[src]))
        for doc_id, text, src in rows
    ]
    assert Counter((*row[:3], round(row.target)) for row in plan) == Counter(expected)
    assert {row.copies for row in plan if row.size == 0} == {1}

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    mixed_df = mix_sources(make_documents(spark, rows[::-1]), weights_df)
    assert_columns_preserved(mixed_df, docs_df)
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == planned_counts
    )


def test_excludes_source_without_weight(spark):
    docs_df = make_documents(spark, [(1, "a b", "wanted"), (2, "c d", "other")])
    weights_df = create_literal_table(
        spark, [("wanted", 0.5), ("absent", 9.0)], "source string, weight double"
    )
    assert [row.doc_id for row in mix_sources(docs_df, weights_df).collect()] == [1, 1]


def test_raises_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SAFETY_STEPS", 1)
    docs_df = make_documents(
        spark, [(1, "a " * 10, "x"), (2, "a " * 500, "x"), (3, "a " * 500, "y")]
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        plan_copies(
            docs_df,
            create_literal_table(
                spark, [("x", 1), ("y", 9)], "source string, weight int"
            ),
        )


def test_handles_empty_input(no_docs):
    assert not plan_copies(no_docs, assign_cyclic_weights(no_docs, [1])).collect()
