"""Test data and helpers for the corpus operators. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from footfall.sources.scratch import create_literal_table

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row document kept count salt node size weight copies score shard slot position number "
    "place value host rule keys secrets encodings label id a.b"
).split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = prose(0, 40_000)

EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r", None),
    (4, "one two", "a"),
    (4, "one two", "a"),
    (4, "the same id with another text", "b"),
    (5, "one\ttwo", "b"),
    (6, "ONE  TWO", "B"),
    (7, "on etwo ", ""),
    (None, "one two", "b"),
    (None, "a text without an id", None),
    (8, "Éa b ▁ 😀\x00 ﬁ 中文", "é"),
    (9, "éa b ▁ 😀\x00 ﬁ 中文", "😀"),
    (-(2**63), LONG_TEXT, "b"),
    (10, LONG_TEXT + " end", "b"),
    (2**63 - 1, LONG_TEXT.replace(" ", "\n "), "b"),
    (2**63 - 1, LONG_TEXT.replace(" ", "\n "), "b"),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples and add the conflicting columns."""
    padded = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        create_literal_table(spark, padded, "doc_id bigint, text string, source string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {name: lit(name) for name in CONFLICTING_COLUMNS} | {
        "tags": create_map(lit(1), lit(2))
    }
    return df.coalesce(2).withColumns(extra_cols)


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, *added_cols: str
) -> None:
    assert result_df.columns == input_df.columns + [
        name for name in added_cols if name not in input_df.columns
    ]
    passthrough_cols = [name for name in CONFLICTING_COLUMNS if name not in added_cols]
    assert (
        list(result_df.select([f"`{name}`" for name in passthrough_cols]).first())
        == passthrough_cols
    )


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node ID."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components
