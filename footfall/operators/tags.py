"""Normalization of spelling variants in manually entered tracking tags."""

import string
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, isnull, struct, translate, when

from footfall.columns import SESSION_ID
from footfall.operators.lookup import lookup
from footfall.sources.scratch import materialise


def normalize_tag(value: Column) -> Column:
    """Normalize a tag for matching: apply NFKC, lowercase A-Z, and remove spaces and hyphens."""

    @arrow_udf("string")
    def normalize_nfkc(values: pa.Array) -> pa.Array:
        normalized = [
            text and unicodedata.normalize("NFKC", text) for text in values.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return translate(
        normalize_nfkc(value), f"{string.ascii_uppercase} -", string.ascii_lowercase
    )


def build_tag_corrections(sessions: DataFrame, tag_cols: Sequence[str]) -> DataFrame:
    """Return ``clean_value`` and ``sessions`` per ``tag_name`` and ``raw_value`` to be corrected.

    Sessions must already be deduplicated. The canonical spelling is the most frequent variant of a
    normalized value, with ties going to the lexicographically smallest. Values that normalize to an
    empty string or the string ``null`` map to null.
    """
    tag_values = sessions.unpivot([], list(tag_cols), "tag_name", "raw_value").dropna()
    variants = tag_values.groupBy("tag_name", "raw_value").agg(
        count("*").alias("sessions")
    )
    match_key = struct("tag_name", normalize_tag(col("raw_value")).alias("text"))
    variants = materialise(variants.withColumn("form", match_key), "spellings")
    top_variant = F.min(struct(-col("sessions"), "raw_value"))["raw_value"].alias(
        "clean_value"
    )
    canonical = (
        variants.filter(~col("form.text").isin("", "null"))
        .groupBy("form")
        .agg(top_variant)
    )
    return (
        lookup(
            variants,
            materialise(canonical, "winners"),
            "form",
            spread="raw_value",
            how="left",
        )
        .filter(~col("raw_value").eqNullSafe(col("clean_value")))
        .select("tag_name", "raw_value", "clean_value", "sessions")
    )


def apply_tag_corrections(
    sessions: DataFrame, corrections: DataFrame, tag_cols: Sequence[str]
) -> DataFrame:
    """Correct session tags using the materialized output of ``build_tag_corrections``."""
    for tag in tag_cols:
        mapping = corrections.filter(col("tag_name") == tag)
        mapping = mapping.select(
            col("raw_value").alias(tag), struct("clean_value").alias("repair")
        )
        corrected = when(isnull("repair"), col(tag)).otherwise(
            col("repair.clean_value")
        )
        joined = lookup(sessions, mapping, tag, spread=SESSION_ID, how="left")
        sessions = joined.withColumn(tag, corrected).select(sessions.columns)
    return sessions
