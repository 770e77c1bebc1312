"""Allow or block pages using host and path rules.

A URL's host suffixes and path prefixes are looked up in a sorted array of rule digests, so pages
are never shuffled and the cost per URL is nearly independent of the number of rules.
"""

import string
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    isnull,
    left,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from footfall.llm.batches import counts_to_offsets
from footfall.llm.digest_index import MAX_INDEX_BYTES, DigestIndex, build_index, digest
from footfall.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRules:
    """A compiled rule index, with the rules' distinct host label counts and path lengths."""

    index: DigestIndex
    label_counts: tuple[int, ...]
    path_lengths: tuple[int, ...]


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path without its query or fragment, or an empty string if there is none."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def compile_rules(rules: DataFrame, max_bytes: int = MAX_INDEX_BYTES) -> UrlRules:
    """Index rules with the columns ``host``, ``path`` and ``action`` (``allow`` or ``block``).

    A null or empty path matches every path; any other must start with ``/``. If rules differ only
    in their action, ``block`` takes precedence. Rules without a host are ignored. The index is
    copied to every executor's disk, so it is rejected if it exceeds ``max_bytes``.
    """
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    normalised = rules.select(host.alias("host"), path.alias("path"), "action").filter(
        "host != ''"
    )
    is_valid = (
        col("action").isin(ALLOW, BLOCK)
        & ~col("host").contains("/")
        & col("path").rlike(r"^(/|\z)")
    )
    if invalid_rule := normalised.filter(~coalesce(is_valid, lit(False))).first():
        raise ValueError(f"Not a URL rule: {invalid_rule.asDict()}")

    is_block = F.max((col("action") == BLOCK).cast("int"))
    deduped = materialise(
        normalised.groupBy("host", "path").agg(is_block.alias("value")), "url-rules"
    )
    size_aggs = collect_set(_count_host_labels(col("host"))), collect_set(
        F.length("path")
    )
    label_counts, path_lengths = deduped.agg(*size_aggs).first()
    index = build_index(
        deduped.select(concat("host", "path").alias("key"), "value"), max_bytes
    )
    return UrlRules(index, tuple(sorted(label_counts)), tuple(sorted(path_lengths)))


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``, keeping all rows including duplicates.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule wins, with ties broken by the longer host. If none matches, ``rule`` is
    null and the verdict is ``default``. This includes URLs that are null, empty or lack ``://``,
    whose host and path are empty. URLs may have any length, and empty input gives empty output.
    """
    index = rules.index

    @arrow_udf("array<bigint>")
    def probe(digests: pa.Array, keys: pa.Array) -> pa.Array:
        values = index.probe(digests.flatten().to_numpy(), keys.flatten())
        return pa.ListArray.from_arrays(
            counts_to_offsets(keys.value_lengths().to_numpy()), values
        )

    url = col(url_col).cast("string")
    parsed = pages.select(
        struct("*").alias("row"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    keyed = parsed.withColumn(
        "keys", _candidate_rule_keys(col("host"), col("path"), rules)
    )
    probed = keyed.withColumn("blocks", probe(transform("keys", digest), "keys"))

    def rank_match(key: Column, action: Column) -> Column:
        length = F.length(key)
        host_length = F.length(substring_index(key, "/", 1))
        return when(
            action >= 0,
            struct(length, host_length, key.alias("rule"), action.alias("blocks")),
        )

    resolved = probed.withColumn(
        "best", array_max(zip_with("keys", "blocks", rank_match))
    )
    verdict = (
        when(isnull("best"), default)
        .when(col("best.blocks") > 0, BLOCK)
        .otherwise(ALLOW)
    )
    row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("best.rule"))
        .withField("verdict", verdict)
    )
    return resolved.select(row.alias("row")).select("row.*")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _candidate_rule_keys(host: Column, path: Column, rules: UrlRules) -> Column:
    """Concatenate each host suffix with each path prefix, using only sizes found in the rules."""

    def filter_sizes(sizes: tuple[int, ...], max_size: Column) -> Column:
        return F.filter(
            lit(list(sizes)).cast("array<int>"), lambda size: size <= max_size
        )

    def build_keys(label_count: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -label_count)
        lengths = filter_sizes(rules.path_lengths, F.length(path))
        return transform(lengths, lambda length: concat(suffix, left(path, length)))

    return flatten(
        transform(
            filter_sizes(rules.label_counts, _count_host_labels(host)), build_keys
        )
    )
