import itertools
import random
import re

import pytest
from pyspark.sql.functions import shiftleft, xxhash64

from footfall.llm import corpus, digest_index, reports, url_filter
from footfall.llm.__main__ import main
from footfall.llm.url_filter import compile_rules, apply_url_rules
from footfall.sources.scratch import create_literal_table
from tests.llm.support import assert_columns_preserved, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/#top",
    "http://m.www.example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://É.net/es/ü?next=http://example.com/en/",
    "http://net/fr/\n",
    "http://net/fr/\n",
    "http://" + "a." * 50_000 + "net/es/" + "b" * 200_000,
]


def make_compiled_rules(spark, rules):
    return compile_rules(
        create_literal_table(spark, rules, "action string, host string, path string")
    )


def make_pages(spark, urls):
    return with_conflicting_columns(
        create_literal_table(spark, [(url,) for url in urls], "url string")
    )


def brute_force_match(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, action)
        for action, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return (
        url,
        host,
        path,
        *(max(matching_rules)[2:] if matching_rules else (None, "allow")),
    )


def assert_filter_decisions(result_df, urls, rules):
    actual_df = result_df.select("url", "host", "path", "rule", "verdict")
    assert_same_rows(actual_df, [brute_force_match(url, rules) for url in urls])


def test_report_matches_reference_sql_without_shuffle(spark, corpus_data):
    result_df = reports.url_verdicts(spark, corpus_data)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, reports.url_verdicts, corpus_data)


@pytest.mark.parametrize("rules", [corpus.URL_RULES, ()])
def test_handles_edge_case_urls(spark, rules):
    pages_df = make_pages(spark, EDGE_CASE_URLS)
    compiled_rules = make_compiled_rules(spark, rules)
    result_df = apply_url_rules(pages_df, compiled_rules)
    assert_columns_preserved(result_df, pages_df, "host", "path", "rule", "verdict")
    assert_filter_decisions(result_df, EDGE_CASE_URLS, rules)
    assert not apply_url_rules(make_pages(spark, []), compiled_rules).collect()


def test_handles_multiple_segments_and_digest_collisions(spark, monkeypatch):
    monkeypatch.setattr(digest_index, "SEGMENT_BYTES", 300)
    for module in (digest_index, url_filter):
        monkeypatch.setattr(module, "digest", lambda key: shiftleft(xxhash64(key), 60))
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("ab", repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/x/y", "/é"]
    rules = random.Random(0).sample(
        [*itertools.product(["allow", "block"], hosts, paths)], 50
    )
    urls = [f"http://{host}{path}" for host in hosts for path in paths]
    compiled_rules = make_compiled_rules(spark, rules)
    assert len(compiled_rules.index.segments) > 2
    assert_filter_decisions(
        apply_url_rules(make_pages(spark, urls), compiled_rules), urls, rules
    )


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), (None, "a", "/"), ("block", "a", "x")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="Not a URL rule"):
        make_compiled_rules(spark, [rule])


def test_rejects_index_exceeding_executor_size_limit(spark):
    rules_df = create_literal_table(
        spark, corpus.URL_RULES, "action string, host string, path string"
    )
    with pytest.raises(ValueError, match="on each executor"):
        compile_rules(rules_df, max_bytes=100)


def test_cli_writes_report(spark, corpus_data, tmp_path):
    main(["url_verdicts", "--data", corpus_data, "--output", f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), reports.url_verdicts, corpus_data
    )
