import hashlib
import random
import re
import string

from footfall.llm import reports
from footfall.llm.corpus import read_table
from footfall.llm.secret_scan import find_secrets, build_identifier_dictionary
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
)

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
PATTERN_CASES = [
    f"😀 Token\" : '{HEX}'",
    "APIKEY=AKIA" + "MADEUP00" * 2,
    "password=short passwd=longer api_key =  a/b+c=.-_",
    "token=token=madeup",
    "ſecret=madeup toKen=madeup secret\t=madeup".replace("K", "K"),
    f"AKIA{'X' * 15} {HEX[:23]} x{HEX[:24]}X",
    f"{LONG_TEXT} {HEX}",
]


def find_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    lowered = text.encode().lower().decode()
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(assignment_pattern, lowered)
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def find_novel_secrets(spark, texts):
    docs_df = make_documents(spark, list(enumerate(texts)))
    rows = sorted(find_secrets(docs_df, build_identifier_dictionary(docs_df)).collect())
    return [
        [row.text[s.start : s.end] for s in row.secrets if s.kind == "novel"]
        for row in rows
    ]


def test_report_digest_covers_every_pattern_match(spark, corpus_data):
    texts = dict(
        read_table(spark, corpus_data, "documents").select("doc_id", "text").collect()
    )
    rows = reports.secret_spans(spark, corpus_data).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        serialised_spans = ",".join(
            ":".join(map(str, span)) for span in find_pattern_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            serialised_spans.count(kind) for kind in ("assign", "access", "hex")
        )
        assert row.spans == serialised_spans


def test_edge_case_spans_match_reference_patterns(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(PATTERN_CASES)]
    docs_df = make_documents(spark, rows)
    scanned_df = find_secrets(docs_df, build_identifier_dictionary(docs_df))
    assert_columns_preserved(scanned_df, docs_df, "secrets")
    actual = scanned_df.collect()
    assert len(actual) == len(rows)
    assert all(row.secrets == find_pattern_spans(row.text or "") for row in actual)


def test_assignment_match_includes_keyword_and_requires_min_value_length(spark):
    docs_df = make_documents(spark, [(1, f"é token = {HEX} password=short")])
    assert find_secrets(docs_df, b"").first().secrets == [
        ("assign", 2, 42),
        ("hex", 10, 42),
    ]


def test_flags_random_strings_in_sensitive_contexts(spark):
    rng = random.Random(0)
    templates = [
        "Authorization: Bearer {}",
        "é db://admin:{}@host",
        "signing key {0} or key {0}",
    ]
    alphabets = [string.ascii_letters + string.digits, "0123456789ABCDEF"]
    tokens = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (16, 40, 200)
    ]
    cases = [
        (template.format(token), token) for template in templates for token in tokens
    ]
    actual = find_novel_secrets(spark, [text for text, _ in cases])
    assert actual == [[token] * text.count(token) for text, token in cases]


def test_ignores_predictable_strings_and_non_sensitive_contexts(spark):
    texts = [
        "auth = defaultConnectionProvider",
        "key: REPLACE_WITH_YOUR_PRODUCTION_VALUE",
        "key: " + "x" * 40,
        "def vqzrw_jxkpl_mbtgh():\n    pass\nkey = vqzrw_jxkpl_mbtgh2",
        "key: frobnicate_quuxlings",
        "the quuxlings frobnicate",
        "checksum Zk3vQp9XwT1rLm7YbN5c",
        "by the author Zk3vQp9XwT1rLm7YbN5c",
    ]
    assert find_novel_secrets(spark, texts) == [[]] * len(texts)


def test_handles_empty_input(no_docs):
    assert not find_secrets(no_docs, build_identifier_dictionary(no_docs)).collect()


def test_dictionary_keeps_most_frequent_parts_and_breaks_ties_alphabetically(spark):
    texts = ["maple cedar birch alder", "maple cedar birch", "maple", None]
    docs_df = make_documents(spark, list(enumerate(texts)))
    assert build_identifier_dictionary(docs_df, size=2).startswith(
        b"birch_maple_ACCESS"
    )
    assert build_identifier_dictionary(docs_df, size=9).startswith(
        b"cedar_birch_maple_ACCESS"
    )
