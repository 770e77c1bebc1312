"""Secret detection using regex patterns and a compression-based novelty test.

A long token shortly after a keyword such as "key" or "bearer" is a candidate. Zstandard is primed
with a dictionary of the corpus's identifiers and the token's context, and the token's marginal
compressed size is measured. An identifier made of known words, or one that repeats nearby text,
compresses well. A secret costs about as many bytes as the same characters in shuffled order.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    desc,
    explode_outer,
    lit,
    regexp_extract_all,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from footfall.llm.batches import map_texts
from footfall.llm.features import decode_texts
from footfall.sources.scratch import materialise

# Maps each kind to a regex, whose full match is the span, and the minimum length of its last
# capture group. Entry order breaks ties between spans with the same start.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
        r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL = "novel"

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# A context is sensitive if it contains one of these keywords or ends with a URL's user name.
_SENSITIVE_PATTERN = (
    r"(?ai)key|secret|token|pass(?:w|phrase)|pwd|auth(?!ors?\b)|bearer|credential|signature"
    r"|session|cookie|://[^\s/:@]+:\Z"
)

_PADDING = bytes(64)
_SHORT_MATCH_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "min_match": 4,
    "search_log": 6,
    "hash_log": 16,
    "chain_log": 16,
    "window_log": 17,
}

# Words common in source code, which a corpus of prose would not supply.
_CODE_WORDS = """
access account address application authorization cache callback change client config connection
context controller create credentials current database default delete development dummy encryption
environment error example expiration factory file function generate handler header here identifier
index insert invalid length localhost manager message name number object options parameter password
path placeholder private production property provider public redacted refresh replace request
required response result sample secret server service session settings signing storage string test
timeout token update user validate value variable version your
""".split()


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for classifying a token as a secret.

    The token must have at least ``least_length`` characters, with a sensitive keyword in the
    preceding ``reach`` characters. Given ``context`` characters on either side, its marginal
    compressed size must be at least ``least_bytes``, and at least ``least_share`` times that of the
    shuffled token.
    """

    least_length: int = 16
    reach: int = 40
    context: int = 300
    least_bytes: int = 12
    least_share: float = 0.88


def build_identifier_dictionary(
    docs: DataFrame, text_col: str = "text", size: int = 4_096
) -> bytes:
    """Build a compression dictionary of source code words and the top ``size`` identifier parts.

    Parts are runs of letters, ranked by document frequency over the full text of all documents.
    Only parts that occur in more than one document qualify.
    """
    parts = array_distinct(
        regexp_extract_all(col(text_col), lit("[A-Za-z][a-z]{4,14}"), 0)
    )
    counts_df = (
        docs.select(explode_outer(parts).alias("part")).dropna().groupBy("part").count()
    )
    counts_df = materialise(counts_df.where(col("count") > 1), "identifier-parts")
    top_parts = (
        _top_n_with_ties(counts_df, size).orderBy(desc("count"), "part").take(size)
    )
    case_variants = [
        to_case(word)
        for word in _CODE_WORDS
        for to_case in (str.upper, str.title, str.lower)
    ]
    # References to the end of a dictionary are the cheapest, so the most likely words go last.
    return "_".join(
        [*(row.part for row in reversed(top_parts)), *case_variants, ""]
    ).encode()


def find_secrets(
    docs: DataFrame,
    dictionary: bytes,
    text_col: str = "text",
    novelty: NoveltyConfig = NoveltyConfig(),
) -> DataFrame:
    """Add ``secrets``: an array of ``kind``, ``start`` and ``end``, ordered by start and then kind.

    Offsets are zero-based code point indexes, and the end is exclusive. An ``assign`` span runs
    from the keyword to the end of the value. Spans of different patterns may overlap; a ``novel``
    span is added only if pattern matches don't fully cover it. Texts are scanned without
    truncation, and a null or empty text has no secrets. All rows are preserved, and empty input
    gives empty output.
    """

    def scan(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(dictionary, novelty)
        return pa.array([scanner.spans(text) for text in decode_texts(texts)], _SPANS)

    return docs.withColumn(
        "secrets", map_texts(scan, from_arrow_type(_SPANS), col(text_col))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _top_n_with_ties(counts_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``count``, including ties.

    Only the distinct counts are sorted, which avoids fetching the top rows of every partition.
    """
    histogram_df = counts_df.groupBy("count").agg(count("*").alias("rows"))
    preceding_rows = F.sum("rows").over(Window.orderBy(desc("count"))) - col("rows")
    top_counts_df = histogram_df.withColumn("ahead", preceding_rows).where(
        col("ahead") < n
    )
    return counts_df.where(col("count") >= top_counts_df.agg(F.min("count")).scalar())


class _Scanner:
    def __init__(self, dictionary: bytes, novelty: NoveltyConfig) -> None:
        self._dictionary = dictionary
        self._novelty = novelty
        self._patterns = [
            (kind, re.compile(pattern), min_length)
            for kind, (pattern, min_length) in PATTERNS.items()
        ]
        self._candidate = re.compile(
            rf"(?<![\w+/-])[\w+/-]{{{novelty.least_length},}}=*", re.ASCII
        )
        self._sensitive = re.compile(_SENSITIVE_PATTERN)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        findings = [
            (kind, *match.span())
            for kind, pattern, min_length in self._patterns
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        ]
        covered = bytearray(len(text))
        for _, start, end in findings:
            covered[start:end] = b"\1" * (end - start)
        findings += [
            (NOVEL, start, end)
            for start, end in self._candidates(text)
            if 0 in covered[start:end] and self._is_novel(text, start, end)
        ]
        return sorted(findings, key=lambda span: span[1])

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._candidate.finditer(text):
            start, end = match.span()
            if self._sensitive.search(text, max(0, start - self._novelty.reach), start):
                yield start, end

    def _is_novel(self, text: str, start: int, end: int) -> bool:
        token = text[start:end]
        width = self._novelty.context
        # Remove the token from its context so that a repeated secret can't compress against itself.
        context = (
            text[end : end + width] + text[max(0, start - width) : start]
        ).replace(token, "")
        shuffled = "".join(Random(0).sample(token, len(token)))
        cost, shuffled_cost = _marginal_compressed_sizes(
            self._dictionary + context.encode(), token, shuffled
        )
        return cost >= max(
            self._novelty.least_bytes, self._novelty.least_share * shuffled_cost
        )


def _marginal_compressed_sizes(dictionary: bytes, *tokens: str) -> list[int]:
    """Return the bytes each token adds to a frame. Padding absorbs the block header overhead."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(**_SHORT_MATCH_PARAMS),
    )
    baseline, *sizes = (
        len(compressor.compress(_PADDING + token.encode() + _PADDING))
        for token in ("-", *tokens)
    )
    return [size - baseline + 1 for size in sizes]
