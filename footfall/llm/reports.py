"""Reports that run each corpus operator over a full table with its standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
)

from footfall.llm import corpus
from footfall.llm.corpus import read_table
from footfall.llm.embedding_dedup import find_near_vectors
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.language import identify_languages
from footfall.llm.language_model import train_language_model
from footfall.llm.mixing import assign_cyclic_weights, plan_copies
from footfall.llm.near_dedup import find_near_duplicates
from footfall.llm.quality import score_quality, train_quality_model
from footfall.llm.secret_scan import (
    NOVEL,
    PATTERNS,
    find_secrets,
    format_spans,
    build_identifier_dictionary,
)
from footfall.llm.sentence_pieces import encode_pieces, load_vocabulary
from footfall.llm.sharding import assign_shards
from footfall.llm.url_filter import compile_rules, apply_url_rules
from footfall.sources.scratch import create_literal_table


def near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicates(read_table(spark, location, "documents"))


def near_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Return each embedding's near duplicates, its group and whether the embedding is kept."""
    return find_near_vectors(read_table(spark, location, "embeddings"))


def page_languages(spark: SparkSession, location: str) -> DataFrame:
    """Identify each page's language, using a text model trained on the documents table."""
    model = train_language_model(read_table(spark, location, "documents"))
    return identify_languages(read_table(spark, location, "pages"), model)


def piece_encodings(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's sampled SentencePiece encodings and whether they all round-trip."""
    encoded_df = encode_pieces(
        read_table(spark, location, "documents"), load_vocabulary(spark)
    )
    round_trip = array_min("encodings.lossless").alias("round_trip")
    return encoded_df.select("doc_id", "encodings", round_trip)


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's shard, slot, record size and text checksum.

    Null text has the same size and checksum as an empty string.
    """
    content = coalesce("text", lit("")).cast("binary")
    return assign_shards(
        read_table(spark, location, "documents"), corpus.SHARDS
    ).select(
        "doc_id",
        (length(content).cast("bigint") + corpus.RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    rules_df = create_literal_table(
        spark, corpus.URL_RULES, "action string, host string, path string"
    )
    verdicts_df = apply_url_rules(
        read_table(spark, location, "pages"), compile_rules(rules_df)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, location, "documents")
    plan_df = plan_copies(docs, assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, location, "documents")
    scored_df = score_quality(
        docs, train_quality_model(docs, corpus.training_labels(spark, location))
    )
    return scored_df.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    docs = read_table(spark, location, "documents")
    return find_secrets(docs, build_identifier_dictionary(docs)).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans(NOVEL),
    )


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    groups_df = find_exact_duplicates(read_table(spark, location, "documents"))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


ALL = (
    exact_copies,
    near_copies,
    near_vectors,
    quality_scores,
    page_languages,
    url_verdicts,
    secret_spans,
    source_mix,
    document_shards,
    piece_encodings,
)
