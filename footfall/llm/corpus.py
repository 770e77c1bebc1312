"""Corpus table readers and default settings for the preprocessing jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

SHARDS = 40

# Per-document storage overhead in a shard, excluding the text.
RECORD_HEADER_BYTES = 16

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

# Each URL rule is an (action, host, path) tuple.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set for quality model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def training_labels(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "labels").filter(~is_held_out())
