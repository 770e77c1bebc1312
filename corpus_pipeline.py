"""Convert raw documents to sampled subword token IDs: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All but the last return the columns of ``documents``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import corpus
from footfall.llm.exact_dedup import drop_exact_duplicates
from footfall.llm.mixing import assign_cyclic_weights, mix_sources
from footfall.llm.near_dedup import drop_near_duplicates
from footfall.llm.quality import drop_low_quality, train_quality_model
from footfall.llm.sentence_pieces import encode_pieces, load_vocabulary
from footfall.session import build_session
from footfall.sources.files import write_table
from footfall.sources.scratch import make_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(
        docs, train_quality_model(docs, corpus.training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (0.75 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words."""
    return mix_sources(docs, assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled encodings, each verified by a round-trip decode."""
    return encode_pieces(docs, load_vocabulary(spark)).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = make_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that doesn't exist yet"
    )
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
