"""Near-duplicate text detection using a multi-index Hamming join on MinHash signatures.

Any two texts whose signatures are within the radius either end up in the same connected component
or are confirmed dissimilar on their full shingle sets. Only edges that merge components are
emitted, and a cluster of near duplicates costs about one comparison per member:

1. Collapse texts with identical shingle sets into one node.
2. Compare each node with the nearest pivot among its buckets.
3. In large buckets that still span several components (e.g. due to shared boilerplate), prune
   members with too many unique shingles, in linear time.
4. Compare the remaining candidates in tiles: first by signature, then by text for close pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    isnotnull,
    lit,
    nvl,
    sequence,
    stack,
    struct,
    when,
)

from footfall.llm import tiles
from footfall.llm.batches import SLICE_BYTES, slice_by_weight
from footfall.llm.components import (
    connected_components,
    generate_node_id,
    with_component_min,
    with_roots,
)
from footfall.llm.features import shingle_sets
from footfall.llm.minhash import MinHash
from footfall.llm.tables import (
    SAMPLE_FRACTION,
    find_hot_keys,
    document_key,
    select_kept_documents,
)
from footfall.operators.lookup import lookup
from footfall.sources.scratch import materialise

# When sizing tiles, a text counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 2_000


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    A component contains documents transitively connected by text similarity. Its id is the smallest
    document id (nulls last), and that document is kept. Texts are compared without truncation.
    Null, empty or blank text has no shingles and forms a singleton component. Rows with the same id
    but different text are separate documents; duplicate rows get identical results. Other columns
    are ignored, and empty input produces empty output.
    """
    return _flag_duplicates(docs, id_col, text_col, minhash).select(
        col("document.id").alias(id_col),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return the rows ``find_near_duplicates`` keeps, unchanged, deduplicating repeated rows."""
    return select_kept_documents(
        docs, _flag_duplicates(docs, id_col, text_col, minhash), id_col, text_col
    )


def _flag_duplicates(
    docs: DataFrame, id_col: str, text_col: str, minhash: MinHash
) -> DataFrame:
    texts = docs.select(
        document_key(id_col, text_col), col(text_col).cast("string").alias("text")
    )
    sketched = texts.withColumn("sketch", minhash.sketch(col("text")))
    sketches = materialise(
        sketched.select(generate_node_id(), "document", "sketch.*"), "sketches"
    )
    representative = F.min(struct("node", "document", "n_shingles", "signature")).alias(
        "first"
    )
    by_fingerprint = sketches.filter(col("n_shingles") > 0).groupBy("fingerprint")
    nodes = by_fingerprint.agg(representative, F.min("document").alias("keeper"))
    nodes = materialise(
        nodes.select("fingerprint", "keeper", "first.*"), "shingle-sets"
    )

    components = _find_components(nodes, texts, minhash)
    canonical_docs = with_component_min(
        nodes.select("node", "fingerprint", "keeper"), components, "keeper"
    )
    canonical_docs = materialise(canonical_docs.drop("node"), "keepers")
    result = lookup(sketches, canonical_docs, "fingerprint", spread="node", how="left")
    result = result.withColumn("keeper", coalesce("keeper", "document"))
    return result.withColumn("kept", col("document") == col("keeper"))


def _find_components(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    members = _find_shared_buckets(nodes, minhash)
    nodes = materialise(_filter_by_nodes(nodes, members), "involved")
    texts = lookup(texts, nodes.select("document", "node"), "document")
    texts = materialise(texts.select("node", "text"), "involved-texts")
    nodes = nodes.select("node", "n_shingles", "signature")

    pivot_buckets = materialise(_build_pivot_buckets(members, nodes, minhash), "stars")
    edges = _verify_candidate_pairs(
        tiles.assign_tiles(pivot_buckets, "side", _row_weight()),
        _select_cross_side_pairs,
        texts,
        minhash,
    )
    components = connected_components(edges)

    unresolved = _prune_unmatchable_members(
        _find_unresolved_members(members, components), texts, minhash
    )
    select_pairs = partial(_select_cross_component_pairs, minhash=minhash)
    tiled_signatures = tiles.assign_tiles(
        lookup(unresolved, nodes, "node"), "root", _row_weight()
    )
    edges = _verify_candidate_pairs(
        tiles.screened(tiled_signatures, select_pairs), select_pairs, texts, minhash
    )
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``node`` appears in ``nodes`` (a semi join)."""
    return lookup(df, materialise(nodes.select("node").distinct(), "nodes"), "node")


def _row_weight() -> Column:
    return 1 + floor(col("n_shingles") / _SHINGLES_PER_ROW)


def _find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of all multi-node buckets, with each bucket's smallest node as ``pivot``.

    The sample holds the smallest node ids, so it already contains the pivots of hot buckets, and
    their members don't need to be shuffled to a single partition.
    """

    def explode_bucket_keys(df: DataFrame) -> DataFrame:
        masked_index = explode(sequence(lit(0), lit(minhash.symbols - 1))).alias(
            "error_at"
        )
        key = minhash.bucket(col("signature"), col("error_at")).alias("key")
        return df.select("node", "signature", masked_index).select("node", key)

    sample = nodes.filter(col("node") < int((SAMPLE_FRACTION - 0.5) * 2**64))
    hot_keys = find_hot_keys(
        explode_bucket_keys(sample), "key", F.min("node").alias("pivot")
    )
    is_hot_key = isnotnull("crowd")
    salted_window = Window.partitionBy("key", "lane")
    members = (
        explode_bucket_keys(nodes)
        .join(hot_keys, "key", "left")
        .select("key", "node", "pivot", when(is_hot_key, col("node")).alias("lane"))
        .withColumns(
            {
                "least": F.min("node").over(salted_window),
                "size": count("*").over(salted_window),
            }
        )
        .filter(isnotnull("pivot") | (col("size") > 1))
        .select(
            col("key").alias("bucket"),
            "node",
            coalesce("pivot", "least").alias("pivot"),
        )
    )
    return materialise(members, "buckets")


def _build_pivot_buckets(
    members: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Bucket nodes by nearest pivot, with the pivot on one ``side`` and its nodes on the other."""
    pairs = (
        members.filter(col("node") != col("pivot")).select("node", "pivot").distinct()
    )
    pivots = nodes.toDF("pivot", "pivot_shingles", "pivot_signature")
    signature_pairs = lookup(
        lookup(materialise(pairs, "pivots"), pivots, "pivot", "node"), nodes, "node"
    )
    distance = minhash.distance(col("signature"), col("pivot_signature")).alias(
        "distance"
    )
    endpoints = stack(
        lit(2), lit(0), "pivot", "pivot_shingles", lit(1), "node", "n_shingles"
    )
    return (
        signature_pairs.groupBy("node", "n_shingles")
        .agg(F.min(struct(distance, "pivot", "pivot_shingles")).alias("nearest"))
        .select("node", "n_shingles", "nearest.*")
        .filter(col("distance") <= minhash.radius)
        .select(
            col("pivot").alias("bucket"), endpoints.alias("side", "node", "n_shingles")
        )
        .distinct()
        .withColumn("root", col("node"))
    )


def _select_cross_side_pairs(batch: pa.RecordBatch, pairs: tiles.Pairs) -> tiles.Pairs:
    side = batch["side"].to_numpy()
    for left, right in pairs:
        is_cross_side = side[left] != side[right]
        yield left[is_cross_side], right[is_cross_side]


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, each with its ``root``."""
    members_with_roots = with_roots(members.drop("pivot"), components)
    bucket_stats = members_with_roots.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed"),
        (count("*") > tiles.BLOCK_ROWS).alias("large"),
    )
    mixed_buckets = materialise(
        bucket_stats.filter("mixed").drop("mixed"), "mixed-buckets"
    )
    return materialise(
        lookup(members_with_roots, mixed_buckets, "bucket", spread="node"), "undecided"
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members of large buckets that provably have no match in their bucket.

    A shingle is ``private`` if no other member of any large bucket has it. It adds to the union of
    every pair but never to the intersection, and any match adds at least the bucket's minimum
    private count to the union too. This gives an upper bound on Jaccard similarity.
    """
    large_bucket_members = members.filter("large")
    if large_bucket_members.isEmpty():
        return members
    node_shingles = (
        _filter_by_nodes(texts, large_bucket_members)
        .distinct()
        .withColumn("set", minhash.shingles(col("text")))
    )
    private_counts = (
        node_shingles.select("node", F.size("set").cast("bigint"), explode_outer("set"))
        .toDF("node", "size", "shingle")
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter(col("holders") == 1)
        .groupBy("node", "size")
        .agg(count("*").alias("private"))
    )
    members_with_counts = lookup(
        large_bucket_members, materialise(private_counts, "private"), "node", how="left"
    )
    bucket_minima = members_with_counts.groupBy("bucket").agg(
        F.min(nvl("private", lit(0))).alias("fewest")
    )
    size, num_private, min_private = map(col, ["size", "private", "fewest"])
    return (
        lookup(
            members_with_counts,
            materialise(bucket_minima, "fewest-private"),
            "bucket",
            spread="node",
        )
        .filter(
            num_private.isNull()
            | minhash.reaches_threshold(size - num_private, size + min_private)
        )
        .select(members.columns)
        .union(members.filter(~col("large")))
    )


def _select_cross_component_pairs(
    batch: pa.RecordBatch, pairs: tiles.Pairs, minhash: MinHash
) -> tiles.Pairs:
    """Yield cross-component pairs within the radius, only from the first bucket they share."""
    bucket, root, size = (
        batch[name].to_numpy() for name in ("bucket", "root", "n_shingles")
    )
    signatures = minhash.as_matrix(batch["signature"])
    for left, right in pairs:
        sizes = size[left], size[right]
        passes_size_filter = minhash.reaches_threshold(
            np.minimum(*sizes), np.maximum(*sizes)
        )
        is_candidate = passes_size_filter & (root[left] != root[right])
        left = left[is_candidate]
        right = right[is_candidate]
        mismatches = signatures[left] != signatures[right]
        selected = np.flatnonzero(
            mismatches.sum(axis=1, dtype=np.int32) <= minhash.radius
        )
        selected = selected[
            minhash.meet_first_in(bucket[left[selected]], mismatches[selected])
        ]
        yield left[selected], right[selected]


def _verify_candidate_pairs(
    members: DataFrame,
    select_pairs: tiles.PairSelector,
    texts: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return edges connecting the roots of selected pairs whose shingle sets meet the threshold."""

    def verify_batch(
        batch: pa.RecordBatch, pairs: tiles.Pairs
    ) -> Iterator[pa.RecordBatch]:
        slices = slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        )
        sets = [
            shingles
            for row_slice in slices
            for shingles in shingle_sets(
                batch["text"][row_slice], minhash.shingle_words
            )
        ]
        roots = batch["root"].to_numpy()
        labels, batch_edges = roots.copy(), []
        for left, right in select_pairs(batch, pairs):
            is_cross_component = labels[left] != labels[right]
            for i, j in zip(
                left[is_cross_component].tolist(), right[is_cross_component].tolist()
            ):
                if labels[i] != labels[j] and minhash.are_similar(sets[i], sets[j]):
                    labels[labels == labels[j]] = labels[i]
                    batch_edges.append((i, j))
        if batch_edges:
            yield pa.record_batch(
                list(roots[np.transpose(batch_edges)]), ["node", "other"]
            )

    members_with_texts = members.join(
        _filter_by_nodes(texts, members).dropDuplicates(["node"]), "node"
    )
    edges = tiles.compare_in_tiles(
        members_with_texts, verify_batch, "node bigint, other bigint"
    )
    return materialise(edges, "links")
