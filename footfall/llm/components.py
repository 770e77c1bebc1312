"""Distributed connected components on DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    monotonically_increasing_id,
    xxhash64,
)

from footfall.operators.lookup import lookup
from footfall.sources.scratch import materialise


def generate_node_id() -> Column:
    """Generate a unique, uniformly distributed 64-bit ``node`` ID for each row.

    Materialise the rows before using the IDs. Hashing a single 64-bit integer is bijective, so the
    IDs cannot collide.
    """
    return xxhash64(monotonically_increasing_id()).alias("node")


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list that links each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` and its ``root``, given a two-column edge list.

    The root is the smallest node in the component. Edges are merged until every node has one
    parent, then pointer jumping resolves parents to roots. With randomly ordered IDs, such as those
    from ``generate_node_id``, both phases take O(log n) iterations for a component of n nodes.
    """
    endpoint_cols = edges.columns
    forest = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    forest = _merge_in_batches(forest)
    while True:
        by_node = forest.repartition("node").sortWithinPartitions("node")
        forest = materialise(_merge_in_batches(by_node), "forest")
        if forest.filter("unsettled").isEmpty():
            break
    while True:
        parents = forest.select(col("node").alias("root"), col("root").alias("above"))
        next_forest = lookup(forest, parents, "root", spread="node", how="left").select(
            "node",
            coalesce("above", "root").alias("root"),
            isnotnull("above").alias("unsettled"),
        )
        forest = materialise(next_forest, "forest")
        if forest.filter("unsettled").isEmpty():
            return forest.drop("unsettled")


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``. The number of rows per node must be bounded."""
    joined = lookup(df, components, "node", how="left")
    return joined.withColumn("root", coalesce("root", "node"))


def with_component_min(
    nodes: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum over the connected component of each ``node``."""
    nodes_with_roots = with_roots(nodes, components)
    stats = nodes_with_roots.groupBy("root").agg(
        F.min(column).alias("minimum"), count("*").alias("size")
    )
    stats = materialise(stats.filter(col("size") > 1), "components")
    joined = lookup(nodes_with_roots, stats, "root", spread="node", how="left")
    return joined.withColumn(column, coalesce("minimum", column)).select(nodes.columns)


def _merge_in_batches(forest: DataFrame) -> DataFrame:
    """Contract each batch of edges to stars, so even high-degree nodes have one parent per batch.

    When edges are sorted by node, ``unsettled`` flags batches in which a node had multiple parents.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_node = np.empty(0, np.int64)
        for batch in batches:
            children = batch["node"].to_numpy()
            node_ids = np.concatenate([previous_node, children])
            previous_node = node_ids[-1:]
            nodes, roots = contract_to_stars(children, batch["root"].to_numpy())
            needs_merge = np.full(len(nodes), (node_ids[1:] == node_ids[:-1]).any())
            yield pa.record_batch(
                {"node": nodes, "root": roots, "unsettled": needs_merge}
            )

    schema = "node bigint, root bigint, unsettled boolean"
    return forest.select("node", "root").mapInArrow(merge, schema)
