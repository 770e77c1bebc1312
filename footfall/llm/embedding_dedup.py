"""Near-duplicate embeddings: learned binary codes, multi-index Hamming search and exact reranking.

Each substring of a code is the key for one hash table. Larger datasets need more tables and thus
longer codes, but each table entry stores only a fixed-size prefix. Full codes are joined in only
for candidates that pass the prefix filter, and vectors only for Hamming neighbours. To avoid double
counting, a pair is evaluated only in the first table where it collides. Tasks emit link counts and
spanning edges instead of the full list of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    reverse,
    sequence,
    size,
    when,
    xxhash64,
)

from footfall.llm.batches import build_binary_column, flatten_binary_column
from footfall.llm.components import (
    connected_components,
    generate_node_id,
    contract_to_stars,
    with_component_min,
)
from footfall.llm.quantiser import (
    PREFIX_BITS,
    Quantiser,
    fit_quantiser,
    rescale_vectors,
)
from footfall.llm.tables import prefilter_by_hash
from footfall.llm.tiles import (
    Pairs,
    PairSelector,
    compare_in_tiles,
    screened,
    assign_tiles,
)
from footfall.operators.lookup import lookup
from footfall.sources.scratch import materialise

_SUBSTRING_DTYPE = np.dtype("<u4")
_COMPONENTS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class CosineSearch:
    """Settings for linking vectors with a cosine similarity of at least ``threshold``.

    The index is fitted on at most ``sample_rows`` vectors and sized to reach the target ``recall``
    for pairs exactly at the threshold. Recall is higher for more similar pairs.
    """

    threshold: float = 0.95
    recall: float = 0.999
    sample_rows: int = 8_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall <= 1 and self.sample_rows > 0
        ):
            raise ValueError(
                "threshold and recall must lie in (0, 1], and the sample needs rows"
            )


def find_near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    search: CosineSearch = CosineSearch(),
) -> DataFrame:
    """Find near-duplicates, returning each row's ID, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other directly linked rows, including identical vectors and duplicate
    rows. Every link is verified in double precision. ``component_id`` is the smallest ID in the
    component (null only if all its IDs are null), and rows with that ID are kept. Null, empty and
    zero vectors never match, nor do vectors with null or non-finite elements. Vectors of different
    lengths never match each other. Other columns are ignored. Empty input returns an empty result.
    """
    inputs = vectors.select(col(id_col).alias("id"), col(vector_col).alias("vector"))
    fingerprinted = inputs.withColumn("fingerprint", _fingerprint(col("vector")))
    by_fingerprint = fingerprinted.filter(isnotnull("fingerprint")).groupBy(
        "fingerprint"
    )
    nodes = by_fingerprint.agg(
        F.min("id").alias("least"),
        count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    nodes = materialise(nodes.select(generate_node_id(), "*"), "vectors")

    matches = _find_similarity_links(nodes, search)
    edges = matches.filter(col("node") != col("other")).select("node", "other")
    labelled = with_component_min(
        nodes.drop("vector"), connected_components(edges), "least"
    )
    linked = labelled.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    link_count = (coalesce("links", lit(0)) + col("copies") - 1).alias("links")
    linked = materialise(
        linked.select("fingerprint", "least", link_count).filter("links > 0"), "linked"
    )

    joined = lookup(
        fingerprinted.drop("vector"), linked, "fingerprint", spread="id", how="left"
    )
    component_id = coalesce("least", "id")
    return joined.select(
        col("id").alias(id_col),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null unless it is finite and non-zero."""
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    hashes = xxhash64(vector), xxhash64(size(vector), reverse(vector))
    return when(is_valid, array(*hashes))


def _find_similarity_links(nodes: DataFrame, search: CosineSearch) -> DataFrame:
    """Return ``node``-``other`` edges, including self-loops, with partial ``links`` counts."""
    dim_counts = nodes.groupBy(size("vector").alias("length")).count()
    most_common = dim_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return nodes.select(
            "node", col("node").alias("other"), col("copies").alias("links")
        )
    same_dim_nodes = nodes.filter(size("vector") == most_common.length)
    prefiltered = prefilter_by_hash(
        same_dim_nodes, col("fingerprint")[0], search.sample_rows
    )
    sample = (
        prefiltered.orderBy("fingerprint")
        .limit(search.sample_rows)
        .select("vector")
        .toArrow()
    )
    ((_, matrix),) = _group_by_length(sample["vector"].combine_chunks())
    quantiser = fit_quantiser(
        matrix, nodes.count(), search.threshold, search.recall, search.seed
    )

    encoded = nodes.withColumn("coded", _encode_vector(col("vector"), quantiser))
    codes = materialise(encoded.select("node", "coded.*"), "codes")
    prefix_filter = partial(_filter_by_prefix_distance, radius=quantiser.prefix_radius)
    tiles = screened(
        assign_tiles(_build_index_entries(codes, quantiser.tables)), prefix_filter
    )
    hamming_filter = partial(_hamming_neighbours, radius=quantiser.radius)
    tiles = screened(tiles.join(codes, "node").drop("prefix"), hamming_filter)
    tiles = tiles.join(nodes.select("node", "copies", "vector"), "node")
    return materialise(_rerank(tiles, hamming_filter, search.threshold), "links")


def _group_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length, yielding each group's row indices and float64 matrix."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(
            -1, length
        )


def _encode_vector(vector: Column, quantiser: Quantiser) -> Column:
    @arrow_udf("code binary, prefix binary")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = np.empty((len(vectors), quantiser.tables), _SUBSTRING_DTYPE)
        prefixes = np.empty((len(vectors), PREFIX_BITS // 8), np.uint8)
        for rows, matrix in _group_by_length(vectors):
            codes[rows], prefixes[rows] = quantiser.encode(rescale_vectors(matrix))
        fields = {"code": _as_binary(codes), "prefix": _as_binary(prefixes)}
        return pa.record_batch(fields).to_struct_array()

    return encode(vector)


def _as_binary(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return build_binary_column(matrix.ravel(), offsets).cast(pa.binary())


def _filter_by_prefix_distance(
    batch: pa.RecordBatch, pairs: Pairs, radius: int
) -> Pairs:
    words = (
        flatten_binary_column(batch["prefix"])[0]
        .view(np.uint64)
        .reshape(batch.num_rows, -1)
        .T
    )
    for left, right in pairs:
        within_radius = (
            sum(np.bitwise_count(word[left] ^ word[right]) for word in words) <= radius
        )
        yield left[within_radius], right[within_radius]


def _hamming_neighbours(batch: pa.RecordBatch, pairs: Pairs, radius: int) -> Pairs:
    """Yield pairs within the Hamming radius that do not collide in an earlier table."""
    codes = (
        flatten_binary_column(batch["code"])[0]
        .view(_SUBSTRING_DTYPE)
        .reshape(batch.num_rows, -1)
    )
    table_ids = batch["table"].to_numpy()
    for left, right in pairs:
        distances = np.bitwise_count(codes[left] ^ codes[right])
        match_idx = np.flatnonzero(distances.sum(axis=1, dtype=np.int32) <= radius)
        match_idx = match_idx[
            distances[match_idx].argmin(axis=1) == table_ids[left[match_idx]]
        ]
        yield left[match_idx], right[match_idx]


def _build_index_entries(codes: DataFrame, num_tables: int) -> DataFrame:
    entries = codes.withColumn("table", explode(sequence(lit(0), lit(num_tables - 1))))
    substring = F.substring(
        "code", col("table") * _SUBSTRING_DTYPE.itemsize + 1, _SUBSTRING_DTYPE.itemsize
    )
    return entries.withColumn("bucket", xxhash64("table", substring)).drop("code")


def _rerank(tiles: DataFrame, pair_filter: PairSelector, threshold: float) -> DataFrame:
    def compare(batch: pa.RecordBatch, pairs: Pairs) -> Iterator[pa.RecordBatch]:
        node_ids = batch["node"].to_numpy()
        row_counts = batch["copies"].to_numpy()
        vectors = _VectorBatch(batch["vector"])
        link_counts = np.zeros(len(node_ids), np.int64)
        parent = np.arange(len(node_ids))
        for left, right in pair_filter(batch, pairs):
            is_match = vectors.cosines(left, right) >= threshold
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, left, row_counts[right])
            np.add.at(link_counts, right, row_counts[left])
            merged, roots = contract_to_stars(parent[left], parent[right])
            parent[merged] = roots
            parent = parent[parent]
        result = pa.record_batch(
            {"node": node_ids, "other": node_ids[parent], "links": link_counts}
        )
        yield result.filter(link_counts > 0)

    return compare_in_tiles(tiles, compare, "node bigint, other bigint, links bigint")


class _VectorBatch:
    """A batch of vectors that may differ in length."""

    def __init__(self, column: pa.Array) -> None:
        self._matrices = []
        self._matrix_of, self._row_in_matrix = np.zeros((2, len(column)), np.intp)
        self._norms = np.zeros(len(column))
        for matrix_idx, (rows, matrix) in enumerate(_group_by_length(column)):
            self._matrices.append(rescale_vectors(matrix))
            self._matrix_of[rows], self._row_in_matrix[rows] = matrix_idx, np.arange(
                len(rows)
            )
            self._norms[rows] = np.linalg.norm(self._matrices[-1], axis=1)

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's cosine similarity, or zero if the vectors differ in length."""
        dot_products = np.zeros(len(left))
        for matrix_idx, matrix in enumerate(self._matrices):
            in_matrix = self._matrix_of == matrix_idx
            pairs = np.flatnonzero(in_matrix[left] & in_matrix[right])
            num_chunks = len(pairs) * matrix.shape[1] // _COMPONENTS_PER_CHUNK + 1
            for chunk in np.array_split(pairs, num_chunks):
                first, second = (
                    matrix[self._row_in_matrix[side[chunk]]] for side in (left, right)
                )
                dot_products[chunk] = np.einsum("ij,ij->i", first, second)
        return dot_products / (self._norms[left] * self._norms[right])
