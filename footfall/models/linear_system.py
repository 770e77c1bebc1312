"""Solve sparse linear systems: ``value(node) = constant + sum of weight * value(neighbour)``.

Each iteration uses a join and an aggregation to sum the contributions of every node's neighbours.
Three optimisations keep the iteration count low regardless of system size:

* A random walk can cycle for long only among hubs (nodes flagged ``busy``). There are at most about
  a thousand of them, so the hub-to-hub terms are solved exactly as a dense matrix.
* Long chains of non-hub nodes, such as crawler paths, are first shortened by substitution.
* Each iteration starts from the best linear combination of recent results (Anderson acceleration).

Two more reduce the cost per iteration. Leaves, the many low-degree nodes, are eliminated up front
and back-substituted once at the end, and a single row holds a node's values for all systems.
"""

from collections import deque
from collections.abc import Collection, Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    nvl,
    posexplode,
    struct,
    transform,
    when,
)

from footfall.operators.lookup import get_shuffle_partitions
from footfall.sources.files import estimate_size_bytes, write_table
from footfall.sources.scratch import (
    cached,
    create_literal_table,
    materialise,
    make_scratch_path,
)

TOLERANCE = 1e-12
SAFETY_PASSES = 1_000

_HISTORY = 6
_MAX_SUBSTITUTED_TERMS = 8
_MAX_LEAF_TERMS = 3
_BYTES_PER_TASK = 8 * 2**20

# Each hub has a slot index. A constant is a term whose neighbour is an extra slot fixed at 1.
_TERM_KEY = ["node", "slot", "neighbour", "neighbour_slot"]


def solve(
    unknowns: DataFrame, terms: DataFrame, zeroed: Sequence[Collection[str]] = ((),)
) -> DataFrame:
    """Solve for the ``value`` of each ``node`` in each ``system``.

    ``unknowns`` has node, constant and a boolean ``busy`` that flags at most about a thousand hubs.
    ``terms`` has node, neighbour and weight. All numbers must be non-negative, and the weights must
    describe a terminating random walk. System n fixes the hubs in ``zeroed[n]`` at zero.
    """
    hubs = sorted(row.node for row in unknowns.filter("busy").collect())
    terms, leaves = _eliminate_leaves(
        materialise(_assign_slots(unknowns, terms, hubs), "terms")
    )
    hub_to_hub = isnotnull("slot") & coalesce(
        col("neighbour_slot") < len(hubs), lit(False)
    )
    hub_table = (
        terms.filter(hub_to_hub).select("slot", "neighbour_slot", "weight").toArrow()
    )
    slot, neighbour_slot, weight = (column.to_numpy() for column in hub_table.columns)
    weights = np.zeros((len(hubs), len(hubs)))
    np.add.at(weights, (slot, neighbour_slot), weight)
    inverses = np.array(
        [
            _neumann_inverse(weights, [hub not in fixed for hub in hubs])
            for fixed in zeroed
        ]
    )

    hub_terms, non_hub_terms = _split_terms_by_source(terms.filter(~hub_to_hub))
    non_hub_terms = non_hub_terms.repartition(_estimate_task_count(terms), "neighbour")
    with cached(non_hub_terms.sortWithinPartitions("neighbour")) as non_hub_terms:
        hub_values, solution = _iterate(hub_terms, non_hub_terms, inverses)
    leaf_values = _compute_inflows(
        *_split_terms_by_source(leaves), hub_values, solution, len(zeroed)
    )
    values = solution.union(leaf_values.select("node", "result"))
    values = materialise(values, "values").select("node", posexplode("value"))
    return values.toDF("node", "system", "value").select("system", "node", "value")


def _estimate_task_count(terms: DataFrame) -> int:
    """Estimate the number of tasks per iteration.

    The session's shuffle partition count is sized for its input, which may be far larger.
    """
    cores = terms.sparkSession.sparkContext.defaultParallelism
    return min(
        max(estimate_size_bytes(terms) // _BYTES_PER_TASK, cores),
        get_shuffle_partitions(terms),
    )


def _split_terms_by_source(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split terms into those with hub neighbours (including constants) and non-hub neighbours."""
    return terms.filter(isnotnull("neighbour_slot")), terms.filter(
        isnull("neighbour_slot")
    )


def _assign_slots(
    unknowns: DataFrame, terms: DataFrame, busy: Sequence[str]
) -> DataFrame:
    slots = create_literal_table(
        terms.sparkSession, list(enumerate(busy)), "slot int, node string"
    )
    constants = unknowns.select("node", lit(len(busy)), "constant")
    return (
        terms.select("node", "neighbour", "weight")
        .join(broadcast(slots.toDF("neighbour_slot", "neighbour")), "neighbour", "left")
        .unionByName(
            constants.toDF("node", "neighbour_slot", "weight"), allowMissingColumns=True
        )
        .join(broadcast(slots), "node", "left")
        .select(*_TERM_KEY, "weight")
    )


def _eliminate_leaves(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Eliminate leaves by substitution, returning the reduced system and the leaf equations.

    A leaf is a non-hub node with at most ``_MAX_LEAF_TERMS`` terms and no neighbour that also meets
    these conditions.
    """
    non_hub_equations = _with_equation_size(terms.filter(isnull("slot")))
    is_short = col("size") <= _MAX_SUBSTITUTED_TERMS
    short_equations = _shortcut_chains(non_hub_equations.filter(is_short))
    candidates = short_equations.filter(col("size") <= _MAX_LEAF_TERMS)
    edges = candidates.filter(isnull("neighbour_slot"))
    edges = edges.join(
        candidates.select(col("node").alias("neighbour")), "neighbour", "left_semi"
    )
    leaves = materialise(
        candidates.join(edges.select("node"), "node", "left_anti"), "leaves"
    )
    non_leaves = (
        non_hub_equations.filter(~is_short)
        .unionByName(short_equations.join(leaves, "node", "left_anti"))
        .drop("size")
        .unionByName(terms.filter(isnotnull("slot")))
    )
    return (
        materialise(
            _substitute_terms(non_leaves, isnull("neighbour_slot"), leaves), "terms"
        ),
        leaves,
    )


def _shortcut_chains(terms: DataFrame) -> DataFrame:
    """Replace each term with weight above 0.5 by its neighbour's equation, if that is short.

    Each iteration doubles the distance such a term spans along a chain (pointer jumping).
    """
    is_dominant = isnull("neighbour_slot") & (col("weight") > 0.5)
    while True:
        short_equations = terms.filter(col("size") <= _MAX_SUBSTITUTED_TERMS)
        nodes = short_equations.select(col("node").alias("neighbour"))
        if terms.filter(is_dominant).join(nodes, "neighbour", "left_semi").isEmpty():
            return terms
        terms = _with_equation_size(
            _substitute_terms(terms, is_dominant, short_equations)
        )


def _with_equation_size(terms: DataFrame) -> DataFrame:
    """Add ``size``, the number of terms in each node's equation."""
    size = count("*").over(Window.partitionBy("node"))
    return materialise(terms.withColumn("size", size), "terms")


def _substitute_terms(
    terms: DataFrame, condition: Column, equations: DataFrame
) -> DataFrame:
    """Replace each term matching ``condition`` by its neighbour's equation, if in ``equations``."""
    substitutions = equations.select(
        "node", struct("neighbour", "neighbour_slot", "weight")
    )
    identity = struct("neighbour", "neighbour_slot", lit(1.0).alias("weight"))
    substituted = (
        terms.filter(condition)
        .join(substitutions.toDF("neighbour", "onward"), "neighbour", "left")
        .select(
            "node",
            "slot",
            col("weight").alias("share"),
            nvl("onward", identity).alias("to"),
        )
        .select("node", "slot", "share", "to.*")
    )
    return (
        terms.filter(~condition)
        .select(*_TERM_KEY, "weight")
        .union(substituted.select(*_TERM_KEY, col("share") * col("weight")))
        .groupBy(*_TERM_KEY)
        .agg(F.sum("weight").alias("weight"))
    )


def _neumann_inverse(weights: np.ndarray, free_mask: Sequence[bool]) -> np.ndarray:
    """Sum the Neumann series ``I + W + W^2 + ...`` over the nodes in ``free_mask``.

    Unlike Gaussian elimination, repeated squaring preserves exact zeros.
    """
    total = np.diag(np.array(free_mask, float))
    power = total @ weights @ total
    while power.max(initial=0) > 1e-20:
        total += power @ total
        power = power @ power
    return total


def _iterate(
    hub_terms: DataFrame, non_hub_terms: DataFrame, inverses: np.ndarray
) -> tuple[DataFrame, DataFrame]:
    """Iterate to convergence and return the slot and node values, as arrays indexed by system.

    For a non-hub node, ``guess`` estimates its value; for a hub, it estimates the inflow from
    constants and non-hub nodes.
    """
    spark = hub_terms.sparkSession
    num_systems = len(inverses)
    scratch_dir = make_scratch_path(spark, "solution")
    amplification = inverses.sum(axis=2).max(initial=1.0)
    inflow_history = deque([np.zeros(inverses.shape[:2])] * _HISTORY, _HISTORY)
    hub_values = _broadcast_hub_values(spark, inverses, inflow_history[0])
    state = None
    for iteration in range(SAFETY_PASSES):
        next_state = _sweep(hub_terms, non_hub_terms, hub_values, state, num_systems)
        # Alternate between two tables to truncate lineage while keeping disk usage bounded.
        state = write_table(next_state, f"{scratch_dir}/{iteration % 2}")
        inflows, gram, error = _measure_residuals(
            state, inverses.shape[:2], amplification
        )
        inflow_history.appendleft(inflows)
        if error <= TOLERANCE:
            hub_values = _broadcast_hub_values(spark, inverses, inflows)
            values = coalesce("value", F.slice("results", 1, num_systems))
            values = transform(values, lambda value: greatest(value, lit(0.0)))
            solution = state.join(hub_values.toDF("slot", "value"), "slot", "left")
            return hub_values, solution.select("node", values.alias("value"))

        weights = np.array(
            [
                _solve_anderson_weights(gram[system], iteration + 1)
                for system in range(num_systems)
            ]
        )
        hub_values = _broadcast_hub_values(
            spark, inverses, np.einsum("sh,hsn->sn", weights, inflow_history)
        )
        estimate = _array(
            " + ".join(
                f"{w}D * results[{n * num_systems + system}]" for n, w in enumerate(row)
            )
            for system, row in enumerate(weights.tolist())
        )
        state = state.withColumn("guess", estimate)
    raise ArithmeticError(f"The equations did not converge in {SAFETY_PASSES} passes")


def _array(expressions: Iterable[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")


def _broadcast_hub_values(
    spark: SparkSession, inverses: np.ndarray, inflows: np.ndarray
) -> DataFrame:
    values = np.pad(
        np.einsum("sij,sj->si", inverses, inflows), [(0, 0), (0, 1)], constant_values=1
    )
    rows = list(enumerate(values.T.tolist()))
    return broadcast(
        create_literal_table(spark, rows, "neighbour_slot int, value array<double>")
    )


def _compute_inflows(
    hub_terms: DataFrame,
    non_hub_terms: DataFrame,
    hub_values: DataFrame,
    values: DataFrame | None,
    num_systems: int,
) -> DataFrame:
    """Compute each node's ``result`` in each system from the slot and non-hub node values."""
    terms = hub_terms.join(hub_values, "neighbour_slot")
    if values is not None:
        terms = terms.unionByName(
            non_hub_terms.join(values.toDF("neighbour", "value"), "neighbour")
        )
    result = _array(f"sum(weight * value[{system}])" for system in range(num_systems))
    return terms.groupBy("node").agg(
        F.max("slot").alias("slot"), result.alias("result")
    )


def _sweep(
    hub_terms: DataFrame,
    non_hub_terms: DataFrame,
    hub_values: DataFrame,
    state: DataFrame | None,
    num_systems: int,
) -> DataFrame:
    """Run one iteration and return each node's recent ``results`` and residuals (``misses``).

    Both arrays are ordered by iteration, newest first, and then by system.
    """
    estimates = None if state is None else state.select("node", "guess")
    inflows = _compute_inflows(
        hub_terms, non_hub_terms, hub_values, estimates, num_systems
    )
    if state is None:
        zeros = array_repeat(lit(0.0), _HISTORY * num_systems)
        inflows = inflows.withColumns(
            {"guess": zeros, "results": zeros, "misses": zeros}
        )
    else:
        inflows = inflows.join(state.drop("slot"), "node")
    residual = _array(
        f"result[{system}] - guess[{system}]" for system in range(num_systems)
    )
    history_cols = [
        F.slice(concat(latest, name), 1, _HISTORY * num_systems).alias(name)
        for name, latest in {"results": col("result"), "misses": residual}.items()
    ]
    return inflows.select("node", "slot", *history_cols)


def _measure_residuals(
    state: DataFrame, shape: tuple[int, int], amplification: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the hub inflows, each system's Gram matrix of residuals, and the largest residual.

    Residuals are relative, with a floor on the denominator so that small results are not held to
    unnecessary precision.
    """
    num_systems = shape[0]
    min_scale = when(isnull("slot"), 1.0).otherwise(1 / amplification)
    latest_results = posexplode(F.slice("results", 1, num_systems)).alias(
        "system", "result"
    )
    residuals = [
        f"misses[{n * num_systems} + system] / scale AS miss_{n}"
        for n in range(_HISTORY)
    ]
    scaled = (
        state.select("slot", "misses", latest_results)
        .withColumn("scale", greatest(F.abs("result"), min_scale))
        .selectExpr("system", "slot", "result", *residuals)
    )
    products = _array(
        f"sum(miss_{i} * miss_{j})" for i, j in np.ndindex(_HISTORY, _HISTORY)
    )
    stats = scaled.groupBy("system", "slot").agg(
        F.sum("result"), products, F.max(F.abs("miss_0"))
    )
    inflows = np.zeros(shape)
    gram = np.zeros((shape[0], _HISTORY, _HISTORY))
    error = 0.0
    for system, slot, result, partial_gram, max_residual in stats.collect():
        gram[system] += np.reshape(partial_gram, (_HISTORY, _HISTORY))
        error = max(error, max_residual)
        if slot is not None:
            inflows[system, slot] = result
    return inflows, gram, error


def _solve_anderson_weights(gram: np.ndarray, iterations: int) -> np.ndarray:
    """Return weights for the recent results that sum to 1 and minimise the combined residual."""
    mixing_weights = np.eye(_HISTORY)[0]
    norms = np.sqrt(np.diag(gram)[:iterations])
    if norms.all():
        cosines = gram[:iterations, :iterations] / np.outer(norms, norms)
        weights = (
            np.linalg.solve(cosines + 1e-10 * np.eye(len(norms)), 1 / norms) / norms
        )
        mixing_weights[:iterations] = weights / weights.sum()
    return mixing_weights
