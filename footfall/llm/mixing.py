"""Mixing sources to target weights by entropy balancing, in built-in functions only.

Of all document rates that give each source its target of words, entropy balancing (Hainmueller,
2012) takes those closest in relative entropy to reading every document once. They are
``min(max_copies, exp(tilt * size))``, where a source's tilt is its constraint's multiplier in the
convex dual. Newton's method finds the tilts, and the rates are then rounded into whole copies.
Sources stay in tables throughout, so there may be any number of them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from footfall.llm.tables import numbered
from footfall.operators.lookup import lookup, get_shuffle_partitions
from footfall.sources.scratch import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Newton's method stops when every source is within this many words, or this share, of its target.
_TOLERANCE_WORDS = 0.25
_RELATIVE_TOLERANCE = 1e-9
_SAFETY_STEPS = 200

# A tilt at which every document with words has a rate of exactly zero.
_ZERO_RATE_TILT = -1000.0


@dataclass(frozen=True)
class MixtureConfig:
    """A mix of ``scale`` times the corpus's words, with at most ``max_copies`` of a document."""

    scale: float = 1.0
    max_copies: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_copies < 1:
            raise ValueError(
                "scale must not be negative, and max_copies must be at least 1"
            )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """A ``weight`` per source: the cycle, repeated over sources by code point, with null last."""
    source = col(source_col)
    sources, _ = numbered(docs.select(source).distinct(), source.isNull(), source)
    weight = lit([float(each) for each in cycle])[
        (col("number") % len(cycle)).cast("int")
    ]
    return sources.select("row.*", weight.alias("weight"))


def plan_copies(
    docs: DataFrame, weights: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Per input row: its id, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    ``weights`` has the source column and ``weight``; a source that it lacks weighs nothing. Sources
    share the words by weight. What one cannot supply within ``max_copies`` goes to the others. Each
    source's copies miss its target by at most half of one document, with all its repeats.

    Null is a source of its own. A null, empty or blank text has size 0 and one copy. Repeated rows
    count each time and get equal copies. The draw depends on the seed, id (null too) and whole
    text, never on row order. Other columns are ignored, and no rows give no rows.
    """
    sized = materialise(
        _with_size_and_draw(docs, col(mixture.id_col), mixture), "sizes"
    )
    planned = _with_copies(sized, _fit(sized, weights, mixture), mixture)
    measures = ["size", "source_size", "target", "rate", "copies"]
    return planned.select(col("row").alias(mixture.id_col), *measures)


def mix_sources(
    docs: DataFrame, weights: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """The rows, unchanged, each as many times as ``plan_copies`` says."""
    sized = _with_size_and_draw(docs, struct("*"), mixture)
    sources = _fit(materialise(sized.drop("row"), "sizes"), weights, mixture)
    copies = explode(array_repeat(lit(0), col("copies")))
    return _with_copies(sized, sources, mixture).select("row", copies).select("row.*")


def _with_size_and_draw(
    docs: DataFrame, row: Column, mixture: MixtureConfig
) -> DataFrame:
    lot = xxhash64(lit(mixture.seed), mixture.id_col, mixture.text_col)
    words = coalesce(regexp_count(mixture.text_col, lit(WORD_PATTERN)), lit(0))
    return docs.select(
        row.alias("row"),
        _source_join_key(mixture),
        words.cast("bigint").alias("size"),
        ((shiftrightunsigned(lot, 12) + 0.5) / 2.0**52).alias("draw"),
    )


def _source_join_key(mixture: MixtureConfig) -> Column:
    """The source in a struct, so that null joins with null."""
    return struct(col(mixture.source_col).alias("name")).alias("source")


def _fit(sized: DataFrame, weights: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Per source, all that decides the copies of its documents."""
    histogram = sized.groupBy("source", "size").agg(F.sum("size").alias("words"))
    histogram = materialise(histogram, "size-histogram")
    totals = histogram.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        _exact_sum(col("words").cast("double") * col("size")).alias("curvature"),
    )
    given = weights.groupBy(_source_join_key(mixture)).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    weighted = totals.join(given, "source", "left").withColumn("weight", weight)
    targets = _with_targets(materialise(weighted, "sources"), mixture)
    tilts = _solve_tilts(histogram, targets, mixture.max_copies)
    return materialise(
        tilts.join(_compute_cutoffs(sized, tilts, mixture), "source", "left"), "mixture"
    )


def _exact_sum(value: Column) -> Column:
    """A sum in fixed point, which unlike one of doubles doesn't depend on the order of rows."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")


def _with_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Raise the words per unit of weight until sources that aren't full take up the rest."""
    supply = col("source_size") * mixture.max_copies
    level = 0.0
    while True:
        full = col("weight") * level >= supply
        total, supplied, free_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(full, supply).otherwise(0)),
            _exact_sum(when(~full, col("weight"))),
        ).first()
        raised = (
            (mixture.scale * total - supplied) / free_weight if free_weight else level
        )
        if raised <= level:
            target = least(col("weight") * level, supply.cast("double"))
            return sources.withColumn("target", target)
        level = raised


def _rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    return when(exponent < math.log(max_copies), exp(exponent)).otherwise(
        float(max_copies)
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Newton's method on the dual. Each step sums its gradient and curvature over the histogram.

    A document belongs to one source, so the Hessian is diagonal. A step that would leave the
    interval known to hold the solution bisects that interval instead.
    """
    target, size, tilt, gap = (
        col(name) for name in ("target", "source_size", "tilt", "gap")
    )
    log_ratio = log(try_divide(target, size))
    start = (
        when(target <= 0, _ZERO_RATE_TILT)
        .when(target >= size * max_copies, math.log(max_copies))
        .otherwise(log_ratio * size / col("curvature"))
    )
    fixed = ["source", "source_size", "target"]
    state = sources.select(
        *fixed,
        start.alias("tilt"),
        least(log_ratio, lit(0.0)).alias("low"),
        greatest(log_ratio, lit(0.0)).alias("high"),
    )

    taken = col("words") * _rate(max_copies)
    slope = when(_rate(max_copies) < max_copies, taken * col("size"))
    solved = F.abs(gap) <= greatest(lit(_TOLERANCE_WORDS), target * _RELATIVE_TOLERANCE)
    low = when(gap < 0, tilt).otherwise(col("low"))
    high = when(gap > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(gap, col("curvature"))
    stepped = (
        when(solved, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(_SAFETY_STEPS):
        cells = lookup(histogram, state, "source", spread="size").groupBy(
            *state.columns
        )
        sums = cells.agg(
            (_exact_sum(taken) - target).alias("gap"),
            _exact_sum(slope).alias("curvature"),
        )
        sums = materialise(sums, "tilts")
        if sums.filter(~solved).isEmpty():
            return sums.select(*fixed, "tilt")
        state = sums.select(
            *fixed, stepped.alias("tilt"), low.alias("low"), high.alias("high")
        )
    raise ArithmeticError("Entropy balancing did not converge")


def _with_rates(
    sized: DataFrame, sources: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Add the ``rate`` and, if it isn't whole, a ``turn`` between 0 and 1 for rounding it up.

    Turns are the ranks of Pareto sampling (Rosén, 1997): served in that order, a document is
    rounded up with a chance close to the fraction in its rate.
    """
    fraction, draw = col("rate") % 1, col("draw")
    against = draw * (1 - fraction)
    return (
        lookup(sized, sources, "source", spread="draw")
        .withColumn("rate", _rate(mixture.max_copies))
        .withColumn(
            "turn", when(fraction > 0, against / (against + fraction * (1 - draw)))
        )
    )


def _compute_cutoffs(
    sized: DataFrame, tilts: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Per source, the ``cutoff``: the last turn to round up so that it ends nearest its target.

    Turns are first summed in bands. Only the band in which a source reaches its target is sorted.
    """
    band = floor(col("turn") * get_shuffle_partitions(sized)).alias("band")
    rated = _with_rates(sized, tilts, mixture).withColumn(
        "cell", struct("source", band)
    )
    bands = rated.groupBy("cell", "target").agg(
        F.sum(floor("rate") * col("size")).alias("certain"),
        F.sum(when(isnotnull("turn"), col("size"))).alias("words"),
        F.max("turn").alias("last_turn"),
    )
    source = Window.partitionBy("cell.source")
    in_order = source.orderBy("cell.band")
    served = (
        F.sum("certain").over(source) + F.sum("words").over(in_order) - col("words")
    )
    owing = bands.select(
        "cell",
        (col("target") - served).alias("owed"),
        lag("last_turn").over(in_order).alias("earlier_turn"),
    ).filter(col("owed") > 0)
    final = owing.groupBy("cell.source").agg(
        F.max(struct(*owing.columns)).alias("final")
    )
    final = materialise(final.select("final.*"), "final-bands")

    running = F.sum("words").over(Window.partitionBy("source").orderBy("turn"))
    brings_nearer = running - col("words") / 2 <= col("owed")
    reached = when(brings_nearer, col("turn")).otherwise(col("earlier_turn"))
    return (
        lookup(rated, final, "cell", spread="draw")
        .groupBy("source", "owed", "earlier_turn", "turn")
        .agg(F.sum("size").alias("words"))
        .withColumn("reached", reached)
        .groupBy("source")
        .agg(F.max("reached").alias("cutoff"))
    )


def _with_copies(
    sized: DataFrame, sources: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    rounded_up = when(col("turn") <= col("cutoff"), 1).otherwise(0)
    copies = (floor("rate") + rounded_up).cast("int")
    return _with_rates(sized, sources, mixture).withColumn("copies", copies)
