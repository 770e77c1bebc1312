"""Reading less of a large table when only rows with certain ids or dates can matter.

Ids roughly rise with time, so the rows that belong to one month's sessions, or to one batch of a
stream, lie in a few ranges. A range filter lets Parquet skip data, and drops most of the rest
before any shuffle. It keeps every row that could match, so it never changes a result.
"""

import heapq
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    floor,
    greatest,
    lit,
    log2,
    min_by,
    percentile_approx,
    pmod,
    shiftright,
    to_date,
    xxhash64,
)

from footfall.sources.files import estimate_size_bytes
from footfall.sources.scratch import cached

# Below this size, scanning a table costs less than working out which parts of it to skip.
PRUNE_ABOVE_BYTES = 128 * 2**20

MAX_RANGES = 12

# Ids are gathered in short runs, which are binned by the leading bits of their distance from the
# median run. So bins are finest where most ids are, and number under half a million in any case.
_RUN_BITS = 4
_LEADING_BITS = 13

# The median is that of so many runs, drawn by hash so that a frequent id counts only once.
_SAMPLED_RUNS = 1_024


def build_pruning_filter(values: DataFrame, table: DataFrame) -> Column:
    """A filter for the table that keeps the values of a single column, and little else.

    For a large table, this runs a job over the values. For a small one it keeps everything.
    """
    return (
        covering_ranges(values)
        if estimate_size_bytes(table) > PRUNE_ABOVE_BYTES
        else lit(True)
    )


def covering_ranges(values: DataFrame) -> Column:
    """A few ranges that cover a single column of ids, dates or times. Other types pass whole.

    The widest gaps are left out, so that a straggler, such as a monitor's old id among recent ones,
    doesn't bring in everything between.
    """
    ((name, data_type),) = values.dtypes
    if data_type not in ("bigint", "date", "timestamp_ntz"):
        return lit(True)
    if data_type == "bigint":
        found = _collect_id_bins(values, name)
    else:
        found = values.groupBy(to_date(name)).agg(F.min(name), F.max(name)).collect()

    bins = sorted((low, high) for _, low, high in found if low is not None)
    gaps = {index: bins[index][0] - bins[index - 1][1] for index in range(1, len(bins))}
    edges = sorted({0, *heapq.nlargest(MAX_RANGES - 1, gaps, key=gaps.get), len(bins)})
    ranges = [
        f"`{name}` BETWEEN '{bins[first][0]}'::{data_type} AND '{bins[end - 1][1]}'::{data_type}"
        for first, end in pairwise(edges)
    ]
    if len(bins) < len(found):
        ranges.append(f"`{name}` IS NULL")
    return expr(" OR ".join(ranges) or "false")


def _collect_id_bins(values: DataFrame, name: str) -> list[Row]:
    with cached(values.withColumn("run", shiftright(name, _RUN_BITS))) as ids:
        code = xxhash64("run")
        drawn = ids.groupBy(pmod(code, _SAMPLED_RUNS)).agg(
            min_by("run", code).alias("run")
        )
        median = drawn.agg(percentile_approx("run", 0.5, 100)).scalar()
        bins = ids.withColumn("offset", col("run") - median).groupBy(
            _truncate_to_leading_bits(col("offset"))
        )
        return bins.agg(F.min(name), F.max(name)).collect()


def _truncate_to_leading_bits(number: Column) -> Column:
    length = floor(log2(F.abs(number.cast("double")) + 1)).cast("int") + 1
    cleared = greatest(length - _LEADING_BITS, lit(0))
    return call_function(
        "shiftleft", call_function("shiftright", number, cleared), cleared
    )
