"""Skew-resistant window operations that avoid sorting a whole session in one task.

A window partitioned by session id would send a monitoring bot's millions of views to one task.
Instead, long sessions are split into consecutive chunks (the ``piece`` column) at sampled split
points. Windows run per chunk, and any state needed from later chunks is passed in as one extra
row. Sampling affects only how work is distributed; any choice of split points gives the same result.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from footfall.columns import CREATED_AT, SESSION_ID, VIEW_ID
from footfall.sources.scratch import materialise

CHUNK_ROWS = 10_000
MAX_SPLIT_POINTS = 50_000

_SAMPLES_PER_CHUNK = 8


class SessionSplitPoints:
    """Split points that divide long sessions into chunks. Construction counts and samples the rows.

    ``order_by`` lists the id or timestamp columns that order a session. Only these sort keys are
    broadcast; other columns, such as arbitrarily long URLs, stay in a materialised table. Chunks
    have about ``piece_rows`` rows, or more if that would need over ``MAX_SPLIT_POINTS`` split
    points. Chunk 0 starts at the beginning of a session, and chunk n at its n-th split point.
    """

    def __init__(
        self, rows: DataFrame, order_by: Sequence[str], piece_rows: int = CHUNK_ROWS
    ) -> None:
        self._order = order_by
        fraction = _SAMPLES_PER_CHUNK / max(piece_rows, rows.count() / MAX_SPLIT_POINTS)
        position = row_number().over(Window.partitionBy(SESSION_ID).orderBy(*order_by))
        split_rows = (
            rows.sample(min(1.0, fraction), seed=0)
            .withColumn("starts_piece", position % _SAMPLES_PER_CHUNK == 0)
            .filter("starts_piece")
            .dropDuplicates([SESSION_ID, *order_by])
            .limit(2 * MAX_SPLIT_POINTS)
            .select(*rows.columns, position.alias("piece"))
        )
        self._rows = materialise(split_rows, "cuts")
        sorted_keys = sort_array(collect_list(struct(*order_by)))
        split_points = self._rows.groupBy(SESSION_ID).agg(sorted_keys.alias("cuts"))
        arrow_table = split_points.toArrow()
        self._most_cuts = pc.max(pc.list_value_length(arrow_table["cuts"])).as_py() or 0
        self._cuts = rows.sparkSession.createDataFrame(arrow_table, split_points.schema)

    def rows(self) -> DataFrame:
        """Return one row per split point, with all its columns and the chunk it starts (``piece``)."""
        return self._rows

    def locate(self, rows: DataFrame) -> DataFrame:
        """Assign each row a chunk (``piece``) by binary search and flag split points (``is_cut``)."""
        sort_key = struct(*self._order)
        chunk = col("piece")
        chunked = rows.join(broadcast(self._cuts), SESSION_ID, "left")
        chunked = chunked.withColumn("piece", lit(0))
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_chunk = chunk + 2**bit
            at_or_after_split = try_element_at("cuts", candidate_chunk) <= sort_key
            chunked = chunked.withColumn(
                "piece", when(at_or_after_split, candidate_chunk).otherwise(chunk)
            )
        is_split_point = (chunk > 0) & (get("cuts", chunk - 1) == sort_key)
        # A generator blocks predicate pushdown, which would copy the search expression per branch.
        pushdown_barrier = inline(array(struct(chunk, is_split_point.alias("is_cut"))))
        return chunked.select(*rows.columns, pushdown_barrier)


def with_next_view(
    views: DataFrame, order_by: Sequence[str], piece_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Deduplicate views and add every column of the session's next view as ``next_<column>``.

    ``order_by`` must end with the view id. The added columns are null for a session's last view.
    Views are shuffled once. Duplicates sort next to each other and are dropped after the window;
    a heavily duplicated view becomes a split point and is replaced by a single row.
    """
    columns = [
        *order_by,
        *(name for name in views.columns if name not in (SESSION_ID, *order_by)),
    ]
    views = views.select(SESSION_ID, *columns)
    split_points = SessionSplitPoints(views, order_by, piece_rows)

    non_split_views = split_points.locate(views).filter(~col("is_cut")).drop("is_cut")
    chunked_views = non_split_views.unionByName(split_points.rows()).withColumn(
        "is_member", lit(True)
    )
    lookahead = split_points.rows().withColumns(
        {"piece": col("piece") - 1, "is_member": lit(False)}
    )

    chunk_window = Window.partitionBy(SESSION_ID, "piece").orderBy(*order_by)
    return (
        chunked_views.unionByName(lookahead)
        .withColumns(
            {f"next_{name}": lead(name).over(chunk_window) for name in columns}
        )
        .filter(col("is_member") & ~col(VIEW_ID).eqNullSafe(col(f"next_{VIEW_ID}")))
        .drop("piece", "is_member")
    )


def with_positions(
    rows: DataFrame, order_by: Sequence[str], piece_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add each row's 1-based ``position`` in its session. ``order_by`` must not produce ties."""
    chunked = SessionSplitPoints(
        rows.select(SESSION_ID, *order_by), order_by, piece_rows
    ).locate(rows)
    offset = F.sum("count").over(Window.partitionBy(SESSION_ID).orderBy("piece")) - col(
        "count"
    )
    chunk_offsets = (
        chunked.groupBy(SESSION_ID, "piece").count().withColumn("earlier", offset)
    )
    position_in_chunk = row_number().over(
        Window.partitionBy(SESSION_ID, "piece").orderBy(*order_by)
    )
    position = (col("earlier") + position_in_chunk).alias("position")
    return chunked.join(chunk_offsets, [SESSION_ID, "piece"]).select(
        *rows.columns, position
    )


def with_reverse_cumulative_sums(
    events: DataFrame, amounts: DataFrame, split_points: SessionSplitPoints
) -> DataFrame:
    """Add to each event the sums of its session's amounts at or after the event's timestamp.

    Both inputs have a session id and a timestamp; the other columns of ``amounts`` are summed.
    ``split_points`` must be ordered by timestamp. A running sum avoids joining events to amounts.
    """
    sum_columns = [
        name for name in amounts.columns if name not in (SESSION_ID, CREATED_AT)
    ]
    amounts = split_points.locate(amounts).drop("is_cut")

    chunk_totals = (
        amounts.filter(col("piece") > 0)
        .groupBy(SESSION_ID, "piece")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    reverse_session_window = Window.partitionBy(SESSION_ID).orderBy(desc("piece"))
    later_chunk_totals = (
        split_points.rows()
        .join(chunk_totals, [SESSION_ID, "piece"], "left")
        .withColumns(
            {name: F.sum(name).over(reverse_session_window) for name in sum_columns}
        )
        .withColumn("piece", col("piece") - 1)
    )

    reverse_chunk_window = (
        Window.partitionBy(SESSION_ID, "piece")
        .orderBy(desc(CREATED_AT), asc_nulls_first("is_moment"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sums = {
        name: coalesce(F.sum(name).over(reverse_chunk_window), lit(0))
        for name in sum_columns
    }
    return (
        split_points.locate(events)
        .withColumn("is_moment", lit(True))
        .unionByName(amounts.unionByName(later_chunk_totals), allowMissingColumns=True)
        .withColumns(cumulative_sums)
        .filter("is_moment")
        .select(*events.columns, *sum_columns)
    )
