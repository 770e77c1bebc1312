"""Top-N rows and exact percentiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from footfall.functions.base import ColumnOrName


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered by ``rank_no``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)


def compute_exact_percentiles(
    df: DataFrame, by: Sequence[str], value_column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's ``size`` and the named percentiles, using the nearest-rank method.

    Only a histogram is sorted. This suits values such as whole seconds, whose cardinality is
    bounded regardless of the row count.
    """
    group_window = Window.partitionBy(*by)
    histogram = (
        df.groupBy(*by, value_column)
        .count()
        .withColumns(
            {
                "covered": F.sum("count").over(group_window.orderBy(value_column)),
                "size": F.sum("count").over(group_window),
            }
        )
    )
    return histogram.groupBy(*by, "size").agg(
        *(
            F.min(
                when(col("covered") * 100 >= col("size") * pct, col(value_column))
            ).alias(name)
            for name, pct in percentiles.items()
        )
    )
