"""Load the raw exports into clean tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
)

from footfall.columns import CREATED_AT, CREATED_DATE
from footfall.jobs.parallel import run_concurrently
from footfall.operators.quality import validate_rows
from footfall.sources.clickstream import Clickstream
from footfall.sources.files import estimate_size_bytes, write_table
from footfall.sources.scratch import cached, make_scratch_path
from footfall.sources.tables import EXPORTS, SESSIONS, Table

BYTES_PER_WRITER = 128 * 2**20

# Approximate ratio of in-memory size during a sort to compressed size on disk.
_EXPANSION_FACTOR = 8


def load_clickstream(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load the exports into deduplicated, date-partitioned tables and quarantine invalid rows.

    ``clean`` is a dataset that every report can read. ``quarantine`` holds each invalid row once,
    with its ``reason``. ``outcomes``, which is also returned, counts all raw rows by table, date
    and outcome. All three are overwritten, so the job is idempotent.
    """
    site = Clickstream(spark, data)
    site.require(*EXPORTS)
    output = output or make_scratch_path(spark, "load")
    site.require_apart_from(f"{output}/clean")
    site.copy_settings(f"{output}/clean")
    outcomes = run_concurrently(
        spark, lambda table: _load_table(site, table, output), EXPORTS
    )
    return reduce(DataFrame.union, outcomes)


def _load_table(site: Clickstream, table: Table, output: str) -> DataFrame:
    raw_df = site.read(table).select(table.columns)
    validated_df = validate_rows(
        raw_df.withColumn(CREATED_DATE, to_date(CREATED_AT)),
        None if table == SESSIONS else site.sessions,
        # Range partitioning gives each task a few whole dates and splits skewed dates across tasks.
        arrange=lambda df: df.repartitionByRange(
            _estimate_write_tasks(raw_df), CREATED_DATE, table.key
        ),
    )
    with cached(validated_df) as df:
        (
            df.filter(isnull("fault"))
            .select(*table.columns, CREATED_DATE)
            .sortWithinPartitions(CREATED_DATE, table.key)
            .write.option("partitionOverwriteMode", "static")
            .parquet(f"{output}/clean/{table.name}.parquet", "overwrite", CREATED_DATE)
        )
        invalid_df = df.filter(isnotnull("fault")).withColumnRenamed("fault", "reason")
        invalid_df = invalid_df.select(*table.columns, "reason", CREATED_DATE)
        write_table(invalid_df, f"{output}/quarantine/{table.name}")
        return write_table(
            _count_load_outcomes(df, table), f"{output}/outcomes/{table.name}"
        )


def _estimate_write_tasks(raw_df: DataFrame) -> int:
    """Estimate write tasks by size, at least one per core: even small tables span many dates."""
    spark = raw_df.sparkSession
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        estimate_size_bytes(raw_df) * _EXPANSION_FACTOR // BYTES_PER_WRITER, max_tasks
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def _count_load_outcomes(validated_df: DataFrame, table: Table) -> DataFrame:
    outcome = coalesce("fault", lit("loaded"))
    first_occurrence = struct(outcome.alias("outcome"), lit(1).alias("n"))
    duplicates = struct(lit("repeat").alias("outcome"), (col("copies") - 1).alias("n"))
    return (
        validated_df.select(CREATED_DATE, inline(array(first_occurrence, duplicates)))
        .filter(col("n") > 0)
        .groupBy(lit(table.name).alias("table_name"), CREATED_DATE, "outcome")
        .agg(F.sum("n").alias("row_count"))
    )
