"""Helpers for building small test inputs and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from footfall import crosscheck
from footfall.sources import tables
from footfall.sources.scratch import create_literal_table
from footfall.sources.tables import Table


def make_timestamp(text: str, seconds: float = 0) -> datetime:
    return datetime.fromisoformat(text) + timedelta(seconds=seconds)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[tuple]
) -> DataFrame:
    return create_literal_table(spark, rows, table.schema)


def make_views_from_routes(*routes: Sequence[str | None]) -> list[tuple]:
    """Build page view rows one second apart, with one session per route, numbered from 1."""
    steps = [
        (session_id, url)
        for session_id, route in enumerate(routes, start=1)
        for url in route
    ]
    return [
        (n, make_timestamp("2013-01-01", n), session_id, url)
        for n, (session_id, url) in enumerate(steps)
    ]


def write_rows(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_data_set(folder: Path, rows_by_table: Mapping[Table, Sequence[tuple]]) -> str:
    """Write all six tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in tables.ALL_TABLES:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def run_duckdb_sql(data: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data: str, sql_template: str) -> list[tuple]:
    """Render a ``footfall.crosscheck`` SQL template, run it in DuckDB and return sorted rows."""
    return collect_sorted_rows(
        run_duckdb_sql(data, crosscheck.render_sql(sql_template))
    )


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(result, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, report: Callable, data: str) -> None:
    actual = df.toArrow()
    expected = run_duckdb_sql(data, crosscheck.get_report_sql(report))
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def find_shuffles_with_column(plan: str, column: str) -> list[str]:
    """Return the Exchange nodes of a physical plan whose input includes ``column``."""
    nodes = [node.strip() for node in plan.split("\n\n")]
    return [
        node
        for node in nodes
        if re.match(rf"\(\d+\) Exchange\nInput.*\b{column}#", node)
    ]


class Write(NamedTuple):
    path: str
    plan: str
    rows: int


@contextmanager
def recorded_writes() -> Iterator[list[Write]]:
    """Record every Parquet write inside the block, including intermediate tables."""
    original_write = DataFrameWriter.parquet
    writes = []

    def record_write(
        writer: DataFrameWriter, path: str, *args: object, **options: object
    ) -> None:
        plan = get_physical_plan(writer._df)
        original_write(writer, path, *args, **options)
        part_files = Path(path.removeprefix("file:")).rglob("part-*.parquet")
        writes.append(
            Write(
                path, plan, sum(pq.read_metadata(part).num_rows for part in part_files)
            )
        )

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


class Stop(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at_result(after_writing: bool = False) -> Iterator[None]:
    """Simulate a crash at a job's result write, after all its other tables are written."""
    original_write = DataFrameWriter.parquet

    def write_or_crash(writer: DataFrameWriter, path: str, **options: object) -> None:
        if after_writing or "/result/" not in path:
            original_write(writer, path, **options)
        if "/result/" in path:
            raise Stop("made-up crash")

    with mock.patch.object(DataFrameWriter, "parquet", write_or_crash):
        yield
