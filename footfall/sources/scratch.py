"""Utilities for materialising and caching intermediate results. All tolerate executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.files import temporary_folder, write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"

_COALESCE_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SETTINGS_LOCK = threading.Lock()
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local or local-cluster mode."""
    return (
        re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master)
        is not None
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str, lasting: bool = False) -> str:
    """An unused path below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    A ``lasting`` path lies outside any ``scratch_scope``.
    """
    scope_dir = None if lasting else _SCOPE.get()
    return f"{scope_dir or _get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit.

    DataFrames built in the context may depend on them, so write or collect results before exiting.
    """
    with temporary_folder(
        spark, _SCOPE.get() or _get_checkpoint_dir(spark)
    ) as scope_dir:
        token = _SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to shared storage and reread them to truncate lineage and get size statistics."""
    return write_table(rows, make_scratch_path(rows.sparkSession, purpose))


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small local relation that has size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_if_small(rows: DataFrame, max_rows: int) -> DataFrame | None:
    """Collect rows into a local relation, or return None if the row count exceeds ``max_rows``."""
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return None
    return rows.sparkSession.createDataFrame(head, rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    _persist_coalesced(rows)
    try:
        yield rows
    finally:
        rows.unpersist()


def _persist_coalesced(rows: DataFrame) -> None:
    """Persist rows, letting AQE coalesce partitions unless configured otherwise.

    By default a cached plan keeps all shuffle partitions, so a small one costs thousands of tasks.
    """
    conf = rows.sparkSession.conf
    with _SETTINGS_LOCK:
        original_value = conf.get(_COALESCE_CACHES, None)
        conf.set(_COALESCE_CACHES, original_value or "true")
        try:
            rows.persist()
        finally:
            if original_value is None:
                conf.unset(_COALESCE_CACHES)
