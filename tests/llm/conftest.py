import re
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from footfall.llm import tables, tiles
from footfall.operators import lookup
from footfall.sources import files, scratch
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def corpus_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-scale code paths on small inputs: salted joins, hot keys, tiling and batching."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(tables, "CROWDED_IN_SAMPLE", 1)
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 16)
    overrides = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def built_ins_only(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail if an intermediate table needs Python workers."""

    def check_plan_and_write(df: DataFrame, path: str) -> DataFrame:
        assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(df))
        return files.write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", check_plan_and_write)
