from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from footfall import Clickstream
from footfall.jobs.parallel import run_concurrently
from footfall.plans import trends
from footfall.sources import files, pruning, scratch, stored
from footfall.sources.clickstream import FORMATS, InputError
from footfall.sources.scratch import create_literal_table
from footfall.sources.stored import AppendTable, TotalsTable, UpsertTable
from footfall.sources.tables import ORDERS, SESSIONS, VIEWS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_dataframe,
    get_physical_plan,
    write_data_set,
)


@pytest.mark.parametrize("file_format", FORMATS)
def test_file_format_round_trip(spark, awkward, tmp_path, file_format):
    options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    options |= {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        **FORMATS[file_format],
    }
    path = f"{tmp_path}/{SESSIONS.name}.{file_format}"
    awkward.sessions.write.options(**options).save(path, file_format)
    reloaded = Clickstream(spark, str(tmp_path))
    reloaded.require(SESSIONS)
    assert reloaded.sessions.schema == SESSIONS.schema
    assert_same_rows(reloaded.sessions, awkward.sessions)


def test_catalog_tables_are_read_with_the_declared_types(spark):
    orders = make_dataframe(spark, ORDERS, [(1, make_timestamp("2013-01-01"), 2, 3)])
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    orders_with_int_ids = orders.withColumn("order_id", col("order_id").cast("int"))
    orders_with_int_ids.write.saveAsTable("shop.web_orders")
    clickstream = Clickstream(spark, "catalog:shop")
    clickstream.require(ORDERS)
    assert clickstream.orders.dtypes == orders.dtypes
    assert_same_rows(clickstream.orders, orders)
    with pytest.raises(InputError, match="shop.website_pageviews"):
        clickstream.require(VIEWS)


def test_input_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="web_orders is missing"):
        Clickstream(spark, str(tmp_path)).read(ORDERS)
    clickstream = Clickstream(spark, write_data_set(tmp_path, {}))
    clickstream.require(ORDERS)
    path = tmp_path / "web_orders.parquet"
    pq.write_table(pq.read_table(path).drop_columns("price_cents"), path)
    with pytest.raises(InputError, match="web_orders .* lacks columns: price_cents"):
        clickstream.require(SESSIONS, ORDERS)
    with pytest.raises(InputError, match="lacks columns: price_cents"):
        trends.monthly_site_cvr(spark, clickstream.location)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch.make_scratch_path(spark, "x")
    second_path = scratch.make_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir") + "/")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file(_=None):
        return scratch.materialise(spark.range(1), "x").inputFiles()[0]

    unscoped_path = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file, [1]),
        ]
        assert all(files.exists(spark, path) for path in scoped_paths)
    assert files.exists(spark, unscoped_path) and not any(
        files.exists(spark, path) for path in scoped_paths
    )


def test_checkpoint_dir_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.footfall.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.make_scratch_path(spark, "x")


def test_collect_if_small_respects_max_rows(spark):
    assert scratch.collect_if_small(spark.range(4), max_rows=3) is None
    assert_same_rows(
        scratch.collect_if_small(spark.range(3), max_rows=3), [(0,), (1,), (2,)]
    )


SCHEMA = "id bigint, label string"


@pytest.fixture
def labels(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path / "labels"), SCHEMA, ["id"])


def test_upsert_updates_deletes_and_preserves_history(spark, labels):
    assert labels.next_batch() == 0 and labels.read().isEmpty()
    initial_rows = [(1, "a"), (2, "b"), (None, "c")]
    labels.upsert(0, create_literal_table(spark, initial_rows, SCHEMA))
    updates_df = create_literal_table(spark, [(1, None), (2, "gone"), (3, "d")], SCHEMA)
    labels.upsert(1, updates_df, delete_if=col("label") == "gone")
    assert_same_rows(labels.read(), [(1, None), (3, "d"), (None, "c")])
    assert_same_rows(labels.read(before=1), initial_rows)


def test_failed_batch_is_not_visible_and_can_be_retried(spark, labels, tmp_path):
    labels.upsert(0, create_literal_table(spark, [(1, "a")], SCHEMA))
    failing_df = spark.range(4).withColumn(
        "label", when(col("id") == 3, raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        labels.upsert(1, failing_df)
    assert labels.next_batch() == 1
    assert_same_rows(labels.read(), [(1, "a")])
    labels.upsert(1, create_literal_table(spark, [(2, "b")], SCHEMA))
    labels.upsert(1, create_literal_table(spark, [(3, "c")], SCHEMA))
    assert_same_rows(labels.read(), [(1, "a"), (3, "c")])
    for batch_id in (0, 3):
        with pytest.raises(ValueError, match=f"Batch {batch_id} is out of turn"):
            labels.upsert(batch_id, create_literal_table(spark, [], SCHEMA))


def test_compaction_limits_files_scanned(spark, labels, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "BATCHES_PER_GENERATION", 2)
    append_table = AppendTable(spark, str(tmp_path / "seen"), SCHEMA, ["id"])
    for batch_id in [0, 1, 2, 2, 3, 4]:
        batch_df = create_literal_table(
            spark, [(batch_id, "own"), (-1, f"batch {batch_id}")], SCHEMA
        )
        labels.upsert(batch_id, batch_df)
        assert append_table.append_unseen(
            batch_id, batch_df.union(batch_df)
        ).count() == (1 if batch_id else 2)
    per_batch_rows = [(batch_id, "own") for batch_id in range(5)]
    assert_same_rows(labels.read(), [(-1, "batch 4"), *per_batch_rows])
    assert_same_rows(labels.read(before=4), [(-1, "batch 3"), *per_batch_rows[:4]])
    assert_same_rows(append_table.read(), [(-1, "batch 0"), *per_batch_rows])
    assert {
        "/".join(path.split("/")[-3:-1]) for path in labels.read().inputFiles()
    } == {
        "generation-1/compacted",
        "generation-2/batch-4",
    }


@pytest.mark.parametrize("key", ["id", "label"])
def test_append_deduplicates_keys_globally_and_null_keys_per_batch(
    spark, tmp_path, key
):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA, [key])
    initial_rows = [(-(2**63), ""), (0, "a")]
    additional_rows = [(2**63 - 1, "b")]
    for batch_id, (rows, expected) in enumerate(
        [
            (initial_rows, initial_rows),
            (initial_rows + additional_rows, additional_rows),
            ([], []),
        ]
    ):
        batch_df = create_literal_table(spark, [*rows, (None, None)] * 2, SCHEMA)
        assert_same_rows(
            append_table.append_unseen(batch_id, batch_df), [*expected, (None, None)]
        )


def test_consecutive_ids_are_distributed_across_sorted_files(spark, tmp_path):
    df = spark.range(1_000_000, 0, -1).withColumn("label", lit("a"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        appended_df = AppendTable(spark, str(tmp_path), SCHEMA, ["id"]).append_unseen(
            0, df
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ids_per_file = [
        spark.read.parquet(path).toArrow()["id"].to_pylist()
        for path in appended_df.inputFiles()
    ]
    assert sum(map(len, ids_per_file)) == 1_000_000
    assert max(map(len, ids_per_file)) < 300_000
    assert all(ids == sorted(ids) for ids in ids_per_file)


def test_compaction_merges_old_generations(spark, labels, monkeypatch):
    monkeypatch.setattr(stored, "BATCHES_PER_GENERATION", 1)
    for batch_id in range(9):
        labels.upsert(
            batch_id,
            create_literal_table(
                spark, [(batch_id, "own"), (-1, str(batch_id))], SCHEMA
            ),
        )
        input_dirs = {path.rpartition("/")[0] for path in labels.read().inputFiles()}
        assert len(input_dirs) == batch_id.bit_count() + 1
    assert_same_rows(
        labels.read(), [(-1, "8"), *((batch_id, "own") for batch_id in range(9))]
    )
    assert spark.read.parquet(*input_dirs).filter("id = -1").count() == 2


def test_compaction_preserves_deletes(spark, labels, monkeypatch):
    monkeypatch.setattr(stored, "BATCHES_PER_GENERATION", 1)
    for batch_id, row in enumerate([(1, "a"), (1, "gone"), (2, "b")]):
        labels.upsert(
            batch_id, create_literal_table(spark, [row], SCHEMA), col("label") == "gone"
        )
    assert_same_rows(labels.read(), [(2, "b")])


def test_fully_retracted_totals_are_deleted(spark, tmp_path):
    totals = TotalsTable(
        spark, str(tmp_path), "day date, n bigint, twice bigint", ["day"]
    )
    day = date(2013, 1, 1)
    for batch_id, deltas in enumerate(
        [[(day, 1), (day, 2), (None, 5)], [(day, -3), (None, 1)]]
    ):
        deltas = create_literal_table(spark, deltas, "day date, n int")
        totals.add(batch_id, deltas, {"twice": col("n") * 2})
    assert_same_rows(totals.read(), [(None, 6, 12)])


@pytest.mark.parametrize("shift", [0, 10**12, 2**62, -(2**63)])
def test_outlier_id_does_not_widen_covering_ranges_at_any_offset(spark, shift):
    def make_ids(start, end):
        return spark.range(start, end).select((col("id") + shift).alias("id"))

    range_filter = pruning.covering_ranges(
        make_ids(990_000, 1_000_000).union(make_ids(5, 6))
    )
    assert make_ids(0, 1_000_000).filter(range_filter).count() == 10_001


def test_large_table_lookup_pushes_down_range_filters(spark, labels, as_if_large):
    rows = [(key, "x") for key in (-(2**63), -1, 0, 5, 2**63 - 1)]
    labels.upsert(0, create_literal_table(spark, rows, SCHEMA))
    lookup_keys = [(-(2**63),), (5,), (6,), (None,), (2**63 - 1,)]
    matched_df = labels.lookup(create_literal_table(spark, lookup_keys, "id bigint"))
    assert "GreaterThanOrEqual(id," in get_physical_plan(matched_df)
    assert_same_rows(matched_df, [rows[0], *rows[3:]])
    assert labels.lookup(create_literal_table(spark, [], "id bigint")).isEmpty()
