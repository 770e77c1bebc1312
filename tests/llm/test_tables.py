import pytest
from pyspark.sql.functions import col, when, xxhash64

from footfall.llm import tables


@pytest.mark.parametrize("size", [0, 30, 100_000])
def test_prefilter_limits_row_count_and_keeps_smallest_hashes(spark, size):
    df = spark.range(size).select(xxhash64("id").alias("lot"))
    candidates = sorted(tables.prefilter_by_hash(df, col("lot"), places=200).collect())
    assert len(candidates) < 1_000
    assert candidates[:200] == df.orderBy("lot").take(200)


def test_limits_hot_key_count_when_many_keys_are_frequent(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CROWDED_VALUES", 5)
    skewed_key = when(col("id") < 2_000, col("id") % 2).otherwise(2 + col("id") % 100)
    hot_keys = dict(
        tables.find_hot_keys(
            spark.range(4_000).select(skewed_key.alias("v")), "v"
        ).collect()
    )
    assert sorted(hot_keys) == [0, 1]
    assert 0 < min(hot_keys.values()) < max(hot_keys.values())
