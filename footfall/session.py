"""SparkSession setup tuned for this library. Using your own session is also supported."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from footfall.sources.scratch import is_local

# Studies and streaming jobs rerun the same small query plans. These settings let Spark compile
# their generated code once and skip capturing the Python call site for each column expression.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's default minimum partition sizes would leave most cores idle on single-machine datasets.
_LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the library's defaults.

    The master and cluster configuration come from ``settings``, falling back to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("footfall")
    spark = builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        for key, value in (_LOCAL_DEFAULTS | shuffle_conf).items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark
