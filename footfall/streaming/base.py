"""File source reader and base class shared by the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.tables import Table


def read_file_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(table.columns)


class StreamJob(ABC):
    """Base class for jobs that maintain a result table from one or more streams.

    ``inputs`` lists the source table of each stream, in order.
    """

    inputs: tuple[Table, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to read while the job runs."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. Spark replays interrupted batches on restart."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``, e.g. ``"1 minute"``, or as ``availableNow``.

        The streams are unioned into one query so that a single checkpoint tracks all their offsets.
        """
        combined_df, *other_streams = streams
        for stream in other_streams:
            combined_df = combined_df.unionByName(stream, allowMissingColumns=True)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            combined_df.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until complete."""
        self.start(*streams).awaitTermination()
