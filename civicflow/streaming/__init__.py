"""Structured Streaming forms of the jobs.

Landed tables are read as file streams: new Parquet files in a folder are
new input. Every job runs with ``trigger(availableNow=True)`` by default,
so one call consumes what has landed and stops; a scheduler calls it again
later, and the checkpoint makes the calls one continuous stream. State
that must survive restarts lives either in Spark's state store (inside the
checkpoint) or in tables written by ``foreachBatch`` and tagged with the
batch id, so a batch replayed after a failure is applied once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import table_path


def file_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files matching ``pattern`` in ``folder`` as a stream, with the schema of the files there now."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed table ``name`` of a tables folder, read as a stream.

    The table is one Parquet file or a folder of part files. A file stream
    takes a single file only by a pattern, so the path's last letter is
    written as one.
    """
    path = table_path(tables, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                        trigger_available_now: bool = True) -> None:
    """Run ``handler`` on every micro-batch of ``stream`` until all landed input is processed.

    Each micro-batch is persisted while its handler runs, since handlers
    use it in several plans; a lost block is recomputed from the replayable
    source files.
    """

    def persisted(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(persisted).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()


class BatchIncrements:
    """Append-only table written one folder per micro-batch.

    Rewriting a batch's folder replaces exactly what an earlier attempt of the
    same batch wrote, so replays are harmless; readers can leave out the
    batch being processed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, *split_by: str) -> DataFrame:
        """Write the increment of ``batch_id``, in a folder for each value of ``split_by``, and return it as read back."""
        path = f"{self.root}/batch_id={batch_id}"
        if split_by:
            df = df.hint("rebalance", *split_by)
        df.write.mode("overwrite").partitionBy(*split_by).parquet(path)
        return self.spark.read.parquet(path)

    def read(self, before: int | None = None) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(self.root)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df
