"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Files a micro-batch takes at most, so that the first one doesn't hold a whole table.
MAX_FILES = 100


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = MAX_FILES) -> DataFrame:
    """Read one table, a single file or a folder of part files, as a file stream with the table's own schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by=()) -> None:
    """Write one micro-batch under its epoch; a replay of the epoch replaces it."""
    (df.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "epoch").parquet(path))


def run_available(query_builder, checkpoint: str, name: str | None = None):
    """Start a stream over everything available now, wait for it, and stop."""
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    return q
