"""Incremental ingest of station CSV files arriving in an export directory.

The stream tracks file arrivals (the file source's checkpoint records every file it
has handed out, so a restart neither re-reads nor skips a file). Each micro-batch
reads its new files, validates their headers and appends their typed readings under
its batch id; a rerun of an unfinished batch overwrites that batch's output.

Parsing is the batch ingest of ``levelwatch.sources.csv_directory``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from levelwatch.schema import READINGS_DDL
from levelwatch.sources.csv_directory import decode_uri, ingest_files


def start_station_ingest(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    """Stream newly arrived ``*.csv`` files of ``export_dir`` into the readings table at ``output_dir``."""
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(export_dir)
        .select("path")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r.p for r in batch.select(decode_uri(F.col("path")).alias("p")).collect()]
        if not paths:
            return
        ingest_files(spark, paths).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    writer = arrivals.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """The readings table written by the stream."""
    return spark.read.schema(READINGS_DDL + ", batch long").parquet(output_dir).drop("batch")
