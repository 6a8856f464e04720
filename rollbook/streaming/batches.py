"""Helpers for reading file streams and running batch jobs on their micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.model import DATE
from rollbook.session import get_task_count
from rollbook.sources.storage import Location
from rollbook.sources.text_files import UNLIMITED_FILE_AGE_OPTIONS

# Unless this is set, Spark launches one task per file in a batch just to look up its size.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory or its date partitions, using an explicit schema."""
    # Spark puts partition columns last, even if the directory was empty when the stream started.
    read_schema = StructType(sorted(schema, key=lambda field: field.dataType == DATE))
    reader = spark.readStream.schema(read_schema).options(**UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*schema.names)


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler(batch_df, batch_name)` per micro-batch, using `availableNow` or `trigger_interval`.

    A replayed batch keeps its name. The name includes the query id, so batches from a new
    checkpoint, whose ids restart at zero, are not mistaken for replays.
    """
    spark = stream_df.sparkSession
    metadata = Location(spark, f"{checkpoint}/metadata")
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, get_task_count(spark))

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, f"stream-{metadata.read_json()['id']}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
