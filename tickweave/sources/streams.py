"""Streaming sources that read topics from a Kafka broker or from landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from tickweave import schemas
from tickweave.folders import Location
from tickweave.functions.clock import from_epoch_micros
from tickweave.settings import SourceSettings


def reader_options(source: SourceSettings) -> dict[str, str]:
    """Build the Spark reader options for a source. Expired offsets and missing files do not fail the stream."""
    if source.is_broker:
        options = {
            "kafka.bootstrap.servers": source.servers,
            "subscribe": source.topic,
            "kafka.group.id": source.consumer_group,
            "startingOffsets": source.starting_offsets,
            "maxOffsetsPerTrigger": source.max_messages_per_batch,
            "failOnDataLoss": "false",
        }
    else:
        options = {
            "maxFilesPerTrigger": source.max_files_per_batch,
            "maxBytesPerTrigger": source.max_bytes_per_batch,
            "ignoreMissingFiles": "true",
        }
    return {
        name: str(value)
        for name, value in {**options, **source.options}.items()
        if value is not None
    }


def stream_topic(spark: SparkSession, source: SourceSettings) -> DataFrame:
    """Read a topic as a stream with the ``schemas.MESSAGES`` schema."""
    if source.is_broker:
        return kafka_records_to_messages(
            spark.readStream.format(source.format)
            .options(**reader_options(source))
            .load()
        )
    return stream_files(spark, source, schemas.MESSAGES)


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``schemas.MESSAGES`` schema."""
    return records.select(
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        from_epoch_micros(unix_micros("timestamp")).alias("received_at"),
        col("value").alias("payload"),
    )


def stream_files(spark: SparkSession, source: SourceSettings, schema: str) -> DataFrame:
    """Read a landing directory or a single file as a stream."""
    path = source.path
    if Location(spark, path).is_file():
        # File streams accept only directories and globs, so use a glob that matches just this file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    parsed_schema = StructType.fromDDL(schema)
    reader = (
        spark.readStream.format(source.format)
        .schema(parsed_schema)
        .options(**reader_options(source))
    )
    return reader.load(path).select(parsed_schema.names)
