"""Streaming sources: topics, lines of text files, and tables of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a topic record, as Spark's Kafka source delivers them.
TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def topic_stream(spark: SparkSession, topic: str, group_id: str,
                 bootstrap_servers: str | None = None, folder: str | None = None,
                 max_records_per_batch: int | None = None) -> DataFrame:
    """Stream a topic from its earliest offset as a named consumer group.

    With ``bootstrap_servers`` the Kafka source is used. Every query gets a group
    of its own that begins with ``group_id``: queries that shared one would each
    see a part of the topic. Progress is kept in the query's checkpoint. Without it, ``folder`` holds the topic's records
    as parquet files in the same column layout (an offline topic), read in
    file order.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("groupIdPrefix", group_id)
                  .option("startingOffsets", "earliest"))
        if max_records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", max_records_per_batch)
        return reader.load()
    if not folder:
        raise ValueError("a topic needs bootstrap servers or a folder")
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
    if max_records_per_batch:
        reader = reader.option("maxFilesPerTrigger", 1)
    return reader.parquet(folder).where(F.col("topic") == topic)


def topic_records(topic: DataFrame) -> DataFrame:
    """Topic records as ``topic_partition, log_offset, broker_ts, value``
    with the value read as UTF-8 text."""
    return topic.select(F.col("partition").alias("topic_partition"),
                        F.col("offset").alias("log_offset"),
                        F.col("timestamp").alias("broker_ts"),
                        F.col("value").cast("string").alias("value"))


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Newline-delimited text files as a stream of ``value`` lines; files
    added later are picked up, and the checkpoint makes it replayable."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder)


def table_stream(spark: SparkSession, folder: str, schema: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of a folder as a stream of rows with ``schema``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
