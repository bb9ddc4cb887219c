"""Streaming sources and topic sinks.

In production the tick and candle topics live in Kafka; ``read_topic_stream``
and ``write_topic`` wire the Kafka connector (which must be on the classpath).
For replay, a topic archived to parquet files (one or more files per folder,
named by a glob) is read as a file stream in the same record shape, so every
streaming job runs unchanged against either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.schemas import RAW_FRAME, TOPIC_RECORD


def read_topic_stream(spark: SparkSession, bootstrap: str, topic: str,
                      starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to a Kafka topic; keep offset, key and value like a log dump.

    Offset ranges are split into at least as many tasks as the session has
    cores (``minPartitions``), so a topic with few partitions still parses in
    parallel.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("minPartitions", str(spark.sparkContext.defaultParallelism)))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select("offset", "partition", "key", "value", F.col("timestamp").alias("log_time"))


def _file_stream(spark: SparkSession, schema, path: str, glob: str | None, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # As a pattern, the path may name one file as well as a folder of files.
    return reader.parquet(path if glob else f"{path[:-1]}[{path[-1]}]")


def read_log_stream(spark: SparkSession, path: str, glob: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """A topic log archived as parquet, replayed as a stream.

    ``path`` is one file or a folder of files; with ``glob``, a folder of which
    matching files are read. All files come in one micro-batch. Files are taken
    in order of modification time, so give ``files_per_trigger`` only for files
    written in offset order: else later batches look late and are dropped.
    """
    return _file_stream(spark, TOPIC_RECORD, path.rstrip("/"), glob, files_per_trigger)


def read_frame_stream(spark: SparkSession, path: str, glob: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Captured frames archived as parquet, replayed as a stream like :func:`read_log_stream`."""
    return _file_stream(spark, RAW_FRAME, path.rstrip("/"), glob, files_per_trigger)


# Producer settings of the feed publishers: wait for all replicas, retry three
# times, at most five requests in flight, and linger 5 ms to batch sends.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.linger.ms": "5",
}


def write_topic(records: DataFrame, bootstrap: str, topic: str) -> None:
    """Publish ``key``/``value`` records to a Kafka topic (batch)."""
    w = records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    for k, v in PRODUCER_OPTIONS.items():
        w = w.option(k, v)
    w.option("topic", topic).save()


def write_topic_stream(records: DataFrame, bootstrap: str, topic: str, checkpoint: str, trigger: dict):
    """Publish ``key``/``value`` records to a Kafka topic continuously."""
    w = (records.select("key", "value").writeStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
         .option("checkpointLocation", checkpoint).trigger(**trigger))
    for k, v in PRODUCER_OPTIONS.items():
        w = w.option(k, v)
    return w.start()
