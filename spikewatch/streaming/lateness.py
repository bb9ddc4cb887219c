"""How many records of a stream come too late for its bars, reported batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.operators.decode import decode_ticks

LATE_REPORT_COLUMNS = ["batch_id", "first_seq", "last_seq", "tick_count", "watermark_ts", "dropped_count"]
_SCHEMA = ("batch_id long, first_seq long, last_seq long, tick_count long, watermark_ts timestamp, dropped_count long, "
           "newest_ts timestamp")


def start_late_report(tick_records: DataFrame, out: str, checkpoint: str, trigger: dict,
                      lateness_seconds: int = 30) -> StreamingQuery:
    """Report every micro-batch of ticks as it ends: its offsets, its ticks and those behind the watermark.

    The watermark is the newest event time of all earlier micro-batches less
    the allowance, as Spark's own streaming windows set it. Each report carries
    the newest event time on, so a batch reads only the report before it. A
    batch that runs again after a failure replaces its report.
    """
    ticks = decode_ticks(tick_records).where(F.col("event_ts").isNotNull()).select("seq", "event_ts")

    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = None
        if batch_id:
            before = spark.read.schema(_SCHEMA).parquet(f"{out}/batch={batch_id - 1}").select(F.unix_micros("newest_ts")).first()[0]
        newest = F.timestamp_micros(F.lit(before).cast("long"))
        watermark = newest - F.expr(f"INTERVAL {lateness_seconds} SECONDS")
        row = batch.agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count("*").alias("tick_count"),
                        F.count_if(F.col("event_ts") < watermark).alias("dropped_count"), F.max("event_ts").alias("newest"))
        row.select(F.lit(batch_id).cast("long").alias("batch_id"), "first_seq", "last_seq", "tick_count",
                   watermark.alias("watermark_ts"), "dropped_count", F.greatest("newest", newest).alias("newest_ts")
                   ).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return ticks.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(report).start()


def late_report(spark: SparkSession, out: str) -> DataFrame:
    """The reports of all micro-batches that held a tick."""
    return spark.read.schema(_SCHEMA).parquet(f"{out}/batch=*").where("tick_count > 0").select(*LATE_REPORT_COLUMNS)
