"""Batch readers for the stored tables of a data folder.

A data folder holds one parquet table per name (``<folder>/<name>.parquet``).
Readers select only the columns the jobs need, so the parquet scan prunes the
rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_topic_log(spark: SparkSession, data_dir: str, log: str, with_key: bool = False) -> DataFrame:
    """A topic log dump (``ticker_log`` or ``candle_log``): offset, value and optionally key."""
    cols = ["offset", "key", "value"] if with_key else ["offset", "value"]
    return read_table(spark, data_dir, log).select(*cols)


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured frames."""
    return read_table(spark, data_dir, "raw_frames").select("frame_id", "feed", "payload")


def read_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed subscriptions: exchange, symbol and whether active."""
    return read_table(spark, data_dir, "subscriptions").select("exchange", "symbol", "active")
