"""Stored logs cut into consecutive offset ranges, to be replayed one range per micro-batch.

A topic log kept as one table reaches a stream in a single micro-batch, so
nothing in a replay is ever late or resumed. Cut into ranges, the same log
arrives as it once did, and every continuous query can be replayed on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.sources.topic import read_log_stream

ROWS_PER_FILE = 1_000_000


def cut_into_ranges(log: DataFrame, path: str, ranges: int = 12, counted: DataFrame | None = None) -> int:
    """Write a log to ``path`` in ascending offset ranges; return how many files each range has.

    Ranges hold about equally many of the offsets in ``counted`` (those of the
    log by default), and each holds one at least. Files are written range by
    range, so their modification times follow the offsets. A later call with
    further records appends to the folder.
    """
    offsets = (log if counted is None else counted).select("offset")
    shares = [i / ranges for i in range(1, ranges + 1)]
    row = offsets.agg(F.percentile_approx("offset", shares, 10_000).alias("ends"), F.count("*").alias("n")).first()
    ends = sorted(set(row.ends or []))[:-1]
    files = -(-row.n // (len(ends) + 1) // ROWS_PER_FILE) or 1
    for low, high in zip([None, *ends], [*ends, None], strict=True):
        part = log if low is None else log.where(F.col("offset") > low)
        part = part if high is None else part.where(F.col("offset") <= high)
        # One file may hold rows of many small input files, so reading stays parallel with a shuffle.
        part.repartition(files).write.mode("append").parquet(path)
    return files


def read_range_stream(spark: SparkSession, path: str, files: int) -> DataFrame:
    """The ranges written by :func:`cut_into_ranges` as a stream, one range per micro-batch."""
    return read_log_stream(spark, path, files_per_trigger=files)
