"""Data-quality views of the topic logs: late arrivals, producer repeats,
tied ticks and per-series coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block of the distributed running maximum in late_records.
LATE_BLOCK_ROWS = 1 << 18


def with_lateness(rows: DataFrame, columns: list[str], block_rows: int = LATE_BLOCK_ROWS) -> DataFrame:
    """``columns`` of every record with an event time, with the newest event time
    before it in the log (``max_seen_ts``) and how far it lies behind (``lateness_ms``).

    The running maximum over the whole log is computed as a two-level prefix
    scan: logs are cut into blocks of ``block_rows`` consecutive sequence
    numbers; each block's maximum is aggregated (map-side combined), the maxima
    of all earlier blocks are combined over the block table (one row per block:
    a billion records make about four thousand rows), and the running maximum inside a
    block comes from a window bounded by the block. No task ever holds more
    than one block, whatever the log's length. The log is read twice, once per
    level. Batch only.
    """
    r = (rows.filter(F.col("event_ts").isNotNull()).select(*columns)
         .withColumn("block", F.floor(F.col("seq") / block_rows)))
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = (r.groupBy("block").agg(F.max("event_ts").alias("block_max"))
             .select("block", F.max("block_max").over(earlier_blocks).alias("prior_max")))
    inside = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    seen = (r.withColumn("inside_max", F.max("event_ts").over(inside))
            .join(prior, "block", "left")
            .withColumn("max_seen_ts", F.greatest("inside_max", "prior_max")))
    lateness = F.unix_millis(F.col("max_seen_ts")) - F.unix_millis(F.col("event_ts"))
    return seen.select(*columns, "max_seen_ts", lateness.alias("lateness_ms"))


def late_records(rows: DataFrame, lateness_seconds: int = 30, block_rows: int = LATE_BLOCK_ROWS) -> DataFrame:
    """Records whose event time is more than ``lateness_seconds`` behind the
    newest event time of any record with a smaller ``seq``."""
    seen = with_lateness(rows, ["seq", "exchange", "market", "asset", "event_ts"], block_rows)
    return seen.filter(F.col("lateness_ms") > lateness_seconds * 1000)


def repeated_records(records: DataFrame, log: str) -> DataFrame:
    """Records whose value bytes repeat those of a record with a smaller offset.

    Only a 256-bit digest of each value and its offset are shuffled. Counting
    combines before the shuffle, and the join back has one row per digest on
    its other side, so one value copied a third of the log is split by adaptive
    execution. Batch only.
    """
    r = records.select("offset", F.unhex(F.sha2("value", 256)).alias("digest"))
    groups = (r.groupBy("digest")
              .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") >= 2))
    return (r.join(groups, "digest")
            .filter(F.col("offset") > F.col("first_offset"))
            .select(F.lit(log).alias("log"), "offset", "first_offset", "copies"))


def tied_tick_groups(ticks: DataFrame) -> DataFrame:
    """Series-milliseconds holding two or more ticks with event time and price. Batch only."""
    keys = ["exchange", "asset", "market", "event_time_ms"]
    return (ticks.filter(F.col("event_ts").isNotNull() & F.col("price").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("tick_count"), F.count_distinct("price").alias("distinct_prices"),
                 F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"))
            .filter(F.col("tick_count") >= 2))


def series_coverage(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Per exchange and market: tick and candle counts, event-time span and
    the number of distinct minutes holding ticks. Batch only.
    """
    has_time = F.col("event_ts").isNotNull()
    t = ticks.filter(has_time).select("exchange", "market", "event_ts", F.lit(True).alias("is_tick"))
    c = candles.filter(has_time).select("exchange", "market", "event_ts", F.lit(False).alias("is_tick"))
    minute = F.window("event_ts", "1 minute").start
    return (t.unionByName(c).groupBy("exchange", "market")
            .agg(F.count_if("is_tick").alias("tick_count"), F.count_if(~F.col("is_tick")).alias("candle_count"),
                 F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"),
                 F.count_distinct(F.when(F.col("is_tick"), minute)).alias("tick_minutes")))


def ingest_delay(rows: DataFrame, log: str, accuracy: int = 10_000) -> DataFrame:
    """How long records took from their event time to the log, per exchange.

    ``rows`` are decoded records carrying ``log_time``. Delay is
    ``log_time - event_ts`` in milliseconds; the result gives the record
    count, the extremes, approximate median, 90th and 99th percentiles, and how
    many records arrived more than 30 s late, the allowance of the 10-second
    streaming bars. Batch only.
    """
    delay = F.unix_millis(F.col("log_time")) - F.unix_millis(F.col("event_ts"))
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    agg = (rows.filter(F.col("event_ts").isNotNull() & F.col("log_time").isNotNull())
           .select("exchange", delay.alias("delay_ms"))
           .groupBy("exchange")
           .agg(F.count(F.lit(1)).alias("records"), F.min("delay_ms").alias("min_delay_ms"),
                F.max("delay_ms").alias("max_delay_ms"), q.alias("q"),
                F.count_if(F.col("delay_ms") > 30_000).alias("over_30s")))
    return agg.select(F.lit(log).alias("log"), "exchange", "records", "min_delay_ms",
                      F.col("q")[0].alias("p50_delay_ms"), F.col("q")[1].alias("p90_delay_ms"),
                      F.col("q")[2].alias("p99_delay_ms"), "max_delay_ms", "over_30s")


def series_gaps(ticks: DataFrame) -> DataFrame:
    """Gaps of one or more whole minutes without a tick inside each exchange and asset's span.

    A missing minute has no close, so it has no return and neither has the
    minute after it. One row per gap: its first and last minute and its length.
    Output grows with the gaps, not with their length. Batch only.
    """
    keys = ("exchange", "asset")
    ms = F.unix_millis("event_ts")
    present = (ticks.filter(F.col("event_ts").isNotNull() & F.col("exchange").isNotNull() & F.col("asset").isNotNull())
               .select(*keys, (ms - F.pmod(ms, F.lit(60_000))).alias("minute")).distinct())
    following = present.withColumn("next", F.lead("minute").over(Window.partitionBy(*keys).orderBy("minute")))
    return following.filter(F.col("next") - F.col("minute") > 60_000).select(
        *keys, F.timestamp_millis(F.col("minute") + 60_000).alias("first_minute"),
        F.timestamp_millis(F.col("next") - 60_000).alias("last_minute"),
        ((F.col("next") - F.col("minute")) / 60_000 - 1).cast("long").alias("minutes"))
