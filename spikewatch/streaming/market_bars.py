"""One table of 10-second bars that stays right while late and repeated records arrive.

The distinct records of both topics are kept in slices of a few minutes, and so
are the bars made from them. A micro-batch rewrites only the slices for which
it brings records, however late they are, so its cost follows what arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.operators.bars import PRICE_BAR_KEYS, price_aggs, tumbling, window_bounds
from spikewatch.operators.decode import complete_ticks, decode_candles, decode_ticks
from spikewatch.sources.slices import SliceTable, time_slice

SLICE_MINUTES = 10
_RECORDS = ("is_tick boolean, digest binary, exchange string, asset string, market string, event_ts timestamp, price double, "
            "vol double, notional double, seq long")
_BARS = ("exchange string, asset string, market string, window_start timestamp, window_end timestamp, first_price double, "
         "last_price double, min_price double, max_price double, vol_10s double, notional_10s double, tick_count long, "
         "candle_count long")


def market_records(tick_records: DataFrame, candle_records: DataFrame) -> DataFrame:
    """Usable ticks and one-second candles as one row set, each with a digest of its bytes and its slice."""
    def digested(records: DataFrame) -> DataFrame:
        return records.select("offset", "value", F.unhex(F.sha2("value", 256)).alias("digest"))

    none = F.lit(None).cast("double")
    ticks = complete_ticks(decode_ticks(digested(tick_records), keep=("digest",))).select(
        F.lit(True).alias("is_tick"), "digest", *PRICE_BAR_KEYS, "event_ts", "price", none.alias("vol"), none.alias("notional"), "seq")
    candles = decode_candles(digested(candle_records), keep=("digest",)).where(
        F.col("event_ts").isNotNull() & F.col("type").isin("kline.1s", "candle.1s")).select(
        F.lit(False).alias("is_tick"), "digest", *PRICE_BAR_KEYS, "event_ts", none.alias("price"),
        F.col("candle_acc_trade_volume").alias("vol"), F.col("candle_acc_trade_price").alias("notional"), "seq")
    return ticks.unionByName(candles).withColumn("slice", time_slice(F.col("event_ts"), SLICE_MINUTES))


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record of a topic once, with its smallest offset. Equal bytes have equal fields, so those can be keys."""
    return records.groupBy(*[c for c in records.columns if c != "seq"]).agg(F.min("seq").alias("seq"))


def market_bars(records: DataFrame) -> DataFrame:
    """Price and volume bars of distinct records."""
    is_tick = F.col("is_tick")
    bars = records.withColumn("window", tumbling(10)).groupBy(*PRICE_BAR_KEYS, "slice", "window").agg(
        *price_aggs(10, when=is_tick), F.sum("vol").alias("vol_10s"), F.sum("notional").alias("notional_10s"),
        F.count_if(is_tick).alias("tick_count"), F.count_if(~is_tick).alias("candle_count"))
    return bars.select(*PRICE_BAR_KEYS, *window_bounds(), *[c for c in bars.columns if c not in (*PRICE_BAR_KEYS, "window")])


def start_market_bars(tick_records: DataFrame, candle_records: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Merge each micro-batch of both topics into the table of bars."""
    spark = tick_records.sparkSession
    records, bars = SliceTable(spark, f"{out}/records", _RECORDS), SliceTable(spark, f"{out}/bars", _BARS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if bars.committed(batch_id):
            return
        batch = batch.persist()
        try:
            touched = [r.slice for r in batch.select("slice").distinct().collect()]
            if touched:
                records.replace(distinct_records(records.read(touched).unionByName(batch)), batch_id)
                bars.replace(market_bars(records.read(touched)), batch_id)
        finally:
            batch.unpersist()

    rows = market_records(tick_records, candle_records)
    return rows.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(merge).start()


def market_bar_table(spark: SparkSession, out: str) -> DataFrame:
    """The bars as last committed."""
    return SliceTable(spark, f"{out}/bars", _BARS).read().drop("slice")
