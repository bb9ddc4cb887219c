"""Event-time bars: tumbling windows of ticks and candles.

Windows are epoch-aligned and half-open, ``[start, start + length)``. Ties on
event time are broken by ``seq`` through one decimal order key, so first and
last prices are deterministic and the aggregates stay hash-based with partial
(map-side) aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions import order_key

PRICE_BAR_KEYS = ("exchange", "asset", "market")
PAIR_KEYS = ("asset", "market")
CLOSE_KEYS = ("exchange", "asset")


def duration(seconds: int) -> str:
    """A window length in seconds as Spark's duration text."""
    return f"{seconds} seconds"


def tumbling(seconds: int, ts: str = "event_ts") -> Column:
    """The epoch-aligned tumbling window of ``seconds`` containing ``ts``."""
    return F.window(ts, duration(seconds))


def price_aggs(seconds: int, extremes: bool = True, when: Column | None = None) -> list[Column]:
    """first/last (by event time, then seq) and optionally min/max of ``price``.

    ``when`` restricts the aggregates to some rows, for inputs that mix ticks
    with other records.
    """
    key = order_key(F.col("event_ts"), F.col("seq"), F.col("window.start"))
    if when is not None:
        key = F.when(when, key)
    aggs = [F.min_by("price", key).alias("first_price"), F.max_by("price", key).alias("last_price")]
    if extremes:
        aggs += [F.min("price").alias("min_price"), F.max("price").alias("max_price")]
    return aggs


def window_bounds() -> list[Column]:
    """The start and end of the ``window`` struct as columns."""
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def price_bars(ticks: DataFrame, keys=PRICE_BAR_KEYS, seconds: int = 10, extremes: bool = True,
               keep_window: bool = False) -> DataFrame:
    """One row per key and window holding at least one tick.

    The caller decides which ticks qualify (for example with
    :func:`spikewatch.operators.decode.complete_ticks`). ``keep_window`` keeps
    the ``window`` struct, which streaming plans need to chain further state.
    """
    rows = ticks.select(*keys, "seq", "price", "event_ts", tumbling(seconds).alias("window"))
    bars = rows.groupBy(*keys, "window").agg(*price_aggs(seconds, extremes))
    value_cols = ["first_price", "last_price"] + (["min_price", "max_price"] if extremes else [])
    if keep_window:
        return bars
    return bars.select(*keys, *window_bounds(), *value_cols)


def volume_bars(candles: DataFrame, keys=PRICE_BAR_KEYS, seconds: int = 10, keep_window: bool = False,
                vol_name: str = "vol_10s", notional_name: str = "notional_10s") -> DataFrame:
    """Summed candle volume and notional per key and window.

    Candles are summed as they come: a re-sent candle counts again. NULL values
    are skipped; a bar whose values are all NULL sums to NULL.
    """
    rows = candles.filter(F.col("event_ts").isNotNull()).select(
        *keys, "candle_acc_trade_volume", "candle_acc_trade_price", tumbling(seconds).alias("window"))
    bars = rows.groupBy(*keys, "window").agg(
        F.sum("candle_acc_trade_volume").alias(vol_name), F.sum("candle_acc_trade_price").alias(notional_name))
    if keep_window:
        return bars
    return bars.select(*keys, *window_bounds(), vol_name, notional_name)


def volume_baseline(candles: DataFrame, keys=PAIR_KEYS) -> DataFrame:
    """One-minute traded volume and notional per key: the spike baseline."""
    bars = volume_bars(candles, keys, 60, keep_window=True,
                       vol_name="baseline_vol_1m", notional_name="baseline_notional_1m")
    return bars.select(*keys, F.col("window.start").alias("minute_ts"), "baseline_vol_1m", "baseline_notional_1m")


def minute_close(ticks: DataFrame, keys=CLOSE_KEYS, required=CLOSE_KEYS) -> DataFrame:
    """Close per key and UTC minute: the price of the last tick by (event time, seq).

    Ticks need an event time and the ``required`` columns; other key columns
    may be NULL and then form their own group. NULL prices are kept, so a
    minute whose last tick has no price closes NULL.
    """
    need = F.col("event_ts").isNotNull()
    for k in required:
        need = need & F.col(k).isNotNull()
    rows = ticks.filter(need).select(*keys, "seq", "price", "event_ts", tumbling(60).alias("window"))
    key = order_key(F.col("event_ts"), F.col("seq"), F.col("window.start"))
    bars = rows.groupBy(*keys, "window").agg(F.max_by("price", key).alias("close"))
    return bars.select(*keys, F.col("window.start").alias("minute_ts"), "close")


BAR_SIZES = {"1m": 60, "5m": 300, "15m": 900, "1h": 3600}


def distinct_candles(candles: DataFrame) -> DataFrame:
    """One-second candles with an event time, each re-sent record counted once.

    ``candles`` carry the ``digest`` of their record's bytes. Equal records have
    equal fields, so these can be grouping keys and nothing is joined back.
    """
    rows = candles.filter(F.col("event_ts").isNotNull() & F.col("type").isin("kline.1s", "candle.1s"))
    return rows.groupBy("digest", *PRICE_BAR_KEYS, "event_ts", "opening_price", "high_price", "low_price", "trade_price",
                        "candle_acc_trade_volume", "candle_acc_trade_price").agg(F.min("seq").alias("seq"))


def ohlcv_bars(candles: DataFrame, sizes: dict[str, int] = BAR_SIZES) -> DataFrame:
    """Open, high, low, close, volume and average price per series for every bar size.

    Candles are summed up to minutes, and minutes to the larger bars. Missing
    values are skipped; a bar without any is NULL there. Batch only.
    """
    def first_and_last(opening: str, closing: str, order: Column) -> list[Column]:
        return [F.min_by(opening, F.when(F.col(opening).isNotNull(), order)).alias("open_price"),
                F.max_by(closing, F.when(F.col(closing).isNotNull(), order)).alias("close_price")]

    volume, notional = F.col("candle_acc_trade_volume"), F.col("candle_acc_trade_price")
    both = volume.isNotNull() & notional.isNotNull()
    minutes = candles.withColumn("window", tumbling(60)).groupBy(*PRICE_BAR_KEYS, "window").agg(
        *first_and_last("opening_price", "trade_price", order_key(F.col("event_ts"), F.col("seq"), F.col("window.start"))),
        F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.sum(volume).alias("volume"), F.sum(notional).alias("notional"), F.sum(F.when(both, volume)).alias("priced_volume"),
        F.sum(F.when(both, notional)).alias("priced_notional"), F.count("*").alias("candle_count"))
    size = F.explode(F.array(*[F.struct(F.lit(n).alias("bar_size"), F.lit(s).alias("seconds")) for n, s in sizes.items()]))
    minutes = minutes.select("*", F.unix_seconds("window.start").alias("at"), size.alias("size")).select("*", "size.*")
    bars = minutes.withColumn("start", F.col("at") - F.pmod("at", "seconds")).groupBy(
        *PRICE_BAR_KEYS, "bar_size", "seconds", "start").agg(
        *first_and_last("open_price", "close_price", F.col("at")), F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"), F.sum("volume").alias("volume"), F.sum("notional").alias("notional"),
        F.try_divide(F.sum("priced_notional"), F.sum("priced_volume")).alias("vwap"), F.sum("candle_count").alias("candle_count"))
    return bars.select(*PRICE_BAR_KEYS, "bar_size", F.timestamp_seconds("start").alias("window_start"),
                       F.timestamp_seconds(F.col("start") + F.col("seconds")).alias("window_end"), "open_price", "high_price",
                       "low_price", "close_price", "volume", "notional", "vwap", "candle_count")
