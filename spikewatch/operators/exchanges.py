"""Comparisons of the same asset on upbit (in won) and binance (in dollars). Batch only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.operators.bars import CLOSE_KEYS, price_bars


# Ticks and closes of each exchange's home market.
UPBIT = "(exchange = 'upbit' AND market = concat('KRW-', asset))"
BINANCE = "(exchange = 'binance' AND market = concat('USDT-', asset))"


def exchange_premium(closes: DataFrame) -> DataFrame:
    """How much dearer each asset is on upbit, minute by minute.

    ``closes`` has one close per exchange, asset, market and minute. The exchange
    rate of a minute is the median over all assets of won price to dollar price;
    the premium is an asset's distance from it in percent. Minutes without a
    positive close on both sides give no row.
    """
    pairs = (closes.filter(f"{UPBIT} OR {BINANCE}").filter("close > 0").groupBy("asset", "minute_ts")
             .agg(F.max(F.expr(f"CASE WHEN {UPBIT} THEN close END")).alias("upbit_close"),
                  F.max(F.expr(f"CASE WHEN {BINANCE} THEN close END")).alias("binance_close"))
             .withColumn("krw_per_usdt", F.col("upbit_close") / F.col("binance_close"))
             .filter(F.col("krw_per_usdt").isNotNull()))
    minute = Window.partitionBy("minute_ts")  # at most one row per listed asset
    return pairs.select(
        "*", F.median("krw_per_usdt").over(minute).alias("implied_rate"), F.count("*").over(minute).alias("pair_count"),
    ).select("asset", "minute_ts", "upbit_close", "binance_close", "krw_per_usdt", "implied_rate",
             ((F.col("krw_per_usdt") / F.col("implied_rate") - 1) * 100).alias("premium_pct"), "pair_count")


def _window_returns(ticks: DataFrame, seconds: int) -> DataFrame:
    """Close against the close of the window just before, where both exist.

    Every close also stands as the earlier close of the next window, so one
    aggregation pairs them, however long a series is.
    """
    closes = price_bars(ticks, CLOSE_KEYS, seconds, extremes=False)
    sides = F.explode(F.array(F.struct(F.col("window_start").alias("at"), F.col("last_price").alias("close"),
                                       F.lit(None).cast("double").alias("before")),
                              F.struct(F.col("window_end").alias("at"), F.lit(None).cast("double").alias("close"),
                                       F.col("last_price").alias("before"))))
    return (closes.select(*CLOSE_KEYS, sides.alias("s")).select(*CLOSE_KEYS, "s.*").groupBy(*CLOSE_KEYS, "at")
            .agg((F.max("close") / F.max("before") - 1).alias("ret")).filter(F.col("ret").isNotNull()))


def exchange_lead_lag(ticks: DataFrame, seconds: int = 10, furthest: int = 60) -> DataFrame:
    """Correlation of binance returns with upbit returns ``lag_s`` seconds later, per asset.

    A high correlation at a positive lag means that binance moves first. It is
    NULL with fewer than two pairs or where one side never changes.
    """
    usable = ticks.filter(f"{UPBIT} OR {BINANCE}").filter("event_ts IS NOT NULL AND price > 0")
    found = _window_returns(usable, seconds)
    lags = F.explode(F.sequence(F.lit(-furthest), F.lit(furthest), F.lit(seconds)))
    first = found.filter("exchange = 'binance'").select("asset", "at", F.col("ret").alias("x"), lags.alias("lag_s"))
    first = first.withColumn("at", F.timestamp_seconds(F.unix_seconds("at") + F.col("lag_s")))
    second = found.filter("exchange = 'upbit'").select("asset", "at", F.col("ret").alias("y"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return first.join(second, ["asset", "at"]).groupBy("asset", "lag_s").agg(
        F.count("*").alias("pair_count"), F.when(varies, correlation).alias("correlation"))
