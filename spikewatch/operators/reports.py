"""Reports over spike events, confirmed spikes and return gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_REPORT_COLUMNS = [
    "exchange", "market", "asset", "window_start", "window_end", "first_price", "last_price",
    "min_price", "max_price", "pct_10s_round", "direction", "abs_return_10s", "range_10s",
    "vol_10s", "notional_10s",
]


def latest_events(events: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest events by window start, numbered from 1.

    Ordering then limiting plans a top-k (each partition keeps its ``n`` best
    rows), so only ``n`` rows per partition meet in the final merge. Batch
    only; a stream reports the newest events of each micro-batch instead.
    """
    order = [F.col("window_start").desc(), "exchange", "market", "asset"]
    top = events.select(*EVENT_REPORT_COLUMNS).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), *EVENT_REPORT_COLUMNS)


def spike_counts_by_hour(events: DataFrame) -> DataFrame:
    """Events per exchange, asset and UTC hour, split by direction. Batch only."""
    hour = F.window("window_start", "1 hour").start.alias("hour_ts")
    return (events.groupBy("exchange", "asset", hour)
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_if(F.col("direction") == "UP").alias("up_count"),
                 F.count_if(F.col("direction") == "DOWN").alias("down_count")))


def cross_exchange_spikes(events: DataFrame, first: str = "binance", second: str = "upbit") -> DataFrame:
    """Pairs of events of two exchanges on the same asset and window.

    The events are grouped once by asset and window, collecting each
    exchange's events (at most one per market of the asset, so the lists stay
    as short as the market list), and the pairs are unpacked from the two
    lists. A self-join would compute the whole event pipeline twice, since
    each side's exchange filter is pushed below the aggregation. Batch only.
    """
    ev = F.struct(F.col("market"), F.col("pct_10s_round").alias("pct"), F.col("direction"))
    ex = F.col("exchange")
    grouped = (events.filter(F.col("asset").isNotNull() & ex.isin(first, second))
               .groupBy("asset", "window_start")
               .agg(F.collect_list(F.when(ex == first, ev)).alias("a"),
                    F.collect_list(F.when(ex == second, ev)).alias("b")))
    pairs = (grouped.select("asset", "window_start", "b", F.explode("a").alias("x"))
             .select("asset", "window_start", "x", F.explode("b").alias("y")))
    return pairs.select("asset", "window_start", F.col("x.market").alias(f"{first}_market"),
                        F.col("y.market").alias(f"{second}_market"), F.col("x.pct").alias(f"{first}_pct"),
                        F.col("y.pct").alias(f"{second}_pct"),
                        (F.col("x.direction") == F.col("y.direction")).alias("same_direction"))


def return_gap_extremes(gaps: DataFrame, n: int = 10) -> DataFrame:
    """Per asset, the ``n`` minutes with the widest absolute return gap.

    ``row_number() <= n`` lets Spark limit each partition to ``n`` rows per
    asset before the shuffle, so the per-asset sort never sees a whole series.
    Batch only.
    """
    w = Window.partitionBy("asset").orderBy(F.abs("ret_gap_pp").desc(), F.col("minute_ts").asc())
    return (gaps.filter(F.col("ret_gap_pp").isNotNull())
            .withColumn("rank_no", F.row_number().over(w).cast("int"))
            .filter(F.col("rank_no") <= n)
            .select("asset", "rank_no", "minute_ts", "ret_gap_pp", "upbit_ret_1m", "binance_ret_1m"))


def abs_return_quantiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5/0.9/0.99/0.999 quantiles of the absolute 10 s return per series.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot series is
    summarised in parallel; rank error is at most ``n / accuracy``. Batch only.
    """
    q = F.percentile_approx("abs_return_10s", [0.5, 0.9, 0.99, 0.999], accuracy)
    agg = (features.filter(F.col("abs_return_10s").isNotNull())
           .groupBy("exchange", "asset", "market")
           .agg(F.count(F.lit(1)).alias("bar_count"), q.alias("q")))
    return agg.select("exchange", "asset", "market", "bar_count",
                      *[F.col("q")[i].alias(name) for i, name in enumerate(["q50", "q90", "q99", "q999"])])


def confirmed_spike_counts(pairs: DataFrame) -> DataFrame:
    """Per asset and market: pairs, and how many are spikes, not, or unknown. Batch only."""
    s = F.col("is_spike")
    return (pairs.groupBy("asset", "market")
            .agg(F.count(F.lit(1)).alias("pair_count"), F.count_if(s).alias("spike_true"),
                 F.count_if(~s).alias("spike_false"), F.count_if(s.isNull()).alias("spike_null"),
                 F.count_if(s & (F.col("volume_window_start") == F.col("window_start"))).alias("same_window_true")))
