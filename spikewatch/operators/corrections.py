"""Corrections of spike events that were published before late records arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions import order_key
from spikewatch.operators.bars import PRICE_BAR_KEYS, tumbling
from spikewatch.operators.quality import with_lateness
from spikewatch.operators.signals import spike_filter, ticks_and_candles, with_features

PRICES = ("first_price", "last_price", "min_price", "max_price")
VOLUMES = ("vol_10s", "notional_10s")
CORRECTION_COLUMNS = ["change", "exchange", "market", "asset", "window_start", "window_end", *PRICES, "pct_10s_round",
                      "direction", "abs_return_10s", "range_10s", *VOLUMES, "old_pct_10s_round", "old_vol_10s"]


def _bar(rows: Column) -> Column:
    """Price and volume of the bar's records that ``rows`` selects."""
    order = F.when(rows & F.col("is_tick"), order_key(F.col("event_ts"), F.col("seq"), F.col("window.start")))
    return F.struct(
        F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"),
        F.min(F.when(rows, F.col("price"))).alias("min_price"), F.max(F.when(rows, F.col("price"))).alias("max_price"),
        *[F.coalesce(F.sum(F.when(rows, F.col(c))), F.lit(0.0)).alias(f"{c}_10s") for c in ("vol", "notional")])


def _as_event(bars: DataFrame, version: str, th_return: float) -> DataFrame:
    """``bars`` with one version of each bar turned into a spike event, or NULL if it is none."""
    rows = with_features(bars.select("*", f"{version}.*"))
    event = F.struct(*PRICES, "pct_10s_round", "direction", "abs_return_10s", "range_10s", *VOLUMES)
    is_event = F.col("first_price").isNotNull() & spike_filter(th_return, True, None)
    return rows.withColumn(version, F.when(is_event, event)).select(bars.columns)


def spike_event_corrections(ticks: DataFrame, candles: DataFrame, exchange: str | None = "binance", th_return: float = 0.001,
                            lateness_seconds: int = 30, tolerance: float = 1e-9) -> DataFrame:
    """What late ticks and candles change about the spike events of the records that came in time.

    Each row adds, removes or changes one event; applied to the events of the
    punctual records, the rows give those of all records. Both versions of a
    bar come from one aggregation, and only bars with a late record go on.
    Batch only.
    """
    cols = [*PRICE_BAR_KEYS, "seq", "event_ts"]
    late = (F.coalesce("lateness_ms", F.lit(0)) > lateness_seconds * 1000).alias("late")
    t = with_lateness(ticks, [*cols, "price"]).select("*", late)
    c = with_lateness(candles, [*cols, "candle_acc_trade_volume", "candle_acc_trade_price"]).select("*", late)
    rows = ticks_and_candles(t, c, PRICE_BAR_KEYS, exchange, need_price=True, keep=("late",)).withColumn("window", tumbling(10))
    bars = (rows.groupBy(*PRICE_BAR_KEYS, "window")
            .agg(_bar(F.lit(True)).alias("new"), _bar(~F.col("late")).alias("old"), F.bool_or("late").alias("late"))
            .where("late"))

    both = _as_event(_as_event(bars, "new", th_return), "old", th_return)
    moved = F.lit(False)
    for c in PRICES:
        moved = moved | ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    for c in VOLUMES:
        a, b = F.col(f"new.{c}"), F.col(f"old.{c}")
        moved = moved | (F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b)))
    new, old = F.col("new").isNotNull(), F.col("old").isNotNull()
    change = F.when(new & ~old, "added").when(old & ~new, "removed").when(new & old & moved, "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "change", "exchange", "market", "asset", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), "new.*", F.col("old.pct_10s_round").alias("old_pct_10s_round"),
        F.col("old.vol_10s").alias("old_vol_10s")).select(*CORRECTION_COLUMNS)
