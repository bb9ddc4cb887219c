"""Spike signals over 10-second bars.

* Spike events: binance (by default) windows whose first-to-last return or
  high-low range reaches a threshold, with that window's candle volume.
* Confirmed spikes: every price bar paired with every volume bar of the same
  minute, flagging 0.3% moves and windows holding 30% of the minute's volume.
  The baseline is the total of the same minute, later windows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions import direction, pct_round, ratio_change
from spikewatch.operators.bars import (
    PAIR_KEYS, PRICE_BAR_KEYS, price_aggs, price_bars, tumbling, volume_bars, window_bounds,
)

SPIKE_EVENT_TYPE = "spike_ticker_10s"

SPIKE_EVENT_COLUMNS = [
    "event_type", "event_created_at", "exchange", "market", "asset", "window_start", "window_end",
    "first_price", "last_price", "min_price", "max_price", "pct_10s_round", "direction",
    "abs_return_10s", "range_10s", "vol_10s", "notional_10s",
]

CONFIRMED_COLUMNS = [
    "asset", "market", "minute_ts", "window_start", "window_end", "first_price", "last_price",
    "return_10s", "abs_return_10s", "price_spike", "pct_10s_round", "direction",
    "volume_window_start", "volume_window_end", "vol_10s", "notional_10s",
    "baseline_vol_1m", "baseline_notional_1m", "volume_confirm", "is_spike",
]


def with_features(bars: DataFrame, with_range: bool = True) -> DataFrame:
    """Return, absolute return, range, rounded percent move and direction of a bar."""
    ret = ratio_change(F.col("last_price"), F.col("first_price"))
    cols = {"return_10s": ret, "abs_return_10s": F.abs(ret)}
    if with_range:
        cols["range_10s"] = ratio_change(F.col("max_price"), F.col("min_price"))
    cols["pct_10s_round"] = pct_round(ret)
    cols["direction"] = direction(ret)
    return bars.withColumns(cols)


def ticks_and_candles(ticks: DataFrame, candles: DataFrame, keys, exchange: str | None,
                      need_price: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ticks and candles as one row set, so one aggregation builds both bars.

    ``keep`` names further columns that both have.
    """
    tick_ok = F.col("event_ts").isNotNull()
    if need_price:
        tick_ok = tick_ok & F.col("price").isNotNull()
    # Candles meet bars by SQL equality, so a candle with a NULL key never
    # contributes volume; dropping it here keeps the single aggregation
    # equivalent to the equality join.
    candle_ok = F.col("event_ts").isNotNull()
    for k in keys:
        candle_ok = candle_ok & F.col(k).isNotNull()
    if exchange is not None:
        tick_ok = tick_ok & (F.col("exchange") == exchange)
        candle_ok = candle_ok & (F.col("exchange") == exchange)
    nd = F.lit(None).cast("double")
    t = ticks.filter(tick_ok).select(*keys, "event_ts", "seq", "price", nd.alias("vol"), nd.alias("notional"),
                                     F.lit(True).alias("is_tick"), *keep)
    c = candles.filter(candle_ok).select(*keys, "event_ts", "seq", nd.alias("price"),
                                         F.col("candle_acc_trade_volume").alias("vol"),
                                         F.col("candle_acc_trade_price").alias("notional"),
                                         F.lit(False).alias("is_tick"), *keep)
    return t.unionByName(c)


def _series_bars(ticks: DataFrame, candles: DataFrame, exchange: str | None, keys, seconds: int) -> DataFrame:
    """Price and volume of each series' windows in one aggregation (ticks with a
    price and candles together); ``n_ticks`` tells the windows holding ticks."""
    rows = ticks_and_candles(ticks, candles, keys, exchange, need_price=True)
    rows = rows.withColumn("window", tumbling(seconds))
    is_tick = F.col("is_tick")
    bars = rows.groupBy(*keys, "window").agg(
        *price_aggs(seconds, extremes=True, when=is_tick),
        F.sum("vol").alias("vol_10s"), F.sum("notional").alias("notional_10s"),
        F.count_if(is_tick).alias("n_ticks"),
    )
    return bars.select(*keys, *window_bounds(), "first_price", "last_price", "min_price", "max_price",
                       "vol_10s", "notional_10s", "n_ticks")


def spike_filter(th_return: float, use_range: bool, th_range: float | None) -> Column:
    th_range = th_return if th_range is None else th_range
    hit = F.col("abs_return_10s") >= th_return
    if use_range:
        hit = hit | (F.col("range_10s") >= th_range)
    return hit


def spike_events(ticks: DataFrame, candles: DataFrame, exchange: str | None = "binance",
                 th_return: float = 0.001, use_range: bool = True, th_range: float | None = None,
                 keys=PRICE_BAR_KEYS, seconds: int = 10, created_at: Column | None = None) -> DataFrame:
    """Spike events with their window's candle volume and notional.

    Price bars come from ticks with event time and price; a bar qualifies when
    ``abs_return_10s >= th_return`` or, with ``use_range``, ``range_10s >=
    th_range``. Volume comes from candles of the same key and window, 0.0 when
    there are none. Ticks and candles go through one aggregation (a single
    shuffle) instead of two aggregations and a join; in a stream that is one
    stateful operator under the sources' common watermark.
    """
    bars = _series_bars(ticks, candles, exchange, keys, seconds).filter(F.col("n_ticks") > 0)
    events = with_features(bars).filter(spike_filter(th_return, use_range, th_range)).withColumns({
        "event_type": F.lit(SPIKE_EVENT_TYPE),
        "event_created_at": created_at if created_at is not None else F.current_timestamp(),
        "vol_10s": F.coalesce(F.col("vol_10s"), F.lit(0.0)),
        "notional_10s": F.coalesce(F.col("notional_10s"), F.lit(0.0)),
    })
    return events.select(*SPIKE_EVENT_COLUMNS)


def spike_volume_share(ticks: DataFrame, candles: DataFrame, exchange: str | None = "binance",
                       th_return: float = 0.001, use_range: bool = True, th_range: float | None = None,
                       keys=PRICE_BAR_KEYS, seconds: int = 10) -> DataFrame:
    """Spike events with the share of their minute's candle volume that fell in their window.

    The minute total covers every window of the series in that minute, with
    or without ticks, so it equals the sum of the minute's candles. It is
    summed over the at most 60/``seconds`` bars of each series and minute.
    ``vol_share`` is NULL when the minute traded nothing. Batch only (a
    window function).
    """
    bars = _series_bars(ticks, candles, exchange, keys, seconds)
    minute = Window.partitionBy(*keys, F.window("window_start", "1 minute").start)
    bars = bars.withColumn("minute_vol", F.coalesce(F.sum("vol_10s").over(minute), F.lit(0.0)))
    events = with_features(bars.filter(F.col("n_ticks") > 0)).filter(spike_filter(th_return, use_range, th_range))
    vol = F.coalesce(F.col("vol_10s"), F.lit(0.0))
    return events.select(*[k for k in ("exchange", "market", "asset") if k in keys], "window_start", "window_end",
                         "pct_10s_round", "direction", vol.alias("vol_10s"), "minute_vol",
                         F.try_divide(vol, F.when(F.col("minute_vol") > 0, F.col("minute_vol"))).alias("vol_share"))


def price_spike_flags(ticks: DataFrame, keys=PAIR_KEYS, seconds: int = 10, threshold: float = 0.003) -> DataFrame:
    """Every price bar per key with its features and ``price_spike`` flag.

    Ticks need only an event time; NULL prices are kept, so a bar's first or
    last price may be NULL and its return with it.
    """
    bars = price_bars(ticks.filter(F.col("event_ts").isNotNull()), keys, seconds, extremes=False)
    bars = with_features(bars, with_range=False).withColumns({
        "price_spike": F.col("abs_return_10s") >= threshold,
        "minute_ts": F.window("window_start", "1 minute").start,
    })
    return bars.select(*keys, "minute_ts", "window_start", "window_end", "first_price", "last_price",
                       "return_10s", "abs_return_10s", "price_spike", "pct_10s_round", "direction")


def _confirm(share: float) -> Column:
    base = F.col("baseline_vol_1m")
    return (base > 0) & (F.col("vol_10s") >= F.lit(share) * base)


def volume_confirm(candles: DataFrame, keys=PAIR_KEYS, seconds: int = 10, share: float = 0.3) -> DataFrame:
    """Each volume bar with its minute's total and whether it holds ``share`` of it.

    Bars are rolled up to their minute (at most 60/``seconds`` bars each), the
    minute total is summed there and the bars are unpacked again: no join and
    no unbounded group.
    """
    bars = volume_bars(candles, keys, seconds, keep_window=True)
    minute = bars.groupBy(*keys, F.window(F.window_time("window"), "1 minute").alias("minute")).agg(
        F.collect_list(F.struct(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                                "vol_10s", "notional_10s")).alias("bars"),
        F.sum("vol_10s").alias("baseline_vol_1m"), F.sum("notional_10s").alias("baseline_notional_1m"))
    out = minute.select(*keys, F.col("minute.start").alias("minute_ts"),
                        F.coalesce("baseline_vol_1m", F.lit(0.0)).alias("baseline_vol_1m"),
                        F.coalesce("baseline_notional_1m", F.lit(0.0)).alias("baseline_notional_1m"),
                        F.inline("bars"))
    # The baseline is looked up by SQL equality: a bar with a NULL key finds none.
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    out = out.withColumns({
        "baseline_vol_1m": F.when(keyed, F.col("baseline_vol_1m")).otherwise(F.lit(0.0)),
        "baseline_notional_1m": F.when(keyed, F.col("baseline_notional_1m")).otherwise(F.lit(0.0)),
    })
    out = out.withColumn("volume_confirm", _confirm(share))
    return out.select(*keys, "minute_ts", "window_start", "window_end", "vol_10s", "notional_10s",
                      "baseline_vol_1m", "baseline_notional_1m", "volume_confirm")


def minute_pairs(ticks: DataFrame, candles: DataFrame, keys=PAIR_KEYS, seconds: int = 10,
                 price_threshold: float = 0.003, share: float = 0.3) -> DataFrame:
    """Confirmed spikes: each price bar paired with each volume bar of its minute.

    1. Ticks (event time present, NULL prices kept) and candles are aggregated
       together into 10 s bars: one shuffle with map-side combining.
    2. Bars roll up to their minute, collecting the minute's price bars and
       volume bars (at most six each) and summing the minute's volume.
    3. Both lists are unpacked, giving the at most 6 x 6 pairs of the minute.

    The same plan runs on streams: the roll-up is keyed by a window of the bar
    window, so the watermark carries through both stateful steps.
    """
    rows = ticks_and_candles(ticks, candles, keys, None, need_price=False)
    # Bars pair by SQL equality of their keys: a bar with a NULL key pairs with nothing.
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    rows = rows.withColumn("window", tumbling(seconds))
    is_tick = F.col("is_tick")
    bars = rows.groupBy(*keys, "window").agg(
        *price_aggs(seconds, extremes=False, when=is_tick),
        F.sum("vol").alias("vol_10s"), F.sum("notional").alias("notional_10s"),
        F.count_if(is_tick).alias("n_ticks"), F.count_if(~is_tick).alias("n_candles"),
    )
    has_candles = F.col("n_candles") > 0
    price_bar = F.struct(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "first_price", "last_price")
    volume_bar = F.struct(F.col("window.start").alias("volume_window_start"),
                          F.col("window.end").alias("volume_window_end"), "vol_10s", "notional_10s")
    minute = bars.groupBy(*keys, F.window(F.window_time("window"), "1 minute").alias("minute")).agg(
        F.collect_list(F.when(F.col("n_ticks") > 0, price_bar)).alias("price_bars"),
        F.collect_list(F.when(has_candles, volume_bar)).alias("volume_bars"),
        F.sum(F.when(has_candles, F.col("vol_10s"))).alias("baseline_vol_1m"),
        F.sum(F.when(has_candles, F.col("notional_10s"))).alias("baseline_notional_1m"),
    )
    prices = minute.select(*keys, F.col("minute.start").alias("minute_ts"),
                           F.coalesce("baseline_vol_1m", F.lit(0.0)).alias("baseline_vol_1m"),
                           F.coalesce("baseline_notional_1m", F.lit(0.0)).alias("baseline_notional_1m"),
                           "volume_bars", F.inline("price_bars"))
    pairs = prices.select(*[c for c in prices.columns if c != "volume_bars"], F.inline("volume_bars"))
    pairs = with_features(pairs, with_range=False).withColumns({
        "price_spike": F.col("abs_return_10s") >= price_threshold,
        "volume_confirm": _confirm(share),
    }).withColumn("is_spike", F.col("price_spike") & F.col("volume_confirm"))
    return pairs.select(*CONFIRMED_COLUMNS)
