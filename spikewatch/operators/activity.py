"""How markets move: against their own past, together, and in episodes. Batch only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions import order_key, ratio_change
from spikewatch.operators.bars import PRICE_BAR_KEYS, price_aggs, price_bars, tumbling, window_bounds
from spikewatch.operators.decode import complete_ticks
from spikewatch.operators.signals import spike_filter, with_features

# Markets whose quote currency is money and not another coin.
MONEY_MARKETS = r"^(USDT|USDC|KRW)-"


def _series_records(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Complete ticks and candles with an event time as one row set, missing keys included."""
    none = F.lit(None).cast("double")
    t = complete_ticks(ticks).select(*PRICE_BAR_KEYS, "event_ts", "seq", "price", none.alias("vol"), none.alias("notional"),
                                     F.lit(True).alias("is_tick"))
    c = candles.where("event_ts IS NOT NULL").select(
        *PRICE_BAR_KEYS, "event_ts", "seq", none.alias("price"), F.col("candle_acc_trade_volume").alias("vol"),
        F.col("candle_acc_trade_price").alias("notional"), F.lit(False).alias("is_tick"))
    return t.unionByName(c).withColumn("window", tumbling(10))


def market_wide_moves(ticks: DataFrame, threshold: float = 0.001) -> DataFrame:
    """How many assets moved up or down in each 10 s window, and the median move.

    An asset's move is the median over its markets priced in money, on all
    exchanges, so it counts once however many markets list it.
    """
    usable = complete_ticks(ticks).where((F.col("price") > 0) & F.col("asset").isNotNull() & F.col("market").rlike(MONEY_MARKETS))
    bars = price_bars(usable, extremes=False).withColumn("ret", ratio_change(F.col("last_price"), F.col("first_price")))
    assets = bars.groupBy("asset", "window_start", "window_end").agg(F.median("ret").alias("ret"))
    return assets.groupBy("window_start", "window_end").agg(
        F.count("*").alias("asset_count"), F.count_if(F.col("ret") >= threshold).alias("up_assets"),
        F.count_if(F.col("ret") <= -threshold).alias("down_assets"), F.median("ret").alias("market_return"))


def activity_scores(ticks: DataFrame, candles: DataFrame, past_seconds: int = 3600) -> DataFrame:
    """Every 10 s bar's move and volume as multiples of what its series did in the hour before.

    The usual move is the root of the mean squared return of the past bars, the
    usual volume the mean of the past windows that have one.
    """
    records = _series_records(ticks, candles).where("price > 0 OR NOT is_tick")
    bars = records.groupBy(*PRICE_BAR_KEYS, "window").agg(
        *price_aggs(10, extremes=False, when=F.col("is_tick")), F.sum("vol").alias("vol_10s"), F.count_if("is_tick").alias("n_ticks"))
    bars = bars.select("*", *window_bounds()).withColumn("return_10s", ratio_change(F.col("last_price"), F.col("first_price")))
    past = Window.partitionBy(*PRICE_BAR_KEYS).orderBy(F.unix_seconds("window_start")).rangeBetween(-past_seconds, -10)
    scored = bars.select(
        *PRICE_BAR_KEYS, "window_start", "window_end", "return_10s", F.count_if(F.col("n_ticks") > 0).over(past).alias("past_bars"),
        F.sqrt(F.avg(F.col("return_10s") * F.col("return_10s")).over(past)).alias("usual_move"), "vol_10s",
        F.avg("vol_10s").over(past).alias("usual_vol"), "n_ticks").where("n_ticks > 0")
    return scored.select(
        *PRICE_BAR_KEYS, "window_start", "window_end", "return_10s", "past_bars", "usual_move",
        F.try_divide(F.abs("return_10s"), "usual_move").alias("move_score"), "vol_10s", "usual_vol",
        F.try_divide("vol_10s", "usual_vol").alias("vol_score"))


def spike_episodes(ticks: DataFrame, candles: DataFrame, exchange: str = "binance", threshold: float = 0.001) -> DataFrame:
    """Neighbouring spike events of a series as one episode, with its whole move and volume.

    Two events belong together when at most one quiet window parts them. Ticks
    and candles meet in one aggregation to 10 s bars; everything after that
    works on bars, so an episode's length does not matter.
    """
    positive = F.when(F.col("price") > 0, F.col("price"))
    order = F.when(positive.isNotNull(), order_key(F.col("event_ts"), F.col("seq"), F.col("window.start")))
    records = _series_records(ticks, candles).where(F.col("exchange") == exchange)
    bars = records.groupBy(*PRICE_BAR_KEYS, "window").agg(
        *price_aggs(10, when=F.col("is_tick")), F.min_by("price", order).alias("first_positive"),
        F.max_by("price", order).alias("last_positive"), F.min(positive).alias("min_positive"), F.max(positive).alias("max_positive"),
        F.sum("vol").alias("vol"), F.sum("notional").alias("notional"))
    bars = with_features(bars.select("*", *window_bounds())).withColumn("spike", F.coalesce(spike_filter(threshold, True, None), F.lit(False)))
    series = Window.partitionBy(*PRICE_BAR_KEYS).orderBy("window_start")
    between = (F.lag("spike").over(series) & F.lead("spike").over(series) & (F.lag("window_end").over(series) == F.col("window_start"))
               & (F.lead("window_start").over(series) == F.col("window_end")))
    inside = bars.withColumn("inside", F.col("spike") | F.coalesce(between, F.lit(False))).where("inside")
    # A quiet window without any record has no bar: events around it are 10 s apart.
    apart = F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_end").over(series)) > 10
    numbered = inside.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("episode", F.sum("apart").over(series))
    start = F.col("window_start")
    episodes = numbered.groupBy(*PRICE_BAR_KEYS, "episode").agg(
        F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"), F.count_if("spike").alias("event_count"),
        F.min_by("first_positive", F.when(F.col("first_positive").isNotNull(), start)).alias("first_price"),
        F.max_by("last_positive", F.when(F.col("last_positive").isNotNull(), start)).alias("last_price"),
        F.min("min_positive").alias("min_price"), F.max("max_positive").alias("max_price"),
        F.coalesce(F.sum("vol"), F.lit(0.0)).alias("volume"), F.coalesce(F.sum("notional"), F.lit(0.0)).alias("notional"))
    return episodes.select(
        *PRICE_BAR_KEYS, "episode_start", "episode_end", "event_count", "first_price", "last_price", "min_price", "max_price",
        ratio_change(F.col("last_price"), F.col("first_price")).alias("episode_return"),
        ratio_change(F.col("max_price"), F.col("min_price")).alias("episode_range"), "volume", "notional")


def market_correlations(ticks: DataFrame) -> DataFrame:
    """Correlation of the minute returns of every two markets of an exchange.

    Each close also stands as the earlier close of the next minute, so one
    aggregation gives all returns. Markets then meet minute by minute: a
    minute's group holds one row for each listed market.
    """
    usable = complete_ticks(ticks).where("price > 0 AND exchange IS NOT NULL AND market IS NOT NULL")
    closes = price_bars(usable, ("exchange", "market"), 60, extremes=False)
    none = F.lit(None).cast("double")
    sides = F.explode(F.array(F.struct(F.col("window_start").alias("at"), F.col("last_price").alias("close"), none.alias("before")),
                              F.struct(F.col("window_end").alias("at"), none.alias("close"), F.col("last_price").alias("before"))))
    returns = (closes.select("exchange", "market", sides.alias("s")).select("exchange", "market", "s.*").groupBy("exchange", "market", "at")
               .agg((F.max("close") / F.max("before") - 1).alias("ret")).where("ret IS NOT NULL"))
    a = returns.select("exchange", "at", F.col("market").alias("market_a"), F.col("ret").alias("x"))
    b = returns.select("exchange", "at", F.col("market").alias("market_b"), F.col("ret").alias("y"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return a.join(b, ["exchange", "at"]).where("market_a < market_b").groupBy("exchange", "market_a", "market_b").agg(
        F.count("*").alias("minute_count"), F.when(varies, bounded).alias("correlation"))
