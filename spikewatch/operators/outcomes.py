"""What prices did after a spike event. Batch only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.bars import price_bars

HORIZONS = (60, 300, 600)
EVENT_COLUMNS = ("exchange", "market", "asset", "window_start", "window_end", "direction", "last_price",
                 "abs_return_10s", "range_10s")


def spike_outcomes(events: DataFrame, ticks: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Whether each event's move had continued or reversed after every horizon.

    The later price is the first positive one in the minute that starts
    ``horizon_s`` seconds after the event's window; without one, it and the
    outcome are NULL. That minute is six whole 10 s windows, so events meet the
    first price of each window and not single ticks. NULL keys match NULL.
    """
    usable = ticks.filter(F.col("event_ts").isNotNull() & (F.col("price") > 0))
    firsts = price_bars(usable, ("exchange", "market", "asset"), 10, extremes=False).select(
        F.struct("exchange", "market", "asset", F.col("window_start").alias("at")).alias("series"), "first_price")
    asked = events.select(*EVENT_COLUMNS, F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_s"))
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(50), F.lit(10))).alias("wait"))
    at = F.timestamp_seconds(F.unix_seconds("window_end") + F.col("horizon_s") + F.col("wait"))
    met = asked.withColumn("wanted", F.struct("exchange", "market", "asset", at.alias("at"))).join(
        firsts, F.col("wanted").eqNullSafe(F.col("series")), "left")
    later = met.groupBy(*EVENT_COLUMNS, "horizon_s").agg(
        F.min_by("first_price", F.when(F.col("first_price").isNotNull(), F.col("wait"))).alias("later_price"))
    later = later.withColumn("later_return", F.try_divide("later_price", "last_price") - 1)
    same_way = F.when(F.col("later_return") > 0, "UP").otherwise("DOWN") == F.col("direction")
    outcome = (F.when(F.col("later_return") == 0, "flat").when(F.col("later_return").isNull(), None)
               .when(same_way, "continued").otherwise("reversed"))
    return later.select("exchange", "market", "asset", "window_start", "window_end", "horizon_s", "direction", "last_price",
                        "abs_return_10s", "range_10s", "later_price", "later_return", outcome.alias("outcome"))
