"""One-minute returns and the cross-exchange return gap.

A minute's return needs the close of the minute right before it; a missing
minute breaks the chain rather than reaching back to an older close. Instead of
a self-join of closes (or a ``lag`` over a whole series in one task), one
aggregation over two-minute windows sliding by a minute sees each minute
together with the one before it, with a conditional close for each half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions import order_key
from spikewatch.operators.bars import CLOSE_KEYS

PAIR_MS = 120_000


def _pair_rows(ticks: DataFrame, keys, exchanges: tuple[str, ...] | None = None) -> DataFrame:
    need = F.col("event_ts").isNotNull()
    for k in keys + ("exchange",):
        need = need & F.col(k).isNotNull()
    if exchanges is not None:
        need = need & F.col("exchange").isin(*exchanges)
    cols = dict.fromkeys((*keys, "exchange", "seq", "price", "event_ts"))
    rows = ticks.filter(need).select(*cols, F.window("event_ts", "2 minutes", "1 minute").alias("pair"))
    return rows.withColumns({
        "is_current": F.col("event_ts") >= F.col("pair.start") + F.expr("INTERVAL 1 MINUTE"),
        "ord": order_key(F.col("event_ts"), F.col("seq"), F.col("pair.start")),
    })


def _closes(prefix: str, extra: Column | None = None) -> list[Column]:
    cur, prev = F.col("is_current"), ~F.col("is_current")
    if extra is not None:
        cur, prev = cur & extra, prev & extra
    return [
        F.max_by("price", F.when(cur, F.col("ord"))).alias(f"{prefix}close"),
        F.count_if(cur).alias(f"{prefix}n_cur"),
        F.max_by("price", F.when(prev, F.col("ord"))).alias(f"{prefix}prev_close"),
        F.count_if(prev).alias(f"{prefix}n_prev"),
    ]


def _has_return(prefix: str) -> Column:
    prev = F.col(f"{prefix}prev_close")
    return (F.col(f"{prefix}n_cur") > 0) & (F.col(f"{prefix}n_prev") > 0) & prev.isNotNull() & (prev != 0)


def _ret(prefix: str) -> Column:
    return F.try_divide(F.col(f"{prefix}close"), F.col(f"{prefix}prev_close")) - F.lit(1.0)


def _minute_ts() -> Column:
    return (F.col("pair.start") + F.expr("INTERVAL 1 MINUTE")).alias("minute_ts")


def minute_returns(ticks: DataFrame, keys=CLOSE_KEYS) -> DataFrame:
    """Close, previous close and ``ret_1m = close / prev_close - 1`` per key and minute.

    Only minutes whose previous minute has a close that is neither NULL nor 0.
    """
    rows = _pair_rows(ticks, tuple(k for k in keys if k != "exchange"))
    agg = rows.groupBy(*keys, "pair").agg(*_closes(""))
    return (agg.filter(_has_return(""))
            .select(*keys, _minute_ts(), "close", "prev_close", _ret("").alias("ret_1m")))


def return_gap(ticks: DataFrame, first: str = "upbit", second: str = "binance") -> DataFrame:
    """Percentage-point gap between two exchanges' one-minute returns per asset.

    ``ret_gap_pp = (first_ret_1m - second_ret_1m) * 100`` for every asset and
    minute where both exchanges have a return. Markets of one asset on one
    exchange are mixed into one close. No currency conversion, no threshold.
    """
    rows = _pair_rows(ticks, ("asset",), (first, second))
    ex = F.col("exchange")
    agg = rows.groupBy("asset", "pair").agg(*_closes("a_", ex == first), *_closes("b_", ex == second))
    a_ret, b_ret = _ret("a_"), _ret("b_")
    return (agg.filter(_has_return("a_") & _has_return("b_"))
            .select("asset", _minute_ts(), a_ret.alias(f"{first}_ret_1m"), b_ret.alias(f"{second}_ret_1m"),
                    ((a_ret - b_ret) * F.lit(100.0)).alias("ret_gap_pp"),
                    F.col("a_close").alias(f"{first}_close"), F.col("b_close").alias(f"{second}_close")))
