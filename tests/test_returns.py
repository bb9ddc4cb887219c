"""Minute returns and the return gap on a made-up pair of series."""

from helpers import log_frame, tick_value
from spikewatch.operators import bars, decode, returns

BINANCE = {0: 100.0, 1: 101.0, 3: 103.0, 4: 0.0, 5: 50.0}
UPBIT = {0: 1000.0, 1: 1020.0, 2: 1020.0, 3: 1071.0, 4: None, 5: 1100.0}


def _ticks(spark):
    values = []
    for minute, p in BINANCE.items():
        values.append(tick_value(minute * 60000 + 5000, 1.0))  # an earlier tick the close ignores
        values.append(tick_value(minute * 60000 + 30000, p))
    for minute, p in UPBIT.items():
        values.append(tick_value(minute * 60000 + 30000, p, exchange="upbit", market="KRW-BTC"))
    return decode.decode_ticks(log_frame(spark, values))


def test_minute_close_keeps_null_last_price(spark):
    closes = {(r.exchange, r.minute_ts.minute): r.close for r in bars.minute_close(_ticks(spark)).collect()}
    assert closes[("upbit", 4)] is None and closes[("binance", 1)] == 101.0


def test_minute_returns(spark):
    got = {(r.exchange, r.minute_ts.minute): r.ret_1m for r in returns.minute_returns(_ticks(spark)).collect()}
    assert set(got) == {("binance", 1), ("binance", 4), ("upbit", 1), ("upbit", 2), ("upbit", 3), ("upbit", 4)}
    assert abs(got[("binance", 1)] - 0.01) < 1e-12 and got[("binance", 4)] == -1.0
    assert got[("upbit", 4)] is None and got[("upbit", 2)] == 0.0


def test_return_gap(spark):
    rows = {r.minute_ts.minute: r for r in returns.return_gap(_ticks(spark)).collect()}
    assert sorted(rows) == [1, 4]
    assert abs(rows[1].ret_gap_pp - 1.0) < 1e-9
    assert rows[4].ret_gap_pp is None and rows[4].binance_ret_1m == -1.0 and rows[4].upbit_ret_1m is None


def test_swapping_exchanges_negates_the_gap(spark):
    t = _ticks(spark)
    a = {r.minute_ts: r.ret_gap_pp for r in returns.return_gap(t).collect()}
    b = {r.minute_ts: r.ret_gap_pp for r in returns.return_gap(t, "binance", "upbit").collect()}
    assert set(a) == set(b)
    for k in a:
        assert (a[k] is None and b[k] is None) or abs(a[k] + b[k]) < 1e-9


def test_null_market_forms_its_own_close(spark):
    values = [tick_value(1000, 1.0, market=None), tick_value(2000, 2.0), tick_value(3000, 3.0, market=None)]
    closes = bars.minute_close(decode.decode_ticks(log_frame(spark, values)), ("exchange", "asset", "market"),
                               bars.CLOSE_KEYS).collect()
    assert sorted((r.market or "", r.close) for r in closes) == [("", 3.0), ("USDT-BTC", 2.0)]
