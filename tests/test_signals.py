"""Worked cases for bars, spike events and confirmed spikes (one made-up series)."""

from helpers import candle_value, log_frame, tick_value
from spikewatch.operators import bars, decode, signals

TICKS = [(0, 100.0), (4000, 100.6), (9999, 100.5), (10000, 100.0), (15000, 100.2), (19000, 100.0),
         (20000, 100.0), (25000, 99.6), (30000, 100.0), (40000, 0.0), (41000, 5.0)]
CANDLES = [(1000, 20.0, 2000.0), (2000, 10.0, 1000.0), (11000, 10.0, 1000.0), (31000, 60.0, 6000.0)]


def _inputs(spark, extra_ticks=()):
    ticks = decode.decode_ticks(log_frame(spark, [tick_value(ms, p) for ms, p in list(TICKS) + list(extra_ticks)]))
    candles = decode.decode_candles(log_frame(spark, [candle_value(ms, v, n) for ms, v, n in CANDLES]))
    return ticks, candles


def _by_window(rows):
    return {r.window_start.second + 60 * r.window_start.minute: r for r in rows}


def test_price_bars_and_features(spark):
    ticks, _ = _inputs(spark)
    feats = _by_window(signals.with_features(bars.price_bars(ticks)).collect())
    assert abs(feats[0].return_10s - 0.005) < 1e-12 and abs(feats[0].range_10s - 0.006) < 1e-12
    assert feats[0].direction == "UP" and feats[0].pct_10s_round == 0.5
    assert feats[10].return_10s == 0.0 and feats[10].direction == "UP"
    assert feats[20].direction == "DOWN"
    assert feats[40].return_10s is None and feats[40].range_10s is None and feats[40].direction == "DOWN"
    for r in feats.values():
        assert r.min_price <= min(r.first_price, r.last_price) and max(r.first_price, r.last_price) <= r.max_price


def test_tie_on_millisecond_goes_to_higher_seq(spark):
    ticks, _ = _inputs(spark, extra_ticks=[(9999, 101.0)])
    assert _by_window(bars.price_bars(ticks).collect())[0].last_price == 101.0


def test_spike_events(spark):
    ticks, candles = _inputs(spark)
    got = _by_window(signals.spike_events(ticks, candles).collect())
    assert sorted(got) == [0, 10, 20]
    assert [got[w].vol_10s for w in (0, 10, 20)] == [30.0, 10.0, 0.0]
    assert got[0].notional_10s == 3000.0 and got[20].notional_10s == 0.0
    assert got[0].event_type == "spike_ticker_10s"
    assert sorted(_by_window(signals.spike_events(ticks, candles, use_range=False).collect())) == [0, 20]


def test_confirmed_spikes(spark):
    ticks, candles = _inputs(spark)
    rows = signals.minute_pairs(ticks, candles).collect()
    assert len(rows) == 15
    flags = [r.is_spike for r in rows]
    assert flags.count(True) == 4 and flags.count(None) == 2 and flags.count(False) == 9
    confirm = {r.volume_window_start.second: r.volume_confirm for r in rows}
    assert confirm == {0: True, 10: False, 30: True}
    assert {r.baseline_vol_1m for r in rows} == {100.0}


def test_volume_confirm_matches_pairs(spark):
    _, candles = _inputs(spark)
    got = {r.window_start.second: (r.vol_10s, r.baseline_vol_1m, r.volume_confirm)
           for r in signals.volume_confirm(candles).collect()}
    assert got == {0: (30.0, 100.0, True), 10: (10.0, 100.0, False), 30: (60.0, 100.0, True)}


def test_input_order_does_not_matter(spark):
    ticks, candles = _inputs(spark)
    shuffled = ticks.repartition(7).orderBy("price")
    a = sorted(map(tuple, signals.spike_events(ticks, candles).drop("event_created_at").collect()))
    b = sorted(map(tuple, signals.spike_events(shuffled, candles).drop("event_created_at").collect()))
    assert a == b
