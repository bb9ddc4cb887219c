"""Laws of the activity jobs on small made-up logs, missing keys and empty logs included."""

from helpers import candle_value, log_frame, tick_value
from spikewatch.operators import activity, decode


def decoded(spark, ticks, candles=()):
    empty = log_frame(spark, [tick_value(0, 1.0)]).limit(0)
    return (decode.decode_ticks(log_frame(spark, ticks) if ticks else empty),
            decode.decode_candles(log_frame(spark, list(candles)) if candles else empty))


def test_one_quiet_window_does_not_part_an_episode(spark):
    moves = [0, 10, 30, 60]  # windows that spike; 20 is quiet with a tick, 40 and 50 part the last one
    ticks = [tick_value(s * 1000 + ms, p, asset=None) for s in moves for ms, p in ((0, 100.0), (5_000, 101.0))]
    ticks += [tick_value(22_000, 90.0, asset=None), tick_value(23_000, -5.0, asset=None), tick_value(42_000, 100.0, asset=None)]
    # Candles take their asset from the market, so only ticks can lack one.
    candles = [candle_value(s * 1000, 1.0, 2.0) for s in range(0, 70, 10)]
    found = activity.spike_episodes(*decoded(spark, ticks, candles)).orderBy("episode_start").collect()
    # The negative price makes its own window a spike, as it does for single events.
    assert [(r.episode_start.second, r.event_count) for r in found] in ([(0, 4), (0, 1)], [(0, 3), (0, 1)])
    assert (found[0].first_price, found[0].last_price, found[0].min_price, found[0].max_price) == (100.0, 101.0, 90.0, 101.0)
    assert found[0].volume == 0.0 and found[1].episode_start.minute == 1


def test_rescaled_prices_change_no_score(spark):
    prices = [100.0, 101.0, 100.5, 103.0, 102.0, 104.0, 104.0, 99.0]
    candles = [candle_value(i * 5_000, float(i), 1.0) for i in range(8)]
    scores = []
    for scale in (1.0, 8.0):
        ticks = [tick_value(i * 5_000, p * scale) for i, p in enumerate(prices)]
        rows = activity.activity_scores(*decoded(spark, ticks, candles)).orderBy("window_start").collect()
        scores.append([(r.past_bars, r.move_score, r.vol_score) for r in rows])
    assert scores[0] == scores[1] and [s[0] for s in scores[0]] == [0, 1, 2, 3]
    assert scores[0][0][1:] == (None, None)


def test_an_asset_counts_once(spark):
    ticks = [tick_value(ms, p, exchange=e, market=m, asset=a) for e, m, a, last in [
        ("binance", "USDT-BTC", "BTC", 101.0), ("upbit", "KRW-BTC", "BTC", 103.0), ("upbit", "KRW-ETH", "ETH", 99.0),
        ("upbit", "BTC-ETH", "ETH", 500.0), ("upbit", "KRW-XRP", None, 500.0)] for ms, p in ((0, 100.0), (9_000, last))]
    row = activity.market_wide_moves(decoded(spark, ticks)[0]).collect()
    assert len(row) == 1 and (row[0].asset_count, row[0].up_assets, row[0].down_assets) == (2, 1, 1)
    assert abs(row[0].market_return - 0.005) < 1e-12


def test_correlations_of_opposite_and_constant_markets(spark):
    ticks = []
    for minute, (a, b) in enumerate([(1.0, 1.0), (2.0, 0.5), (1.0, 1.0), (3.0, 0.4)]):
        ticks += [tick_value(minute * 60_000, p, market=m) for m, p in (("USDT-A", a), ("USDT-B", b), ("USDT-C", 5.0))]
    found = {(r.market_a, r.market_b): r for r in activity.market_correlations(decoded(spark, ticks)[0]).collect()}
    assert set(found) == {("USDT-A", "USDT-B"), ("USDT-A", "USDT-C"), ("USDT-B", "USDT-C")}
    assert -1 <= found["USDT-A", "USDT-B"].correlation < -0.9 and found["USDT-A", "USDT-C"].correlation is None
    assert {r.minute_count for r in found.values()} == {3}


def test_empty_logs(spark):
    logs = decoded(spark, [])
    assert activity.spike_episodes(*logs).count() == activity.activity_scores(*logs).count() == 0
    assert activity.market_wide_moves(logs[0]).count() == activity.market_correlations(logs[0]).count() == 0
