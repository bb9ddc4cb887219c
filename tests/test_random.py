"""Operators against plain-Python answers on seeded random made-up inputs,
with millisecond ties, NULL prices, gaps and repeated keys."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import BASE, candle_value, log_frame, tick_value
from spikewatch.functions import iso_utc
from spikewatch.operators import bars, decode, returns, signals

SERIES = [("binance", "USDT-BTC", "BTC"), ("upbit", "KRW-BTC", "BTC"), ("upbit", "USDT-BTC", "BTC"),
          ("binance", "USDT-ETH", "ETH")]


def _random_ticks(seed, n=600, span_ms=300_000):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        ex, market, asset = rng.choice(SERIES)
        ms = rng.randrange(0, span_ms, 250)  # coarse grid, so ticks share milliseconds
        price = None if rng.random() < 0.03 else round(rng.uniform(99, 101), 2)
        rows.append((ms, price, ex, market, asset))
    return rows


def _ticks_df(spark, rows):
    return decode.decode_ticks(log_frame(spark, [tick_value(ms, p, exchange=ex, market=m, asset=a)
                                                 for ms, p, ex, m, a in rows]))


def test_price_bars_random(spark):
    rows = _random_ticks(1)
    got = {(r.exchange, r.market, r.window_start): (r.first_price, r.last_price, r.min_price, r.max_price)
           for r in bars.price_bars(decode.complete_ticks(_ticks_df(spark, rows))).collect()}
    groups = defaultdict(list)
    for seq, (ms, p, ex, m, a) in enumerate(rows):
        if p is not None:
            groups[(ex, m, ms - ms % 10_000)].append((ms, seq, p))
    want = {}
    for (ex, m, w), ticks in groups.items():
        ticks.sort()
        ps = [t[2] for t in ticks]
        start = dt.datetime(2024, 1, 1) + dt.timedelta(milliseconds=w)
        want[(ex, m, start)] = (ticks[0][2], ticks[-1][2], min(ps), max(ps))
    assert got == want


def test_minute_pairs_random(spark):
    rng = random.Random(2)
    tick_rows = _random_ticks(3, n=300, span_ms=180_000)
    candle_rows = [(rng.randrange(0, 180_000, 1000), float(rng.randint(0, 9)), *rng.choice(SERIES)) for _ in range(150)]
    ticks = _ticks_df(spark, tick_rows)
    candles = decode.decode_candles(log_frame(spark, [candle_value(ms, v, v * 10, exchange=ex, market=m, asset=a)
                                                      for ms, v, ex, m, a in candle_rows]))
    got = {(r.market, r.window_start, r.volume_window_start): (r.first_price, r.vol_10s, r.baseline_vol_1m,
                                                                r.volume_confirm)
           for r in signals.minute_pairs(ticks, candles).collect()}
    prices, vols, minute = defaultdict(list), defaultdict(float), defaultdict(float)
    for seq, (ms, p, ex, m, a) in enumerate(tick_rows):
        prices[(a, m, ms - ms % 10_000)].append((ms, seq, p))
    for ms, v, ex, m, a in candle_rows:
        vols[(a, m, ms - ms % 10_000)] += v
        minute[(a, m, ms - ms % 60_000)] += v
    want = {}
    for (a, m, w), ts in prices.items():
        for (a2, m2, vw), v in vols.items():
            if (a2, m2) == (a, m) and vw - vw % 60_000 == w - w % 60_000:
                base = minute[(a, m, w - w % 60_000)]
                start = dt.datetime(2024, 1, 1)
                want[(m, start + dt.timedelta(milliseconds=w), start + dt.timedelta(milliseconds=vw))] = (
                    sorted(ts)[0][2], v, base, base > 0 and v >= 0.3 * base)
    assert got == want


def test_return_gap_random(spark):
    rng = random.Random(4)
    rows = []
    for minute in range(30):
        for ex, market in (("binance", "USDT-BTC"), ("upbit", "KRW-BTC")):
            if rng.random() < 0.2:
                continue  # a minute without ticks breaks the chain
            for _ in range(rng.randint(1, 3)):
                p = rng.choice([None, 0.0] + [float(rng.randint(90, 110))] * 8)
                rows.append((minute * 60_000 + rng.randrange(0, 60_000, 500), p, ex, market, "BTC"))
    got = {r.minute_ts: r for r in returns.return_gap(_ticks_df(spark, rows)).collect()}
    closes = {}
    for seq, (ms, p, ex, m, a) in enumerate(rows):
        key = (ex, ms // 60_000)
        if key not in closes or (ms, seq) > closes[key][0]:
            closes[key] = ((ms, seq), p)

    def ret(ex, minute):
        if (ex, minute) not in closes or (ex, minute - 1) not in closes:
            return False, None
        prev, cur = closes[(ex, minute - 1)][1], closes[(ex, minute)][1]
        if prev is None or prev == 0:
            return False, None
        return True, None if cur is None else cur / prev - 1
    want = {}
    for minute in range(30):
        (hu, u), (hb, b) = ret("upbit", minute), ret("binance", minute)
        if hu and hb:
            want[dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)] = (
                u, b, None if u is None or b is None else (u - b) * 100)
    assert set(got) == set(want)
    for k, (u, b, gap) in want.items():
        r = got[k]
        assert (r.upbit_ret_1m, r.binance_ret_1m) == (u, b)
        assert (gap is None and r.ret_gap_pp is None) or abs(r.ret_gap_pp - gap) < 1e-9


def test_iso_utc_random(spark):
    rng = random.Random(5)
    values = [BASE + rng.randrange(-10**12, 10**12) for _ in range(300)] + [BASE, BASE + 1, BASE + 999]
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = {r.ms: r.t for r in df.select("ms", iso_utc("ms").alias("t")).collect()}
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    assert got == {v: (epoch + dt.timedelta(milliseconds=v)).isoformat() for v in values}


def test_ten_second_volumes_sum_to_minute_volume(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(0, 600_000, 100), float(rng.randint(1, 50))) for _ in range(400)]
    candles = decode.decode_candles(log_frame(spark, [candle_value(ms, v, v) for ms, v in rows]))
    ten = bars.volume_bars(candles).withColumn("m", F.window("window_start", "1 minute").start) \
        .groupBy("m").agg(F.sum("vol_10s").alias("v"))
    minute = bars.volume_baseline(candles)
    a = {r.m: r.v for r in ten.collect()}
    b = {r.minute_ts: r.baseline_vol_1m for r in minute.collect()}
    assert a == b
