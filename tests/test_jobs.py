"""Jobs without reference SQL, checked against brute-force answers on the sf0.01 tables."""

import math

import pandas as pd
from pyspark.sql import functions as F

from frames_reference import normalise
from helpers import candle_value, log_frame, tick_value
from spikewatch.operators import decode, encode, signals
from spikewatch.plans import jobs


def test_quantiles_within_rank_error(spark, sf001):
    feats = jobs.bar_features(spark, sf001).filter(F.col("abs_return_10s").isNotNull()).toPandas()
    got = jobs.abs_return_quantiles_10s(spark, sf001).toPandas()
    assert len(got) == feats.groupby(["exchange", "asset", "market"]).ngroups
    for row in got.itertuples():
        vals = sorted(feats[(feats.exchange == row.exchange) & (feats.asset == row.asset)
                            & (feats.market == row.market)].abs_return_10s)
        n = len(vals)
        assert row.bar_count == n
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99), (0.999, row.q999)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_canonical_symbols(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/raw_frames.parquet")
    counts = {}
    for fid, feed, payload in zip(raw.frame_id, raw.feed, raw.payload):
        r, w, reason, rec = normalise(fid, feed, payload)
        if rec is not None:
            import json
            msg = json.loads(payload)
            msg = msg["data"] if feed == "binance" and isinstance(msg.get("data"), dict) else msg
            sym = msg["s"] if feed == "binance" else msg["code"]
            key = (feed, sym)
            counts[key] = (rec["market"], counts.get(key, (None, 0))[1] + 1)
    got = {(r.exchange, r.symbol): (r.market, r.frame_count, r.quote, r.asset)
           for r in jobs.canonical_symbols(spark, sf001).collect()}
    assert {k: v[:2] for k, v in got.items()} == counts
    for (ex, sym), (market, _, quote, asset) in got.items():
        assert market == f"{quote}-{asset}" or (ex == "upbit" and market == sym)


def test_archive_rerun_replaces_rows(spark, sf001):
    first = jobs.archive_ticks(spark, sf001).count()
    again = jobs.archive_ticks(spark, sf001)
    assert again.count() == first == jobs.ticks(spark, sf001).count()
    assert again.filter(F.col("event_date").isNull() != F.col("event_ts").isNull()).count() == 0


def test_candle_records_round_trip(spark):
    values = [candle_value(0, 2.0, 201.0, market="USDC-BTC", asset="BTCUSDC"),
              candle_value(1, None, 3.5, exchange="upbit", market="KRW-ETH", asset="ETH", typ="candle.1s")]
    candles = decode.decode_candles(log_frame(spark, values))
    back = decode.decode_candles(encode.encode_candles(candles).select(F.col("seq").alias("offset"), "value"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, candles.collect()))


def test_null_keys_never_pair(spark):
    ticks = decode.decode_ticks(log_frame(spark, [tick_value(0, 100.0, market=None), tick_value(5000, 101.0, market=None)]))
    candles = decode.decode_candles(log_frame(spark, [candle_value(1000, 5.0, 500.0, market=None)]))
    events = signals.spike_events(ticks, candles).collect()
    assert len(events) == 1 and events[0].vol_10s == 0.0
    assert signals.minute_pairs(ticks, candles).count() == 0
    confirm = signals.volume_confirm(candles).collect()
    assert len(confirm) == 1 and confirm[0].baseline_vol_1m == 0.0 and confirm[0].volume_confirm is False


def test_ingest_delay(spark, sf001):
    got = {(r.log, r.exchange): r for r in jobs.ingest_delay(spark, sf001).collect()}
    logs = pd.read_parquet(f"{sf001}/ticker_log.parquet")
    ticks = jobs.ticks(spark, sf001).select("seq", "exchange", "event_ts").toPandas()
    merged = ticks.merge(logs[["offset", "log_time"]], left_on="seq", right_on="offset")
    merged = merged[merged.event_ts.notna()]
    delay = (merged.log_time.dt.tz_localize(None) - merged.event_ts).dt.total_seconds() * 1000
    for ex, d in delay.groupby(merged.exchange):
        r = got[("tick", ex)]
        assert r.records == len(d) and r.max_delay_ms == round(d.max()) and r.over_30s == int((d > 30000).sum())
        assert r.min_delay_ms <= r.p50_delay_ms <= r.p90_delay_ms <= r.p99_delay_ms <= r.max_delay_ms


def test_quarantine_by_hour(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/raw_frames.parquet")
    want = {}
    for fid, feed, payload, at in zip(raw.frame_id, raw.feed, raw.payload, raw.received_at):
        reason = normalise(fid, feed, payload)[2]
        if reason:
            hour = at.tz_convert("UTC").tz_localize(None).floor("h")
            want[(feed, reason, hour)] = want.get((feed, reason, hour), 0) + 1
    got = {(r.feed, r.reject_reason, pd.Timestamp(r.hour_ts)): r.frame_count
           for r in jobs.quarantine_by_hour(spark, sf001).collect()}
    assert got == want


def test_subscription_health(spark, sf001):
    subs = pd.read_parquet(f"{sf001}/subscriptions.parquet")
    key = lambda exchange, symbol: (exchange, symbol.upper() if exchange == "binance" else symbol)
    active = {key(r.exchange, r.symbol) for r in subs.itertuples() if r.active}
    from spikewatch.operators import normalize
    from spikewatch.sources import read_frames
    frames = normalize.accepted_records(normalize.classify_frames(read_frames(spark, sf001))).select(
        "exchange", "symbol", "kind", "timestamp").collect()
    seen, newest = {}, {}
    for r in frames:
        ticks, candles, last = seen.get(key(r.exchange, r.symbol), (0, 0, 0))
        seen[key(r.exchange, r.symbol)] = (ticks + (r.kind == "tick"), candles + (r.kind == "candle"), max(last, r.timestamp))
        newest[r.exchange] = max(newest.get(r.exchange, 0), r.timestamp)
    got = {(r.exchange, r.symbol): r for r in jobs.subscription_health(spark, sf001).collect()}
    assert set(got) == active | set(seen) and {r.status for r in got.values()} >= {"delivering", "silent"}
    for k, r in got.items():
        want = "silent" if k not in seen else "delivering" if k in active else "unsubscribed"
        ticks, candles, last = seen.get(k, (0, 0, None))
        assert (r.status, r.tick_count, r.candle_count) == (want, ticks, candles)
        assert r.quiet_ms == (None if last is None else newest[k[0]] - last)
