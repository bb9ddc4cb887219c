"""Feed normalisation on made-up frames and against a plain-Python normaliser."""

import pandas as pd

from compare import differences
from frames_reference import normalise
from helpers import frames_frame
from spikewatch.operators import normalize
from spikewatch.plans import jobs

# Made-up exchange frames.
WRAPPED_TICK = ('{"stream":"btcusdt@ticker","data":{"e":"24hrTicker","E":1704067201120,"s":"BTCUSDT",'
                '"c":"100.5","v":"2000","P":"0.5"}}')
KLINE = '{"e":"kline","E":1704067202000,"s":"BTCUSDC","k":{"i":"1s","o":"100","h":"101","l":"99","c":"100.5","v":"2","q":"201"}}'
UPBIT_TICK = ('{"type":"ticker","code":"KRW-BTC","trade_price":140000,"acc_trade_volume_24h":30.5,'
              '"signed_change_rate":-0.01,"timestamp":1704067261000}')
UPBIT_CANDLE = ('{"type":"candle.1s","code":"KRW-ETH","opening_price":10,"high_price":12,"low_price":9,"trade_price":11,'
                '"candle_acc_trade_volume":null,"candle_acc_trade_price":33,"timestamp":1704067203000}')


def _classified(spark, frames):
    return normalize.classify_frames(frames_frame(spark, frames))


def test_worked_frames(spark):
    frames = [("binance", WRAPPED_TICK), ("binance", KLINE), ("upbit", UPBIT_TICK), ("upbit", UPBIT_CANDLE),
              ("binance", WRAPPED_TICK.replace('"s":"BTCUSDT"', '"s":"ETHBTC"')),
              ("binance", WRAPPED_TICK.replace('"c":"100.5"', '"c":"abc"')),
              ("binance", WRAPPED_TICK.replace('"c":"100.5",', '')),
              ("upbit", UPBIT_TICK.replace("KRW-BTC", "BTC")),
              ("binance", "{bad"), ("binance", '{"e":"trade"}'), ("upbit", '{"type":"orderbook"}'),
              ("upbit", "[]"), ("upbit", ""), ("binance", "PONG")]
    rows = {r.frame_id: r for r in _classified(spark, frames).collect()}
    t = rows[0]
    assert (t.kind, t.market, t.asset, t.price, t.signed_change_rate) == ("tick", "USDT-BTC", "BTC", 100.5, 0.005)
    assert t.event_time == "2024-01-01T00:00:01.120000+00:00" and t.minute_ts == "2024-01-01T00:00:00+00:00"
    assert t.wrapped
    k = rows[1]
    assert (k.kind, k.type, k.market, k.asset, k.candle_acc_trade_volume, k.candle_acc_trade_price) == \
        ("candle", "kline.1s", "USDC-BTC", "BTC", 2.0, 201.0)
    assert rows[2].event_time == "2024-01-01T00:01:01+00:00" and rows[2].asset == "BTC"
    assert rows[3].kind == "candle" and rows[3].candle_acc_trade_volume is None
    assert (rows[4].market, rows[4].asset) == ("UNKNOWN-ETHBTC", "ETHBTC")
    assert [rows[i].reject_reason for i in (5, 6, 7, 8)] == ["bad_number", "missing_field", "bad_symbol", "bad_json"]
    assert [rows[i].outcome for i in (9, 10, 11)] == ["dropped"] * 3
    assert [rows[i].route for i in (9, 11, 12, 13)] == ["unknown", "not_object", "bad_json", "bad_json"]


def test_every_frame_has_one_outcome(spark, sf001):
    summary = jobs.frame_validation_summary(spark, sf001).toPandas()
    frames = pd.read_parquet(f"{sf001}/raw_frames.parquet")
    assert summary.frame_count.sum() == len(frames)


def test_matches_plain_python_normaliser(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/raw_frames.parquet")
    routes, rejects, recs = [], [], []
    for fid, feed, payload in zip(raw.frame_id, raw.feed, raw.payload):
        r, w, reason, rec = normalise(fid, feed, payload)
        routes.append({"frame_id": fid, "route": r, "wrapped": w})
        if reason:
            rejects.append({"frame_id": fid, "reject_reason": reason})
        if rec:
            recs.append(rec)
    for got, want in [(jobs.route_frames(spark, sf001), pd.DataFrame(routes)),
                      (jobs.rejected_frames(spark, sf001), pd.DataFrame(rejects)),
                      (jobs.normalize_feeds(spark, sf001), pd.DataFrame(recs))]:
        g = got.toPandas()
        cols = [c for c in want.columns if c in g.columns]
        assert differences(g, want, ["frame_id"], cols) == []


def test_subscribed_frames_match_case_rules(spark, sf001):
    got = jobs.subscribed_frames(spark, sf001).toPandas()
    subs = pd.read_parquet(f"{sf001}/subscriptions.parquet")
    active = subs[subs.active]
    binance = set(active[active.exchange == "binance"].symbol.str.upper())
    upbit = set(active[active.exchange == "upbit"].symbol)
    allowed = set()
    for m in binance:
        q = "USDT" if m.endswith("USDT") else "USDC" if m.endswith("USDC") else "UNKNOWN"
        allowed.add(("binance", f"{q}-{m[:-4] if q != 'UNKNOWN' else m}"))
    allowed |= {("upbit", c) for c in upbit}
    assert got.frame_id.is_unique
    assert all((e, m) in allowed for e, m in zip(got.exchange, got.market))


def _python_outcomes(sf):
    import json
    raw = pd.read_parquet(f"{sf}/raw_frames.parquet")
    out = []
    for fid, feed, payload in zip(raw.frame_id, raw.feed, raw.payload):
        r, w, reason, rec = normalise(fid, feed, payload)
        symbol = None
        if rec is not None:
            msg = json.loads(payload)
            msg = msg["data"] if feed == "binance" and isinstance(msg.get("data"), dict) else msg
            symbol = msg["s"] if feed == "binance" else msg["code"]
        out.append((fid, feed, rec["kind"] if rec else (reason or "dropped"), symbol))
    return out


def test_subscribed_frames_exact(spark, sf001):
    subs = pd.read_parquet(f"{sf001}/subscriptions.parquet")
    active = subs[subs.active]
    binance = set(active[active.exchange == "binance"].symbol.str.upper())
    upbit = set(active[active.exchange == "upbit"].symbol)
    want = {fid for fid, feed, outcome, sym in _python_outcomes(sf001)
            if sym is not None and ((feed == "binance" and sym.upper() in binance) or (feed == "upbit" and sym in upbit))}
    got = [r.frame_id for r in jobs.subscribed_frames(spark, sf001).select("frame_id").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_frame_validation_summary_exact(spark, sf001):
    want = {}
    for _, feed, outcome, _ in _python_outcomes(sf001):
        want[(feed, outcome)] = want.get((feed, outcome), 0) + 1
    got = {(r.feed, r.outcome): r.frame_count for r in jobs.frame_validation_summary(spark, sf001).collect()}
    assert got == want
