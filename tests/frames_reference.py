"""A plain-Python normaliser of captured frames, used as a brute-force
reference for the Spark normalisation job."""

from __future__ import annotations

import datetime as dt
import json
import math

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

REQUIRED = {
    ("binance", "tick"): (["s"], ["c", "v", "P", "E"], []),
    ("binance", "candle"): (["s", "k", "k.i"], ["E", "k.o", "k.h", "k.l", "k.c", "k.v", "k.q"], []),
    ("upbit", "tick"): (["code"], ["trade_price", "acc_trade_volume_24h", "signed_change_rate", "timestamp"], []),
    ("upbit", "candle"): (["code"], ["timestamp"], ["opening_price", "high_price", "low_price", "trade_price",
                                                    "candle_acc_trade_volume", "candle_acc_trade_price"]),
}
MISSING = object()


def _reject_constant(name):
    raise ValueError(name)


def parse(payload):
    try:
        return json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return MISSING


def lookup(obj, path):
    cur = obj
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return MISSING
        cur = cur[part]
    return cur


def as_number(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        v = float(x)
    elif isinstance(x, str):
        try:
            v = float(x)
        except ValueError:
            return None
    else:
        return None
    return v if math.isfinite(v) else None


def as_long(x):
    """An event time as a 64-bit integer: exact for integers, truncated otherwise."""
    if isinstance(x, int) and not isinstance(x, bool):
        v = x
    elif isinstance(x, str):
        try:
            v = int(x)
        except ValueError:
            v = int(float(x))
    else:
        v = int(x)
    return v if -2**63 <= v < 2**63 else None


def iso(ms):
    if ms is None:
        return None
    try:
        return (EPOCH + dt.timedelta(milliseconds=ms)).isoformat()
    except OverflowError:
        return None


def route(feed, payload):
    obj = parse(payload)
    if obj is MISSING:
        return "bad_json", False, None
    if not isinstance(obj, dict):
        return "not_object", False, None
    if feed == "binance":
        data = obj.get("data")
        wrapped = isinstance(data, dict)
        msg = data if wrapped else obj
        e = msg.get("e")
        return ("tick" if e == "24hrTicker" else "candle" if e == "kline" else "unknown"), wrapped, msg
    if feed == "upbit":
        t = obj.get("type")
        return ("tick" if t == "ticker" else "candle" if t == "candle.1s" else "unknown"), False, obj
    return "unknown", False, obj


def reject_reason(feed, r, msg):
    if r == "bad_json":
        return "bad_json"
    if r not in ("tick", "candle"):
        return None
    texts, numbers, nullable = REQUIRED[(feed, r)]
    if any(lookup(msg, p) is MISSING for p in texts + numbers + nullable):
        return "missing_field"
    if any(as_number(lookup(msg, p)) is None for p in numbers):
        return "bad_number"
    if any(lookup(msg, p) is not None and as_number(lookup(msg, p)) is None for p in nullable):
        return "bad_number"
    if feed == "upbit" and "-" not in str(msg.get("code")):
        return "bad_symbol"
    return None


def binance_symbol(s):
    for q in ("USDT", "USDC"):
        if s.endswith(q):
            return q, s[:-4]
    return "UNKNOWN", s


def normalise(frame_id, feed, payload):
    """(route, wrapped, reason, record or None) of one frame."""
    r, wrapped, msg = route(feed, payload)
    reason = reject_reason(feed, r, msg)
    if reason is not None or r not in ("tick", "candle"):
        return r, wrapped, reason, None
    num = lambda p: as_number(lookup(msg, p))
    rec = {"frame_id": frame_id, "kind": r, "exchange": feed}
    if feed == "binance":
        quote, asset = binance_symbol(msg["s"])
        rec.update(market=f"{quote}-{asset}", asset=asset)
        ms = as_long(lookup(msg, "E"))
    else:
        code = msg["code"]
        rec.update(market=code, asset=code.split("-")[1])
        ms = as_long(lookup(msg, "timestamp"))
    rec["timestamp"] = ms
    if r == "tick":
        if feed == "binance":
            rec.update(price=num("c"), acc_vol_24h=num("v"), signed_change_rate=num("P") / 100)
        else:
            rec.update(price=num("trade_price"), acc_vol_24h=num("acc_trade_volume_24h"),
                       signed_change_rate=num("signed_change_rate"))
        rec.update(event_time_ms=ms, event_time=iso(ms), minute_ts=None if ms is None else iso(ms - ms % 60000))
    else:
        if feed == "binance":
            rec.update(type="kline." + str(lookup(msg, "k.i")), opening_price=num("k.o"), high_price=num("k.h"),
                       low_price=num("k.l"), trade_price=num("k.c"), candle_acc_trade_volume=num("k.v"),
                       candle_acc_trade_price=num("k.q"))
        else:
            rec.update(type=msg["type"], opening_price=num("opening_price"), high_price=num("high_price"),
                       low_price=num("low_price"), trade_price=num("trade_price"),
                       candle_acc_trade_volume=num("candle_acc_trade_volume"),
                       candle_acc_trade_price=num("candle_acc_trade_price"))
    return r, wrapped, reason, rec
