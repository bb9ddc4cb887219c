"""Builders for small made-up topic logs and frames used by the tests."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from spikewatch.schemas import TOPIC_RECORD

BASE = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC in epoch milliseconds


def tick_value(ms, price, exchange="binance", market="USDT-BTC", asset="BTC", **extra):
    d = {"exchange": exchange, "market": market, "asset": asset, "price": price, "acc_vol_24h": 1.0,
         "signed_change_rate": 0.0, "event_time_ms": BASE + ms, "event_time": "", "minute_ts": ""}
    d.update(extra)
    return json.dumps(d)


def candle_value(ms, vol, notional, exchange="binance", market="USDT-BTC", asset="BTC", typ="kline.1s"):
    return json.dumps({"exchange": exchange, "type": typ, "market": market, "asset": asset, "opening_price": 1.0,
                       "high_price": 1.0, "low_price": 1.0, "trade_price": 1.0, "candle_acc_trade_volume": vol,
                       "candle_acc_trade_price": notional, "timestamp": BASE + ms})


def log_frame(spark, values, start_offset=0):
    """A topic log DataFrame from JSON texts (None gives a NULL value)."""
    rows = [(start_offset + i, 0, None, None if v is None else v.encode("utf-8"), None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def frames_frame(spark, frames):
    schema = T.StructType([T.StructField("frame_id", T.LongType()), T.StructField("feed", T.StringType()),
                           T.StructField("payload", T.StringType())])
    return spark.createDataFrame([(i, f, p) for i, (f, p) in enumerate(frames)], schema)
