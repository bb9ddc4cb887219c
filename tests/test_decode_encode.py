import json

from pyspark.sql import functions as F

from helpers import candle_value, log_frame, tick_value
from spikewatch.operators import decode, encode


def test_decode_ticks_dirty_values(spark):
    values = [
        tick_value(0, 100.5),
        tick_value(1, float("nan")),                 # bare NaN as Python writes it
        tick_value(2, "101"),                        # a price of the wrong kind
        '{"exchange": "binance", "market": "USDT-BTC", "pri',  # cut off mid-text
        "[1, 2]",
        "5",
        None,
        '{"exchange": "upbit", "timestamp": 1704067200000}',  # no event_time_ms
        tick_value(3, 99.0, note="x" * 5000),
        "{}",
    ]
    rows = {r.seq: r for r in decode.decode_ticks(log_frame(spark, values)).collect()}
    assert sorted(rows) == [0, 1, 2, 7, 8, 9]
    assert rows[0].price == 100.5 and rows[0].event_ts is not None
    assert rows[1].price is None and rows[1].exchange == "binance"
    assert rows[2].price is None and rows[2].event_time_ms is not None
    assert rows[7].event_time_ms is None and rows[7].event_ts is None
    assert rows[8].price == 99.0
    assert rows[9].exchange is None


def test_decode_candles_asset_from_market(spark):
    values = [candle_value(0, 2.0, 201.0, market="USDC-BTC", asset="BTCUSDC"),
              candle_value(1, None, 33.0, exchange="upbit", market="KRW-ETH", asset="ETH", typ="candle.1s"),
              candle_value(2, 1.0, 1.0, market="ODD", asset="ODDASSET")]
    rows = {r.seq: r for r in decode.decode_candles(log_frame(spark, values)).collect()}
    assert rows[0].asset == "BTC"
    assert rows[1].candle_acc_trade_volume is None and rows[1].candle_acc_trade_price == 33.0
    assert rows[2].asset == "ODDASSET"


def test_encode_round_trip(spark):
    values = [tick_value(0, 100.5), tick_value(1, None), tick_value(2, 1e-9, exchange="upbit", market=None)]
    ticks = decode.decode_ticks(log_frame(spark, values))
    records = encode.encode_ticks(ticks)
    back = decode.decode_ticks(records.select(F.col("seq").alias("offset"), "value")).drop("event_ts")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ticks.drop("event_ts").collect()))
    rows = {r.seq: r for r in records.collect()}
    assert rows[2].key is None
    doc = json.loads(bytes(rows[1].value))
    assert "price" in doc and doc["price"] is None and len(doc) == 9


def test_undecodable(spark):
    from spikewatch.schemas import TICK_FIELDS
    values = [tick_value(0, 1.0), "{bad", '{"exchange": "binance"}', "[]"]
    got = {(r.offset, r.reason) for r in decode.undecodable(log_frame(spark, values), "tick", TICK_FIELDS).collect()}
    assert got == {(1, "not_json"), (2, "no_event_time"), (3, "not_json")}


def test_invalid_utf8_gives_no_row(spark):
    from spikewatch.schemas import TOPIC_RECORD
    good = tick_value(0, 1.0).encode("utf-8")
    bad = good.replace(b'"BTC"', b'"\xff\xfe"')  # made-up corrupt bytes
    df = spark.createDataFrame([(0, 0, None, good, None), (1, 0, None, bad, None)], TOPIC_RECORD)
    assert [r.seq for r in decode.decode_ticks(df).collect()] == [0]
    from spikewatch.schemas import TICK_FIELDS
    rows = decode.undecodable(df, "tick", TICK_FIELDS).collect()
    assert [(r.offset, r.reason) for r in rows] == [(1, "not_json")]


def test_text_field_of_wrong_kind_is_null(spark):
    values = ['{"exchange": 7, "market": "USDT-BTC", "asset": {"a": 1}, "price": 1.0, "event_time_ms": 1704067200000}']
    r = decode.decode_ticks(log_frame(spark, values)).first()
    assert (r.exchange, r.market, r.asset, r.price) == (None, "USDT-BTC", None, 1.0)
