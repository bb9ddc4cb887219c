"""Record schemas of the tick and candle topics and of captured frames."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L = T.StringType(), T.DoubleType(), T.LongType()

# Fields of a tick record as the normalisers publish it, in publishing order.
TICK_FIELDS: list[tuple[str, T.DataType]] = [
    ("exchange", S), ("market", S), ("asset", S), ("price", D), ("acc_vol_24h", D),
    ("signed_change_rate", D), ("event_time_ms", L), ("event_time", S), ("minute_ts", S),
]

# Fields of a candle record as the normalisers publish it, in publishing order.
CANDLE_FIELDS: list[tuple[str, T.DataType]] = [
    ("exchange", S), ("type", S), ("market", S), ("asset", S), ("opening_price", D), ("high_price", D),
    ("low_price", D), ("trade_price", D), ("candle_acc_trade_volume", D), ("candle_acc_trade_price", D),
    ("timestamp", L),
]

TICK_COLUMNS = [n for n, _ in TICK_FIELDS]
CANDLE_COLUMNS = [n for n, _ in CANDLE_FIELDS]

# A topic record as stored in a log dump or read from Kafka.
TOPIC_RECORD = T.StructType([
    T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("log_time", T.TimestampType()),
])

# A captured WebSocket frame.
RAW_FRAME = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("payload", T.StringType()),
])

# Feed subscriptions.
SUBSCRIPTION = T.StructType([
    T.StructField("sub_id", T.LongType()), T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])
