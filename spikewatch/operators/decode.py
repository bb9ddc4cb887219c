"""Decoding topic records into typed tick and candle rows.

A record whose value is not valid UTF-8 JSON, or is JSON but not an object,
gives no row. Fields are matched by exact name; a missing field, JSON null, a
value of the wrong kind or a non-finite number gives NULL. ``seq`` is the
record's offset, the tie-break for ticks that share a millisecond, and
``event_ts`` the event time as an instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.functions import finite, market_base, millis_ts, utf8_text
from spikewatch.functions.jsonfields import json_struct, text_field
from spikewatch.schemas import CANDLE_FIELDS, TICK_FIELDS


def _typed(parsed, fields):
    cols = []
    for name, dtype in fields:
        c = parsed[name]
        if isinstance(dtype, T.DoubleType):
            c = finite(c)
        elif isinstance(dtype, T.StringType):
            c = text_field(c)
        cols.append(c.alias(name))
    return cols


def _parsed(records: DataFrame, fields, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each record parsed once, with ``is_object`` telling whether it is a JSON object.

    The parsed struct comes out of a one-row ``inline``, so later filters and
    columns read its fields instead of re-running the parser: without it the
    optimizer pushes each filter below the projection and parses every record
    once per condition.
    """
    text = utf8_text(F.col("value"))
    rows = records.select(F.col("offset").alias("seq"), "value", *keep,
                          F.inline(F.array(F.struct(json_struct(text, fields).alias("d")))))
    return rows.withColumn("is_object", F.col("d").isNotNull())


def decode_ticks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tick-topic records (``offset``, ``value``) to typed tick rows.

    ``keep`` names record columns (such as ``log_time``) to carry along.
    """
    p = _parsed(records, TICK_FIELDS, keep).filter("is_object")
    return (p.select("seq", *_typed(F.col("d"), TICK_FIELDS), *keep)
            .withColumn("event_ts", millis_ts(F.col("event_time_ms"))))


def decode_candles(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Candle-topic records to typed candle rows.

    The asset is the base of the market (the text after its first ``-``), so a
    binance candle published with the quote glued onto the asset (``BTCUSDC``)
    still meets the ticks of its market.
    """
    p = _parsed(records, CANDLE_FIELDS, keep).filter("is_object")
    cols = _typed(F.col("d"), CANDLE_FIELDS)
    out = p.select("seq", *cols, *keep)
    out = out.withColumn("asset", market_base(F.col("market"), F.col("asset")))
    return out.withColumn("event_ts", millis_ts(F.col("timestamp")))


def complete_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks usable by the spike jobs: event time and price both present."""
    return ticks.filter(F.col("event_ts").isNotNull() & F.col("price").isNotNull())


def ticks_by_minute(ticks: DataFrame) -> DataFrame:
    """Ticks with event time, asset and exchange, bucketed into their UTC minute.

    The minute comes from the epoch-millisecond event time; the written
    ``minute_ts`` text is carried but not trusted.
    """
    keep = F.col("event_ts").isNotNull() & F.col("asset").isNotNull() & F.col("exchange").isNotNull()
    return ticks.filter(keep).withColumn("minute_bucket", F.window("event_ts", "1 minute").start)


def undecodable(records: DataFrame, log: str, fields) -> DataFrame:
    """Records no job can use: ``not_json`` or ``no_event_time``.

    One pass over the log: the key and value text ride along the parse and
    only the rejected rows are kept.
    """
    time_field = "event_time_ms" if ("event_time_ms", T.LongType()) in fields else "timestamp"
    p = _parsed(records.select("offset", "key", "value"), fields, keep=("key",))
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
              .when(millis_ts(F.col("d")[time_field]).isNull(), F.lit("no_event_time")))
    return (p.select(F.lit(log).alias("log"), F.col("seq").alias("offset"), reason.alias("reason"),
                     F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
                     F.make_valid_utf8(F.col("value").cast("string")).alias("value"))
            .filter(F.col("reason").isNotNull()))
