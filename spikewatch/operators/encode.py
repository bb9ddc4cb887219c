"""Encoding decoded rows back into topic records.

``key`` is the market as UTF-8 bytes and ``value`` the UTF-8 JSON of the
record's fields, with NULL columns written as JSON null rather than omitted, so
consumers always see the full field set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.schemas import CANDLE_COLUMNS, TICK_COLUMNS


def to_records(rows: DataFrame, fields: list[str], carry: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Rows as topic records: market as key, the JSON of ``fields`` as value."""
    value = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return rows.select(*carry, F.col("market").cast("binary").alias("key"), value.cast("binary").alias("value"))


def encode_ticks(ticks: DataFrame, carry: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Decoded ticks as tick-topic records."""
    return to_records(ticks, TICK_COLUMNS, carry)


def encode_candles(candles: DataFrame, carry: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Decoded candles as candle-topic records."""
    return to_records(candles, CANDLE_COLUMNS, carry)
