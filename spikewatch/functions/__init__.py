"""Column expressions shared by the operators: JSON field access, time
formatting and bucketing, guarded arithmetic and symbol canonicalisation."""

from spikewatch.functions.jsonfields import finite, json_struct, text_field, utf8_text
from spikewatch.functions.timefmt import iso_utc, iso_utc_minute, millis_ts, epoch_date
from spikewatch.functions.arith import ratio_change, pct_round, direction, order_key
from spikewatch.functions.symbols import binance_quote, binance_asset, upbit_asset, market_base

__all__ = [
    "finite", "json_struct", "text_field", "utf8_text",
    "iso_utc", "iso_utc_minute", "millis_ts", "epoch_date",
    "ratio_change", "pct_round", "direction", "order_key",
    "binance_quote", "binance_asset", "upbit_asset", "market_base",
]
