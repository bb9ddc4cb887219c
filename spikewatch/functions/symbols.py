"""Canonical market symbols: ``QUOTE-BASE`` markets and the base as asset.

Each helper takes a column name and returns a column; the ``*_sql`` forms give
the same expression as SQL text, for building wide projections in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binance symbol suffixes that are read as the quote currency.
BINANCE_QUOTES = ("USDT", "USDC")


def binance_quote_sql(c: str) -> str:
    """The quote of a binance symbol: a known suffix, else ``UNKNOWN``."""
    whens = " ".join(f"WHEN endswith({c}, '{q}') THEN '{q}'" for q in BINANCE_QUOTES)
    return f"(CASE WHEN {c} IS NULL THEN NULL {whens} ELSE 'UNKNOWN' END)"


def binance_asset_sql(c: str) -> str:
    """The base of a binance symbol: the symbol without a known quote suffix."""
    has_quote = " OR ".join(f"endswith({c}, '{q}')" for q in BINANCE_QUOTES)
    return f"(CASE WHEN {has_quote} THEN substr({c}, 1, length({c}) - 4) ELSE {c} END)"


def binance_market_sql(c: str) -> str:
    return f"concat({binance_quote_sql(c)}, '-', {binance_asset_sql(c)})"


def upbit_quote_sql(c: str) -> str:
    """The first ``-`` part of an upbit code (``KRW-BTC`` gives ``KRW``)."""
    return f"get(split({c}, '-', -1), 0)"


def upbit_asset_sql(c: str) -> str:
    """The second ``-`` part of an upbit code (``KRW-BTC`` gives ``BTC``)."""
    return f"get(split({c}, '-', -1), 1)"


def binance_quote(c: str) -> Column:
    return F.expr(binance_quote_sql(c))


def binance_asset(c: str) -> Column:
    return F.expr(binance_asset_sql(c))


def upbit_asset(c: str) -> Column:
    return F.expr(upbit_asset_sql(c))


def market_base(market: Column, fallback: Column) -> Column:
    """The text after the first ``-`` of a market, else ``fallback``."""
    pos = F.instr(market, "-")
    return F.when(pos > 0, market.substr(pos + 1, F.lit(1 << 30))).otherwise(fallback)
