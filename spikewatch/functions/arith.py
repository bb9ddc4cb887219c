"""Guarded arithmetic for bar features, and the tie-break order key."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_change(new: Column, base: Column) -> Column:
    """``(new - base) / base``, NULL when ``base`` is NULL or 0."""
    return F.try_divide(new - base, base)


def pct_round(ret: Column) -> Column:
    """A ratio as a percentage rounded to 3 decimals, halves away from zero.

    Spark rounds a double on its shortest decimal spelling, so 0.5005 gives 0.501.
    """
    return F.round(ret * F.lit(100.0), 3)


def direction(ret: Column) -> Column:
    """``UP`` for a zero or positive return, ``DOWN`` otherwise, NULL included."""
    return F.when(ret >= 0, F.lit("UP")).otherwise(F.lit("DOWN"))


def order_key(ts: Column, seq: Column, window_start: Column) -> Column:
    """One decimal ordering rows by ``(ts, seq)`` inside a window, for any long ``seq``.

    The millisecond offset from the window start is scaled past the range of a
    long and the sequence number added. ``min_by``/``max_by`` over a decimal stay
    in hash aggregation; a struct order would force a sort-based one.
    """
    offset = F.unix_millis(ts) - F.unix_millis(window_start)
    return offset.cast("decimal(12,0)") * F.lit(Decimal(2**64)) + seq.cast("decimal(20,0)")
