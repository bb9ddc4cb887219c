"""Time stamping and bucketing from epoch milliseconds.

All expressions work from epoch arithmetic, so results are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
# Epoch milliseconds of 0001-01-01 and of the last millisecond of 9999-12-31:
# the range a timestamp can hold.
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999


def millis_ts(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL outside the representable range."""
    return F.when(ms.between(MIN_MS, MAX_MS), F.timestamp_millis(ms))


def epoch_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / DAY_MS).cast("int"))


def iso_utc_sql(ms: str) -> str:
    """ISO-8601 UTC text of an epoch-millisecond instant, as SQL.

    ``yyyy-MM-ddTHH:mm:ss``, then ``.`` and six fraction digits only when the
    millisecond part is non-zero, then ``+00:00``, the way Python's
    ``datetime.isoformat`` writes an aware UTC time.
    """
    day = f"floor({ms} / {DAY_MS})"
    of_day = f"({ms} - {day} * {DAY_MS})"
    frac = f"pmod({ms}, 1000)"
    return (
        f"(CASE WHEN {ms} BETWEEN {MIN_MS} AND {MAX_MS} THEN concat("
        f"date_format(date_from_unix_date(CAST({day} AS INT)), 'yyyy-MM-dd'), 'T', "
        f"format_string('%02d:%02d:%02d', CAST({of_day} DIV 3600000 AS INT), "
        f"CAST(pmod({of_day}, 3600000) DIV 60000 AS INT), CAST(pmod({of_day}, 60000) DIV 1000 AS INT)), "
        f"CASE WHEN {frac} <> 0 THEN concat('.', lpad(CAST({frac} * 1000 AS STRING), 6, '0')) ELSE '' END, "
        f"'+00:00') END)"
    )


def iso_utc_minute_sql(ms: str) -> str:
    """ISO-8601 UTC text of the instant floored to its minute, as SQL."""
    return f"(CASE WHEN {ms} BETWEEN {MIN_MS} AND {MAX_MS} THEN {iso_utc_sql(f'({ms} - pmod({ms}, 60000))')} END)"


def iso_utc(ms: str) -> Column:
    """ISO-8601 UTC text of the epoch milliseconds in column ``ms``."""
    return F.expr(iso_utc_sql(ms))


def iso_utc_minute(ms: str) -> Column:
    """ISO-8601 UTC text of the minute of the epoch milliseconds in column ``ms``."""
    return F.expr(iso_utc_minute_sql(ms))
