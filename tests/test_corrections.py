"""Corrections turn the events of punctual records into those of all records."""

import random

from helpers import candle_value, log_frame, tick_value
from spikewatch.operators import decode, signals
from spikewatch.operators.corrections import CORRECTION_COLUMNS, spike_event_corrections
from spikewatch.operators.quality import late_records

KEY = ("exchange", "market", "asset", "window_start")
VALUES = ("first_price", "last_price", "min_price", "max_price", "pct_10s_round", "vol_10s", "notional_10s")


def made_up_logs(spark, late_share):
    pick = random.Random(7)
    lag = lambda: 60_000 if pick.random() < late_share else pick.randrange(5_000)
    # A late price of zero leaves a bar without a range, which is the only way to lose an event.
    ticks = [tick_value(i * 1_000 - lag(), pick.choice((100.0, 100.05, 100.2, None, 0.0)), asset=pick.choice(("BTC", None)),
                        exchange=pick.choice(("binance", "binance", "upbit"))) for i in range(600)]
    candles = [candle_value(i * 1_000 - lag(), 1.5, pick.choice((150.0, None))) for i in range(600)]
    return decode.decode_ticks(log_frame(spark, ticks)), decode.decode_candles(log_frame(spark, candles))


def by_key(rows):
    return {tuple(r[k] for k in KEY): tuple(r[v] for v in VALUES) for r in rows}


def test_corrections_lead_to_all_events(spark):
    ticks, candles = made_up_logs(spark, 0.1)
    punctual = [rows.join(late_records(rows).select("seq"), "seq", "left_anti") for rows in (ticks, candles)]
    events = by_key(signals.spike_events(*punctual).collect())
    found = spike_event_corrections(ticks, candles).collect()
    assert {r.change for r in found} == {"added", "removed", "changed"}
    for r in found:
        key = tuple(r[k] for k in KEY)
        old = events.pop(key, None)
        assert (old is None) == (r.change == "added")
        assert (r.old_pct_10s_round, r.old_vol_10s) == ((old[4], old[5]) if old else (None, None))
        if r.change != "removed":
            events[key] = tuple(r[v] for v in VALUES)
    assert events == by_key(signals.spike_events(ticks, candles).collect())


def test_no_late_records_no_corrections(spark):
    found = spike_event_corrections(*made_up_logs(spark, 0))
    assert found.columns == CORRECTION_COLUMNS and found.count() == 0
