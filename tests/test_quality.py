"""Late records, repeats and tied ticks against brute-force answers."""

import random

from helpers import log_frame, tick_value
from spikewatch.operators import decode, quality


def test_late_records_match_brute_force_across_blocks(spark):
    rng = random.Random(7)
    times = [rng.randint(0, 600_000) for _ in range(400)]
    ticks = decode.decode_ticks(log_frame(spark, [tick_value(t, 1.0) for t in times]))
    got = {r.seq: r.lateness_ms for r in quality.late_records(ticks, 30, block_rows=37).collect()}
    want, newest = {}, None
    for seq, t in enumerate(times):
        if newest is not None and newest - t > 30_000:
            want[seq] = newest - t
        newest = t if newest is None else max(newest, t)
    assert got == want


def test_repeated_records(spark):
    values = ["a", "b", "a", "a", "c", "b"]
    got = {(r.offset, r.first_offset, r.copies) for r in quality.repeated_records(log_frame(spark, values), "tick").collect()}
    assert got == {(2, 0, 3), (3, 0, 3), (5, 1, 2)}


def test_tied_tick_groups(spark):
    values = [tick_value(0, 1.0), tick_value(0, 2.0), tick_value(0, 2.0), tick_value(5, 1.0),
              tick_value(0, 1.0, exchange="upbit", market="KRW-BTC")]
    rows = quality.tied_tick_groups(decode.decode_ticks(log_frame(spark, values))).collect()
    assert [(r.exchange, r.tick_count, r.distinct_prices, r.min_seq, r.max_seq) for r in rows] == [("binance", 3, 2, 0, 2)]


def test_series_gaps_brute_force(spark):
    import datetime as dt
    rng = random.Random(9)
    minutes = sorted(rng.sample(range(0, 3000), 400)) + [30_000_000]  # the last one decades later
    values = [tick_value(m * 60_000 + 1_000, 1.0) for m in minutes]
    values += [tick_value(5 * 60_000, 1.0, exchange="upbit", market="KRW-BTC")]  # a one-minute series
    base = dt.datetime(2024, 1, 1)
    want = {("binance", "BTC", base + dt.timedelta(minutes=a + 1), base + dt.timedelta(minutes=b - 1), b - a - 1)
            for a, b in zip(minutes, minutes[1:]) if b - a > 1}
    got = quality.series_gaps(decode.decode_ticks(log_frame(spark, values))).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_ties_are_ordered_for_any_offset(spark):
    """The last tick of a millisecond is the one with the largest offset, also near the largest long."""
    from spikewatch.operators.bars import minute_close, price_bars
    ticks = decode.decode_ticks(log_frame(spark, [tick_value(7, 1.0), tick_value(7, 2.0), tick_value(3, 3.0)], 2**62))
    bar = price_bars(ticks).first()
    assert (bar.first_price, bar.last_price) == (3.0, 2.0) and minute_close(ticks).first().close == 2.0
