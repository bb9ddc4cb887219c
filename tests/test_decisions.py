"""Spike decisions against the batch spikes, across micro-batches and a restart."""

from datetime import timedelta

from pyspark.sql import functions as F

from helpers import candle_value, log_frame, tick_value
from spikewatch.operators.quality import late_records
from spikewatch.plans import jobs
from spikewatch.sources.ranges import cut_into_ranges, read_range_stream
from spikewatch.streaming import decisions
from spikewatch.streaming import jobs as stream_jobs
from spikewatch.streaming import queries as q

NOW = {"availableNow": True}
KEY = ["asset", "market", "window_start"]


def test_decisions_of_stored_logs(spark, sf001):
    got = {tuple(r[k] for k in KEY): r for r in stream_jobs.stream_spike_decisions(spark, sf001).collect()}
    flags = jobs.price_spike_flags(spark, sf001).where("price_spike").collect()
    confirming = {tuple(r[k] for k in KEY): r["count"] for r in
                  jobs.confirmed_spikes(spark, sf001).where("is_spike").groupBy(*KEY).count().collect()}
    ticks, candles = jobs.ticks(spark, sf001), jobs.candles(spark, sf001)
    late = late_records(ticks, 30).select(*KEY[:2], "event_ts").union(late_records(candles, 120).select(*KEY[:2], "event_ts"))
    touched = {tuple(r) for r in late.select(*KEY[:2], F.date_trunc("minute", "event_ts")).collect()}
    ends = min(t.agg(F.max("event_ts")).first()[0] for t in (ticks, candles)) - timedelta(minutes=2)
    sure = [r for r in flags if (r.asset, r.market, r.minute_ts) not in touched and r.minute_ts + timedelta(minutes=1) <= ends]
    assert len(sure) > 20
    for r in sure:
        found = got[tuple(r[k] for k in KEY)]
        n = confirming.get(tuple(r[k] for k in KEY), 0)
        assert (found.confirming_windows, found.decision) == (n, "confirmed" if n else "cancelled")
        assert all(found[c] == r[c] for c in decisions.CANDIDATE_COLUMNS)
    extra = set(got) - {tuple(r[k] for k in KEY) for r in flags}
    assert all((a, m, w.replace(second=0)) in touched for a, m, w in extra)


def test_stop_and_resume(spark, tmp_path):
    ticks = [tick_value(ms, p, **more) for ms, p, more in [
        (0, 100.0, {}), (5_000, 101.0, {}), (61_000, 100.0, {"asset": None}), (62_000, 101.0, {"asset": None}),
        (125_000, 100.0, {}), (126_000, 102.0, {}), (190_000, 100.0, {}), (191_000, 100.1, {}), (900_000, 1.0, {}), (1_800_000, 1.0, {})]]
    candles = [candle_value(ms, v, 1.0) for ms, v in [(1_000, 5.0), (31_000, 5.0), (61_000, 9.0), (900_000, 1.0), (1_800_000, 1.0)]]
    out = str(tmp_path)
    for part in (slice(0, 5), slice(5, None)):
        for name, values in (("t", ticks), ("c", candles)):
            some = values[part] if name == "t" else values[:2] if part.start == 0 else values[2:]
            cut_into_ranges(log_frame(spark, some, start_offset=part.start), f"{out}/{name}", ranges=2)
        announced = decisions.start_candidates(read_range_stream(spark, f"{out}/t", 1), out, f"{out}/ck1", NOW)
        decided = decisions.start_decisions(read_range_stream(spark, f"{out}/t", 1), read_range_stream(spark, f"{out}/c", 1),
                                            announced, out, f"{out}/ck2", NOW)
        q.run_to_end(announced, decided)
    got = sorted((r.window_start.minute, r.asset, r.confirming_windows, r.decision) for r in decisions.read_decisions(spark, out).collect())
    assert got == [(0, "BTC", 2, "confirmed"), (1, None, 0, "cancelled"), (2, "BTC", 0, "cancelled")]
    assert decisions.read_candidates(spark, out).count() == 3
