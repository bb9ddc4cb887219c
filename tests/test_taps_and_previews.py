"""Previews, reports and taps: what is shown to people beside the tables."""

from collections import Counter

from helpers import candle_value, log_frame, tick_value
from spikewatch.operators import bars, decode, quality
from spikewatch.plans import jobs
from spikewatch.sources.ranges import cut_into_ranges, read_range_stream
from spikewatch.streaming import jobs as stream_jobs
from spikewatch.streaming import queries as q

NOW = {"availableNow": True}


def test_latest_events_are_the_newest(spark, sf001):
    rows = jobs.latest_spike_events(spark, sf001).collect()
    starts = sorted((r.window_start for r in jobs.spike_events(spark, sf001).select("window_start").collect()), reverse=True)
    assert len(rows) == 50 and sorted(r.rank_no for r in rows) == list(range(1, 51))
    assert [r.window_start for r in sorted(rows, key=lambda r: r.rank_no)] == starts[:50]


def test_preview_shows_ticks_of_the_log(spark, sf001):
    shown = jobs.tick_preview(spark, sf001)
    assert shown.count() == 30 and shown.exceptAll(jobs.ticks(spark, sf001)).count() == 0


def test_streamed_frames_equal_the_batch(spark, sf001):
    streamed, batch = stream_jobs.stream_normalize_feeds(spark, sf001), jobs.normalize_feeds(spark, sf001)
    assert sorted(streamed.columns) == sorted(batch.columns) and streamed.count() > 0
    assert streamed.select(batch.columns).exceptAll(batch).count() == batch.exceptAll(streamed.select(batch.columns)).count() == 0


def test_streamed_volume_bars_equal_the_batch(spark, tmp_path):
    values = [candle_value(ms, 1.5, 3.0) for ms in range(0, 100_000, 3_000)] + [candle_value(1_000, 9.0, 9.0), candle_value(900_000, 1.0, 1.0)]
    cut_into_ranges(log_frame(spark, values), str(tmp_path / "log"), ranges=6)
    q.run_to_end(q.start_volume_bars(read_range_stream(spark, str(tmp_path / "log"), 1), str(tmp_path / "out"), str(tmp_path / "ck"), NOW))
    punctual = decode.decode_candles(log_frame(spark, values)).where("seq <> 34")  # the late one
    assert quality.late_records(decode.decode_candles(log_frame(spark, values))).first().seq == 34
    want = [tuple(r) for r in bars.volume_bars(punctual).collect() if r.window_start.minute < 15]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())) == sorted(want)


def test_taps_append_every_row_once(spark, tmp_path):
    folder = str(tmp_path)
    cut_into_ranges(log_frame(spark, [tick_value(i, float(i)) for i in range(20)]), f"{folder}/log", ranges=2)
    rows = lambda: decode.decode_ticks(read_range_stream(spark, f"{folder}/log", 1)).select("price")
    q.run_to_end(q.start_tap(rows(), f"{folder}/tap", f"{folder}/ck", NOW))
    cut_into_ranges(log_frame(spark, [tick_value(i, float(i)) for i in range(20, 30)], start_offset=20), f"{folder}/log", ranges=2)
    q.run_to_end(q.start_tap(rows(), f"{folder}/tap", f"{folder}/ck", NOW))
    assert Counter(r.price for r in spark.read.parquet(f"{folder}/tap").collect()) == Counter(map(float, range(30)))
    q.run_to_end(q.start_tap(rows(), None, f"{folder}/ck_memory", NOW, name="tapped", fmt="memory"))
    assert spark.table("tapped").count() == 30
