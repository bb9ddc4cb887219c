"""Replays of a data folder's logs through the continuous queries.

Each job reads the folder's log tables as file streams in order, runs the
queries with an ``availableNow`` trigger until all input is processed, and
returns the sink read back. Checkpoints and sinks go to a new run folder under
the session's shared work folder, so every call is a complete replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.operators.decode import decode_candles, decode_ticks
from spikewatch.operators.publish import published_records, read_tick_archive
from spikewatch.operators.reports import EVENT_REPORT_COLUMNS
from spikewatch.operators.signals import CONFIRMED_COLUMNS, SPIKE_EVENT_COLUMNS
from spikewatch.session import run_folder
from spikewatch.sources import read_frame_stream, read_log_stream
from spikewatch.sources.ranges import cut_into_ranges, read_range_stream
from spikewatch.sources.tables import read_table
from spikewatch.streaming import decisions, lateness, market_bars
from spikewatch.streaming import queries as q

AVAILABLE_NOW = {"availableNow": True}


def _log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_log_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_archive_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick log into a date-partitioned archive through the streaming file sink."""
    run = run_folder(spark, "stream_archive_ticks")
    q.run_to_end(q.start_archive_ticks(_log(spark, data_dir, "ticker_log"), f"{run}/table", f"{run}/ckpt",
                                       AVAILABLE_NOW))
    return read_tick_archive(spark, f"{run}/table")


def stream_normalize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay captured frames through the normalisation stream; return the published records."""
    run = run_folder(spark, "stream_normalize_feeds")
    frames = read_frame_stream(spark, f"{data_dir.rstrip('/')}/raw_frames.parquet")
    q.run_to_end(q.start_normalize_feeds(frames, f"{run}/out", f"{run}/ckpt", AVAILABLE_NOW))
    return published_records(spark, f"{run}/out")


def stream_price_bars_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick log through the 10 s price-bar stream (30 s lateness)."""
    run = run_folder(spark, "stream_price_bars_10s")
    q.run_to_end(q.start_price_bars(_log(spark, data_dir, "ticker_log"), f"{run}/out", f"{run}/ckpt", AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/out")


def stream_volume_bars_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the candle log through the 10 s volume-bar stream (30 s lateness)."""
    run = run_folder(spark, "stream_volume_bars_10s")
    q.run_to_end(q.start_volume_bars(_log(spark, data_dir, "candle_log"), f"{run}/out", f"{run}/ckpt",
                                     AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/out")


def _spike_run(spark: SparkSession, data_dir: str) -> str:
    run = run_folder(spark, "stream_spike_events")
    ticks, candles = _log(spark, data_dir, "ticker_log"), _log(spark, data_dir, "candle_log")
    taps = [q.start_tap(decode_ticks(_log(spark, data_dir, "ticker_log")), f"{run}/tap_ticks",
                        f"{run}/ckpt_tap_ticks", AVAILABLE_NOW),
            q.start_tap(decode_candles(_log(spark, data_dir, "candle_log")), f"{run}/tap_candles",
                        f"{run}/ckpt_tap_candles", AVAILABLE_NOW)]
    main = q.start_spike_events(ticks, candles, run, f"{run}/ckpt", AVAILABLE_NOW)
    q.run_to_end(main, *taps)
    return run


def stream_spike_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs through the spike-event stream with its input taps; return the events."""
    run = _spike_run(spark, data_dir)
    return spark.read.parquet(f"{run}/events").select(*SPIKE_EVENT_COLUMNS)


def stream_spike_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs through the spike-event stream; return its per-batch reports."""
    run = _spike_run(spark, data_dir)
    return spark.read.parquet(f"{run}/report").select(
        F.col("batch_id").cast("long").alias("batch_id"), "event_count", "th_return", "use_range", "th_range",
        "rank_no", *EVENT_REPORT_COLUMNS)


def stream_confirmed_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs through the confirmed-spike stream (2 min lateness) with its taps."""
    run = run_folder(spark, "stream_confirmed_spikes")
    taps = [q.start_tap(decode_ticks(_log(spark, data_dir, "ticker_log")), f"{run}/tap_ticks",
                        f"{run}/ckpt_tap_ticks", AVAILABLE_NOW),
            q.start_tap(decode_candles(_log(spark, data_dir, "candle_log")), f"{run}/tap_candles",
                        f"{run}/ckpt_tap_candles", AVAILABLE_NOW)]
    main = q.start_confirmed_spikes(_log(spark, data_dir, "ticker_log"), _log(spark, data_dir, "candle_log"),
                                    f"{run}/out", f"{run}/ckpt", AVAILABLE_NOW)
    q.run_to_end(main, *taps)
    return spark.read.parquet(f"{run}/out").select(*CONFIRMED_COLUMNS)


def stream_return_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick log through the return-gap stream beside the minute-close feed."""
    run = run_folder(spark, "stream_return_gap")
    closes = q.start_minute_close(_log(spark, data_dir, "ticker_log"), f"{run}/closes", f"{run}/ckpt_closes",
                                  AVAILABLE_NOW)
    gaps = q.start_return_gap(_log(spark, data_dir, "ticker_log"), f"{run}/out", f"{run}/ckpt", AVAILABLE_NOW)
    q.run_to_end(gaps, closes)
    return spark.read.parquet(f"{run}/out")


def stream_minute_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick log through the minute-close update stream; return the upserted table."""
    run = run_folder(spark, "stream_minute_close")
    q.run_to_end(q.start_minute_close(_log(spark, data_dir, "ticker_log"), f"{run}/closes", f"{run}/ckpt",
                                      AVAILABLE_NOW))
    return q.minute_close_table(spark, f"{run}/closes")


def _ranges(spark: SparkSession, data_dir: str, name: str, run: str, decode, ranges: int = 12) -> tuple[str, int]:
    """A log of the folder cut into offset ranges, each with records that have an event time: its path and files a range."""
    log = read_table(spark, data_dir, name)
    timed = decode(log).where("event_ts IS NOT NULL").select(F.col("seq").alias("offset"))
    return f"{run}/{name}", cut_into_ranges(log, f"{run}/{name}", ranges, counted=timed)


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick log in a dozen micro-batches; return how many ticks each would drop as late."""
    run = run_folder(spark, "stream_late_ticks")
    ticks = read_range_stream(spark, *_ranges(spark, data_dir, "ticker_log", run, decode_ticks))
    q.run_to_end(lateness.start_late_report(ticks, f"{run}/report", f"{run}/ckpt", AVAILABLE_NOW))
    return lateness.late_report(spark, f"{run}/report")


def stream_spike_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs through the spike candidates and their decisions; return the decisions."""
    run = run_folder(spark, "stream_spike_decisions")
    ticks = _ranges(spark, data_dir, "ticker_log", run, decode_ticks, 4)
    candles = _ranges(spark, data_dir, "candle_log", run, decode_candles, 4)
    announced = decisions.start_candidates(read_range_stream(spark, *ticks), run, f"{run}/ckpt_candidates", AVAILABLE_NOW)
    decided = decisions.start_decisions(read_range_stream(spark, *ticks), read_range_stream(spark, *candles), announced, run,
                                        f"{run}/ckpt_decisions", AVAILABLE_NOW)
    q.run_to_end(announced, decided)
    return decisions.read_decisions(spark, run)


def stream_market_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs, range by range, into one table of price and volume bars; return the table."""
    run = run_folder(spark, "stream_market_bars")
    ticks = read_range_stream(spark, *_ranges(spark, data_dir, "ticker_log", run, decode_ticks, 4))
    candles = read_range_stream(spark, *_ranges(spark, data_dir, "candle_log", run, decode_candles, 4))
    q.run_to_end(market_bars.start_market_bars(ticks, candles, run, f"{run}/ckpt", AVAILABLE_NOW))
    return market_bars.market_bar_table(spark, run)
