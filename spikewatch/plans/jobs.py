"""Batch jobs over a data folder of topic logs and captured frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.operators import activity, bars, corrections, decode, encode, exchanges, normalize, outcomes, quality, reports, returns, signals
from spikewatch.operators.publish import publish_normalized, published_records, read_tick_archive, write_tick_archive
from spikewatch.schemas import CANDLE_FIELDS, TICK_FIELDS
from spikewatch.session import table_folder
from spikewatch.sources import read_frames, read_subscriptions, read_topic_log
from spikewatch.sources.tables import read_table


# Decoding and encoding ----------------------------------------------------

def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick-topic record decoded into typed tick columns."""
    return decode.decode_ticks(read_topic_log(spark, data_dir, "ticker_log"))


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle-topic record decoded into typed candle columns."""
    return decode.decode_candles(read_topic_log(spark, data_dir, "candle_log"))


def ticks_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ticks with event time, asset and exchange, bucketed into their UTC minute."""
    return decode.ticks_by_minute(ticks(spark, data_dir))


def complete_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ticks that carry both an event time and a price."""
    return decode.complete_ticks(ticks(spark, data_dir))


def undecodable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of either log that no job can use: not a JSON object, or no event time."""
    t = decode.undecodable(read_topic_log(spark, data_dir, "ticker_log", with_key=True), "tick", TICK_FIELDS)
    c = decode.undecodable(read_topic_log(spark, data_dir, "candle_log", with_key=True), "candle", CANDLE_FIELDS)
    return t.unionByName(c)


def tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ticks encoded back into topic records keyed by market."""
    return encode.encode_ticks(ticks(spark, data_dir))


def candle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded candles encoded back into topic records keyed by market."""
    return encode.encode_candles(candles(spark, data_dir))


def tick_preview(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """A handful of decoded ticks, as an input tap shows them.

    The limit stops the scan early.
    """
    return decode.decode_ticks(read_table(spark, data_dir, "ticker_log").select("offset", "value")).limit(n)


def archive_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all decoded ticks by event date and return the table read back."""
    path = table_folder(spark, "archive_ticks", data_dir)
    write_tick_archive(ticks(spark, data_dir), path)
    return read_tick_archive(spark, path)


# Bars --------------------------------------------------------------------

def price_bars_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second price bars per exchange, asset and market."""
    return bars.price_bars(decode.complete_ticks(ticks(spark, data_dir)), bars.PRICE_BAR_KEYS, 10)


def price_bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute price bars per exchange, asset and market."""
    return bars.price_bars(decode.complete_ticks(ticks(spark, data_dir)), bars.PRICE_BAR_KEYS, 60)


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ten-second price bar with return, range, rounded percent move and direction."""
    return signals.with_features(price_bars_10s(spark, data_dir))


def volume_bars_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second candle volume and notional per exchange, asset and market."""
    return bars.volume_bars(candles(spark, data_dir), bars.PRICE_BAR_KEYS, 10)


def volume_baseline_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candle volume and notional per asset and market."""
    return bars.volume_baseline(candles(spark, data_dir))


def volume_confirm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ten-second volume bar flagged when it holds 30% of its minute's volume."""
    return signals.volume_confirm(candles(spark, data_dir))


def price_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ten-second price bar per asset and market flagged at a 0.3% move."""
    return signals.price_spike_flags(ticks(spark, data_dir))


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute, 5-minute, 15-minute and hourly candles per exchange, asset and market."""
    records = read_topic_log(spark, data_dir, "candle_log").withColumn("digest", F.unhex(F.sha2("value", 256)))
    return bars.ohlcv_bars(bars.distinct_candles(decode.decode_candles(records, keep=("digest",))))


# Spike events ------------------------------------------------------------

def spike_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binance 10 s windows that moved or ranged at least 0.1%, with their volume."""
    return signals.spike_events(ticks(spark, data_dir), candles(spark, data_dir))


def spike_events_return_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binance spike events selected by return alone (range reported, not used)."""
    return signals.spike_events(ticks(spark, data_dir), candles(spark, data_dir), use_range=False)


def spike_events_all_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike events of every exchange, each with its own exchange's volume."""
    return signals.spike_events(ticks(spark, data_dir), candles(spark, data_dir), exchange=None)


def spike_event_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binance spike events with their window's share of the minute's candle volume."""
    return signals.spike_volume_share(ticks(spark, data_dir), candles(spark, data_dir))


def spike_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each binance spike event's move continued or reversed after 1, 5 and 10 minutes."""
    return outcomes.spike_outcomes(spike_events(spark, data_dir), ticks(spark, data_dir))


def spike_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike events that records over 30 s late add, remove or change."""
    return corrections.spike_event_corrections(ticks(spark, data_dir), candles(spark, data_dir))


def latest_spike_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest spike events by window start, numbered."""
    return reports.latest_events(spike_events(spark, data_dir), 50)


def cross_exchange_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binance and upbit spike events on the same asset and window, paired."""
    return reports.cross_exchange_spikes(spike_events_all_exchanges(spark, data_dir))


def spike_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike events per exchange, asset and UTC hour, split by direction."""
    return reports.spike_counts_by_hour(spike_events_all_exchanges(spark, data_dir))


def abs_return_quantiles_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the absolute ten-second return per series."""
    return reports.abs_return_quantiles(bar_features(spark, data_dir))


# Confirmed spikes --------------------------------------------------------

def confirmed_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price bar paired with every volume bar of its minute, with spike flags."""
    return signals.minute_pairs(ticks(spark, data_dir), candles(spark, data_dir))


def same_window_confirmed_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed spikes whose price move and volume share one window."""
    pairs = confirmed_spikes(spark, data_dir)
    return pairs.filter(F.col("is_spike") & (F.col("volume_window_start") == F.col("window_start")))


def confirmed_spike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed-spike pairs per asset and market: true, false, unknown, same window."""
    return reports.confirmed_spike_counts(confirmed_spikes(spark, data_dir))


# Closes and returns ------------------------------------------------------

def minute_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute close per exchange and asset."""
    return bars.minute_close(ticks(spark, data_dir), bars.CLOSE_KEYS)


def minute_close_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute close per exchange, asset and market."""
    return bars.minute_close(ticks(spark, data_dir), ("exchange", "asset", "market"), bars.CLOSE_KEYS)


def minute_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute returns against the immediately preceding minute's close."""
    return returns.minute_returns(ticks(spark, data_dir))


def return_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upbit minus binance one-minute return per asset, in percentage points."""
    return returns.return_gap(ticks(spark, data_dir))


def return_gap_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, the ten minutes with the widest return gap."""
    return reports.return_gap_extremes(return_gap(spark, data_dir), 10)


def exchange_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium of upbit's won price over binance's dollar price per asset and minute."""
    return exchanges.exchange_premium(minute_close_by_market(spark, data_dir))


def exchange_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of both exchanges' ten-second returns at shifts of up to a minute."""
    return exchanges.exchange_lead_lag(ticks(spark, data_dir))


# Activity ----------------------------------------------------------------

def market_wide_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many assets moved 0.1% in the same ten seconds, and which way."""
    return activity.market_wide_moves(ticks(spark, data_dir))


def activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second moves and volumes against the last hour of the same series."""
    return activity.activity_scores(ticks(spark, data_dir), candles(spark, data_dir))


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring binance spike events joined into one episode each."""
    return activity.spike_episodes(ticks(spark, data_dir), candles(spark, data_dir))


def market_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the minute returns of every two markets of an exchange."""
    return activity.market_correlations(ticks(spark, data_dir))


def subscription_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which subscribed symbols deliver, which are silent, and which arrive unasked."""
    return normalize.subscription_health(normalize.classify_frames(read_frames(spark, data_dir)), read_subscriptions(spark, data_dir))


# Log quality -------------------------------------------------------------

def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks more than 30 s behind the newest earlier event time of the log."""
    return quality.late_records(ticks(spark, data_dir), 30)


def late_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles more than 30 s behind the newest earlier event time of the log."""
    return quality.late_records(candles(spark, data_dir), 30)


def tied_tick_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series-milliseconds holding two or more ticks."""
    return quality.tied_tick_groups(ticks(spark, data_dir))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of either log whose value repeats an earlier record byte for byte."""
    t = quality.repeated_records(read_topic_log(spark, data_dir, "ticker_log"), "tick")
    c = quality.repeated_records(read_topic_log(spark, data_dir, "candle_log"), "candle")
    return t.unionByName(c)


def ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-to-log delay per log and exchange."""
    t = decode.decode_ticks(read_table(spark, data_dir, "ticker_log").select("offset", "value", "log_time"),
                            keep=("log_time",))
    c = decode.decode_candles(read_table(spark, data_dir, "candle_log").select("offset", "value", "log_time"),
                              keep=("log_time",))
    return quality.ingest_delay(t, "tick").unionByName(quality.ingest_delay(c, "candle"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of whole minutes without a tick inside each exchange and asset's span."""
    return quality.series_gaps(ticks(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick and candle counts, event-time span and tick minutes per exchange and market."""
    return quality.series_coverage(ticks(spark, data_dir), candles(spark, data_dir))


# Feed normalisation ------------------------------------------------------

def classified_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured frame with its route, outcome and canonical columns."""
    return normalize.classify_frames(read_frames(spark, data_dir))


def route_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured frame with its route: tick, candle, unknown, not an object, bad JSON."""
    return normalize.route_frames(classified_frames(spark, data_dir))


def rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames of a known kind that fail parsing or checks, with the reason."""
    return normalize.rejected_frames(classified_frames(spark, data_dir))


def binance_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binance 24-hour ticker frames as canonical ticks."""
    return normalize.normalized_ticks(classified_frames(spark, data_dir), "binance")


def binance_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binance kline frames as canonical candles."""
    return normalize.normalized_candles(classified_frames(spark, data_dir), "binance")


def upbit_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upbit ticker frames as canonical ticks."""
    return normalize.normalized_ticks(classified_frames(spark, data_dir), "upbit")


def upbit_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upbit one-second candle frames as canonical candles."""
    return normalize.normalized_candles(classified_frames(spark, data_dir), "upbit")


def normalize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise all captured frames, publish them and return the accepted records.

    The published topics and the quarantine are written once under the work
    folder; the returned table is read back from what was published.
    """
    out = table_folder(spark, "normalize_feeds", data_dir)
    publish_normalized(classified_frames(spark, data_dir), out)
    return published_records(spark, out)


def canonical_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exchange symbol of accepted frames with its market, quote and asset."""
    return normalize.canonical_symbols(classified_frames(spark, data_dir))


def subscribed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records whose symbol is actively subscribed on its exchange."""
    return normalize.subscribed_records(classified_frames(spark, data_dir), read_subscriptions(spark, data_dir))


def quarantine_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined frames per feed, reason and capture hour."""
    frames = read_table(spark, data_dir, "raw_frames").select("frame_id", "feed", "payload", "received_at")
    return normalize.quarantine_by_hour(normalize.classify_frames(frames, keep=("received_at",)))


def frame_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames per feed and outcome."""
    return normalize.validation_summary(classified_frames(spark, data_dir))
