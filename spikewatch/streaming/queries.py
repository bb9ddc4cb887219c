"""Continuous queries over the tick and candle topics and the frame capture.

Each ``start_*`` function takes streaming DataFrames of topic records
(``offset``, ``key``, ``value``) or captured frames, plus output and checkpoint
folders, and returns the started queries. Every source carries one watermark,
set right after decoding and before the first stateful operator; later
operators inherit it through the ``window`` struct, so no watermark is set
twice. Sinks are exactly-once: the parquet file sink commits through its own
log, and ``foreachBatch`` writers overwrite the partition of their batch id, so
a batch replayed after a failure replaces rather than repeats its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions import epoch_date
from spikewatch.operators import bars, decode, normalize, returns, signals
from spikewatch.operators.publish import publishable
from spikewatch.sources.slices import SliceTable, time_slice
from spikewatch.sources.topic import write_topic
from spikewatch.operators.reports import EVENT_REPORT_COLUMNS


def _writer(df: DataFrame, checkpoint: str, trigger: dict, name: str | None, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**trigger)
    return w.queryName(name) if name else w


def _ticks(records: DataFrame, watermark: str | None) -> DataFrame:
    t = decode.decode_ticks(records).filter(F.col("event_ts").isNotNull())
    return t.withWatermark("event_ts", watermark) if watermark else t


def _candles(records: DataFrame, watermark: str | None) -> DataFrame:
    c = decode.decode_candles(records).filter(F.col("event_ts").isNotNull())
    return c.withWatermark("event_ts", watermark) if watermark else c


def start_tap(rows: DataFrame, out: str | None, checkpoint: str, trigger: dict, name: str | None = None,
              fmt: str = "parquet", rows_shown: int = 30) -> StreamingQuery:
    """Append parsed input rows to a sink, as an input tap.

    ``fmt`` is ``parquet`` (into ``out``), ``memory`` (a table named ``name``)
    or ``console`` (the first ``rows_shown`` rows of each batch, untruncated).
    """
    w = _writer(rows, checkpoint, trigger, name).format(fmt)
    if fmt == "console":
        w = w.option("numRows", rows_shown).option("truncate", "false")
    elif out is not None:
        w = w.option("path", out)
    return w.start()


def start_archive_ticks(tick_records: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append every decoded tick, late ones included, to a table partitioned by event date."""
    t = decode.decode_ticks(tick_records).withColumn("event_date", epoch_date(F.col("event_ts")))
    return (_writer(t, checkpoint, trigger, None).format("parquet").partitionBy("event_date")
            .option("path", out).start())


def start_normalize_feeds(frames: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Normalise frames as they arrive; publish records and quarantine rejects.

    Output is one table partitioned by destination (``market-ticker``,
    ``market-candle-1s``, ``quarantine``), as the batch publisher writes it. The
    job holds no state across frames.
    """
    rows = publishable(normalize.classify_frames(frames))
    return (_writer(rows, checkpoint, trigger, None).format("parquet").partitionBy("destination")
            .option("path", out).start())


def start_publish_feeds(frames: DataFrame, bootstrap: str, quarantine_out: str, checkpoint: str, trigger: dict,
                        tick_topic: str = "market-ticker", candle_topic: str = "market-candle-1s") -> StreamingQuery:
    """Normalise frames as they arrive and publish them to Kafka, keyed by market.

    Each micro-batch is classified once and kept for its three writes: ticks to
    ``tick_topic``, candles to ``candle_topic`` and quarantined frames to
    ``<quarantine_out>/batch_id=N`` (overwritten if the batch runs again). Topic
    writes are at least once, as Kafka producers are: a batch replayed after a
    failure may publish its records again, each with the same key and value.
    """
    rows = publishable(normalize.classify_frames(frames))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            dest = F.col("destination")
            write_topic(batch.filter(dest == "market-ticker"), bootstrap, tick_topic)
            write_topic(batch.filter(dest == "market-candle-1s"), bootstrap, candle_topic)
            _overwrite_batch(batch.filter(dest == "quarantine").select("frame_id", "feed", "payload", "reject_reason"),
                             quarantine_out, batch_id)
        finally:
            batch.unpersist()

    return _writer(rows, checkpoint, trigger, None).foreachBatch(emit).start()


def start_price_bars(tick_records: DataFrame, out: str, checkpoint: str, trigger: dict,
                     lateness: str = "30 seconds", seconds: int = 10) -> StreamingQuery:
    """Append each 10 s price bar once its window closes under the lateness allowance."""
    t = _ticks(tick_records, lateness).filter(F.col("price").isNotNull())
    b = bars.price_bars(t, bars.PRICE_BAR_KEYS, seconds)
    return _writer(b, checkpoint, trigger, None).format("parquet").option("path", out).start()


def start_volume_bars(candle_records: DataFrame, out: str, checkpoint: str, trigger: dict,
                      lateness: str = "30 seconds", seconds: int = 10) -> StreamingQuery:
    """Append each 10 s volume bar once its window closes under the lateness allowance."""
    b = bars.volume_bars(_candles(candle_records, lateness), bars.PRICE_BAR_KEYS, seconds)
    return _writer(b, checkpoint, trigger, None).format("parquet").option("path", out).start()


def _overwrite_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def start_spike_events(tick_records: DataFrame, candle_records: DataFrame, out: str, checkpoint: str,
                       trigger: dict, tick_lateness: str = "30 seconds", candle_lateness: str = "30 seconds",
                       th_return: float = 0.001, use_range: bool = True, th_range: float | None = None,
                       report_rows: int = 50, exchange: str | None = "binance") -> StreamingQuery:
    """Spike events with their volume, plus a per-batch report.

    Each micro-batch's events are written to ``<out>/events/batch_id=N``; then
    that batch's count, thresholds and newest ``report_rows`` events are read
    back from what was written (a small table) and written to
    ``<out>/report/batch_id=N``.
    """
    th_range = th_return if th_range is None else th_range
    events = signals.spike_events(_ticks(tick_records, tick_lateness), _candles(candle_records, candle_lateness),
                                  exchange=exchange, th_return=th_return, use_range=use_range, th_range=th_range)
    def emit(batch: DataFrame, batch_id: int) -> None:
        write_event_batch(batch, batch_id, out, th_return, use_range, th_range, report_rows)

    return _writer(events, checkpoint, trigger, None).foreachBatch(emit).start()


def write_event_batch(batch: DataFrame, batch_id: int, out: str, th_return: float, use_range: bool,
                      th_range: float, report_rows: int = 50) -> None:
    """Write one micro-batch of spike events and its report.

    Both land in the partition of the batch id, overwritten as a whole, so a
    batch that runs again after a failure replaces its earlier output.
    """
    _overwrite_batch(batch, f"{out}/events", batch_id)
    written = batch.sparkSession.read.parquet(f"{out}/events/batch_id={batch_id}")
    report = batch_report(written, batch_id, th_return, use_range, th_range, report_rows)
    _overwrite_batch(report, f"{out}/report", batch_id)


def batch_report(events: DataFrame, batch_id: int, th_return: float, use_range: bool, th_range: float,
                 n: int) -> DataFrame:
    """One micro-batch's report: its event count and thresholds with its newest ``n`` events.

    A batch without events gives one row with the count and no event. The
    batch id is not a column: the report is stored under ``batch_id=N``.
    """
    count = events.agg(F.count(F.lit(1)).alias("event_count"))
    order = [F.col("window_start").desc(), "exchange", "market", "asset"]
    top = (events.select(*EVENT_REPORT_COLUMNS).orderBy(*order).limit(n)
           .withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int")))
    head = count.select("event_count", F.lit(th_return).alias("th_return"), F.lit(use_range).alias("use_range"),
                        F.lit(th_range).alias("th_range"))
    # The batch id is the partition the report is written to (batch_id=N).
    return head.join(top, how="left").select("event_count", "th_return", "use_range", "th_range",
                                             "rank_no", *EVENT_REPORT_COLUMNS)


def start_confirmed_spikes(tick_records: DataFrame, candle_records: DataFrame, out: str, checkpoint: str,
                           trigger: dict, tick_lateness: str = "2 minutes",
                           candle_lateness: str = "2 minutes") -> StreamingQuery:
    """Append confirmed-spike pairs of each minute once the minute can no longer change.

    Spark holds back output to the slower of the two watermarks.
    """
    pairs = signals.minute_pairs(_ticks(tick_records, tick_lateness), _candles(candle_records, candle_lateness))
    return _writer(pairs, checkpoint, trigger, None).format("parquet").option("path", out).start()


def start_return_gap(tick_records: DataFrame, out: str, checkpoint: str, trigger: dict,
                     lateness: str = "10 minutes") -> StreamingQuery:
    """Append each asset-minute's return gap once both minutes of it are closed."""
    gaps = returns.return_gap(_ticks(tick_records, lateness))
    return _writer(gaps, checkpoint, trigger, None).format("parquet").option("path", out).start()


_CLOSES = "exchange string, asset string, minute_ts timestamp, close double"


def start_minute_close(tick_records: DataFrame, out: str, checkpoint: str, trigger: dict,
                       lateness: str = "10 minutes", slice_minutes: int = 360) -> StreamingQuery:
    """Emit changed minute closes each micro-batch (update mode) and merge them into the minute-close table.

    A batch rewrites the slices of the table that its closes fall in (see
    :mod:`spikewatch.sources.slices`); :func:`minute_close_table` reads it.
    """
    closes = bars.minute_close(_ticks(tick_records, lateness), bars.CLOSE_KEYS)
    table = SliceTable(tick_records.sparkSession, out, _CLOSES)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        batch = batch.withColumn("slice", time_slice(F.col("minute_ts"), slice_minutes)).persist()
        try:
            touched = [r.slice for r in batch.select("slice").distinct().collect()]
            if touched:
                both = table.read(touched).withColumn("new", F.lit(0)).unionByName(batch.withColumn("new", F.lit(1)))
                table.replace(both.groupBy(*bars.CLOSE_KEYS, "minute_ts", "slice").agg(F.max_by("close", "new").alias("close")), batch_id)
        finally:
            batch.unpersist()

    return _writer(closes, checkpoint, trigger, None, mode="update").foreachBatch(upsert).start()


def minute_close_table(spark: SparkSession, out: str) -> DataFrame:
    """The minute-close table: per key and minute, the close of the latest update."""
    return SliceTable(spark, out, _CLOSES).read().drop("slice")


def run_until_any_stops(spark: SparkSession) -> None:
    """Block until any active query of the session stops, then stop the rest.

    A job that fans one stream out into several queries ends as a whole.
    """
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in spark.streams.active:
            q.stop()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
