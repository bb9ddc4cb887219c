"""Streaming behaviour: late data, restart from a checkpoint, parity with batch.

Each micro-batch is one parquet file of a replay folder, written in order.
"""

import os
import time

from pyspark.sql import functions as F

from helpers import candle_value, log_frame, tick_value
from spikewatch.operators import decode, signals
from spikewatch.sources import read_log_stream
from spikewatch.streaming import queries as q

NOW = {"availableNow": True}


def _write_batches(spark, folder, batches, start=0):
    """One parquet file per batch, with increasing modification times."""
    offset = 0
    stamp = time.time() - 10_000
    for i, values in enumerate(batches, start=start):
        path = f"{folder}/batch_{i:03d}"
        log_frame(spark, values, start_offset=1000 * i + offset).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(f"{path}/{name}", f"{folder}/part_{i:03d}.parquet")
                os.utime(f"{folder}/part_{i:03d}.parquet", (stamp + i, stamp + i))


LATE_BATCHES = [[tick_value(1000, 10.0), tick_value(12000, 20.0)], [tick_value(5000, 11.0)],
                [tick_value(100000, 30.0)], [tick_value(101000, 31.0)], [tick_value(6000, 99.0)]]


def test_late_tick_is_dropped_and_windows_close_once(spark, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    _write_batches(spark, src, LATE_BATCHES)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q.run_to_end(q.start_price_bars(read_log_stream(spark, src, files_per_trigger=1), out, ckpt, NOW))
    rows = {r.window_start.second: r for r in spark.read.parquet(out).collect()}
    assert sorted(rows) == [0, 10]
    assert (rows[0].first_price, rows[0].last_price, rows[0].max_price) == (10.0, 11.0, 11.0)
    assert rows[10].first_price == 20.0


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_batches(spark, src, LATE_BATCHES[:3])
    q.run_to_end(q.start_price_bars(read_log_stream(spark, src, files_per_trigger=1), out, ckpt, NOW))
    _write_batches(spark, src, LATE_BATCHES[3:], start=3)
    q.run_to_end(q.start_price_bars(read_log_stream(spark, src, files_per_trigger=1), out, ckpt, NOW))
    rows = spark.read.parquet(out).collect()
    assert sorted(r.window_start.second for r in rows) == [0, 10]


def test_stream_spike_events_equal_batch(spark, tmp_path):
    ticks = [tick_value(ms, p) for ms, p in [(0, 100.0), (4000, 100.6), (9999, 100.5), (10000, 100.0),
                                              (15000, 100.2), (19000, 100.0), (20000, 100.0), (25000, 99.6)]]
    candles = [candle_value(ms, v, n) for ms, v, n in [(1000, 20.0, 2000.0), (2000, 10.0, 1000.0), (11000, 10.0, 1000.0)]]
    closing_tick, closing_candle = tick_value(600000, 1.0), candle_value(600000, 1.0, 1.0)
    tsrc, csrc = str(tmp_path / "t"), str(tmp_path / "c")
    os.makedirs(tsrc)
    os.makedirs(csrc)
    _write_batches(spark, tsrc, [ticks[:3], ticks[3:], [closing_tick]])
    _write_batches(spark, csrc, [candles[:2], candles[2:], [closing_candle]])
    out = str(tmp_path / "out")
    q.run_to_end(q.start_spike_events(read_log_stream(spark, tsrc, files_per_trigger=1), read_log_stream(spark, csrc, files_per_trigger=1), out,
                                      str(tmp_path / "ckpt"), NOW))
    streamed = spark.read.parquet(f"{out}/events").drop("event_created_at", "batch_id")
    batch = signals.spike_events(decode.decode_ticks(log_frame(spark, ticks)),
                                 decode.decode_candles(log_frame(spark, candles))).drop("event_created_at")
    s_rows, b_rows = sorted(map(tuple, streamed.select(*batch.columns).collect())), sorted(map(tuple, batch.collect()))
    assert len(s_rows) == 3 and s_rows == b_rows
    report = spark.read.parquet(f"{out}/report")
    assert report.agg(F.sum(F.when(F.col("rank_no") == 1, F.col("event_count")))).first()[0] == 3


def test_stream_return_gap_and_minute_close(spark, tmp_path):
    from test_returns import BINANCE, UPBIT
    values = []
    for m, p in BINANCE.items():
        values.append(tick_value(m * 60000 + 30000, p))
    for m, p in UPBIT.items():
        values.append(tick_value(m * 60000 + 30000, p, exchange="upbit", market="KRW-BTC"))
    closing = [tick_value(3_600_000, 1.0), tick_value(3_600_000, 1.0, exchange="upbit", market="KRW-BTC")]
    src = str(tmp_path / "src")
    os.makedirs(src)
    _write_batches(spark, src, [values[:6], values[6:], closing])
    out = str(tmp_path / "gap")
    q.run_to_end(q.start_return_gap(read_log_stream(spark, src, files_per_trigger=1), out, str(tmp_path / "ckpt"), NOW),
                 q.start_minute_close(read_log_stream(spark, src, files_per_trigger=1), str(tmp_path / "closes"),
                                      str(tmp_path / "ckpt2"), NOW))
    rows = {r.minute_ts.minute: r.ret_gap_pp for r in spark.read.parquet(out).collect()}
    assert sorted(rows) == [1, 4] and abs(rows[1] - 1.0) < 1e-9 and rows[4] is None
    closes = {(r.exchange, r.minute_ts.minute): r.close
              for r in q.minute_close_table(spark, str(tmp_path / "closes")).collect() if r.minute_ts.hour == 0}
    assert closes[("binance", 3)] == 103.0 and closes[("upbit", 4)] is None


def test_stream_confirmed_spikes_equal_batch(spark, tmp_path):
    from test_signals import CANDLES, TICKS
    ticks = [tick_value(ms, p) for ms, p in TICKS]
    candles = [candle_value(ms, v, n) for ms, v, n in CANDLES]
    tsrc, csrc = str(tmp_path / "t"), str(tmp_path / "c")
    os.makedirs(tsrc)
    os.makedirs(csrc)
    _write_batches(spark, tsrc, [ticks[:5], ticks[5:], [tick_value(900000, 1.0)]])
    _write_batches(spark, csrc, [candles[:2], candles[2:], [candle_value(900000, 1.0, 1.0)]])
    out = str(tmp_path / "out")
    q.run_to_end(q.start_confirmed_spikes(read_log_stream(spark, tsrc, files_per_trigger=1), read_log_stream(spark, csrc, files_per_trigger=1), out,
                                          str(tmp_path / "ckpt"), NOW))
    streamed = spark.read.parquet(out)
    assert streamed.count() == 15
    batch = signals.minute_pairs(decode.decode_ticks(log_frame(spark, ticks)),
                                 decode.decode_candles(log_frame(spark, candles)))
    assert sorted(map(tuple, streamed.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))


def test_rerun_batch_replaces_its_output(spark, tmp_path):
    from test_signals import CANDLES, TICKS
    ticks = decode.decode_ticks(log_frame(spark, [tick_value(ms, p) for ms, p in TICKS]))
    candles = decode.decode_candles(log_frame(spark, [candle_value(ms, v, n) for ms, v, n in CANDLES]))
    events = signals.spike_events(ticks, candles)
    out = str(tmp_path / "out")
    for _ in range(2):  # the same micro-batch delivered twice
        q.write_event_batch(events, 7, out, 0.001, True, 0.001)
    assert spark.read.parquet(f"{out}/events").count() == 3
    report = spark.read.parquet(f"{out}/report")
    assert report.count() == 3 and {r.event_count for r in report.collect()} == {3}


def test_multi_batch_replay_of_real_log(spark, sf001, tmp_path):
    """Stream the tick log in offset order, five files, one per micro-batch."""
    import pandas as pd
    from spikewatch.operators import quality
    from spikewatch.plans import jobs

    log = pd.read_parquet(f"{sf001}/ticker_log.parquet").sort_values("offset")
    src = str(tmp_path / "src")
    os.makedirs(src)
    stamp = time.time() - 10_000
    size = -(-len(log) // 5)
    for i, chunk in enumerate(log.iloc[j:j + size] for j in range(0, len(log), size)):
        path = f"{src}/part_{i:03d}.parquet"
        chunk.to_parquet(path, index=False)
        os.utime(path, (stamp + i, stamp + i))
    out = str(tmp_path / "out")
    q.run_to_end(q.start_price_bars(read_log_stream(spark, src, files_per_trigger=1), out, str(tmp_path / "ckpt"), NOW))
    streamed = spark.read.parquet(out).toPandas()
    batch = jobs.price_bars_10s(spark, sf001).toPandas()
    key = ["exchange", "asset", "market", "window_start"]
    late = quality.late_records(jobs.ticks(spark, sf001), 30).toPandas()
    late["window_start"] = late.event_ts.dt.floor("10s")
    late_windows = set(map(tuple, late[["exchange", "asset", "market", "window_start"]].values))
    horizon = jobs.ticks(spark, sf001).agg(F.max("event_ts")).first()[0] - pd.Timedelta(seconds=40)
    b = {tuple(r[k] for k in key): r for _, r in batch.iterrows()}
    for _, r in streamed.iterrows():
        k = tuple(r[c] for c in key)
        if k in late_windows:
            continue
        assert k in b
        assert (r.first_price, r.last_price, r.min_price, r.max_price) == (
            b[k].first_price, b[k].last_price, b[k].min_price, b[k].max_price)
    missing = set(b) - {tuple(r[c] for c in key) for _, r in streamed.iterrows()}
    assert all(k in late_windows or k[3] >= horizon for k in missing)
    assert len(streamed) > 0.9 * len(batch)


def test_publish_feeds_stream(spark, tmp_path, monkeypatch):
    """Topic writes are redirected to parquet folders, since no broker runs here."""
    from test_normalize import KLINE, UPBIT_TICK, WRAPPED_TICK
    from spikewatch.sources import read_frame_stream
    published = str(tmp_path / "topics")

    def fake_write_topic(records, bootstrap, topic):
        records.select("key", "value").write.mode("append").parquet(f"{published}/{topic}")
    monkeypatch.setattr(q, "write_topic", fake_write_topic)
    src = str(tmp_path / "frames")
    os.makedirs(src)
    frames = [(1, "binance", WRAPPED_TICK), (2, "binance", KLINE), (3, "upbit", UPBIT_TICK), (4, "binance", "{bad")]
    spark.createDataFrame(frames, "frame_id long, feed string, payload string") \
        .withColumn("received_at", F.current_timestamp()).select("frame_id", "feed", "received_at", "payload") \
        .coalesce(1).write.parquet(f"{src}/batch")
    stream = read_frame_stream(spark, f"{src}/batch")
    q.run_to_end(q.start_publish_feeds(stream, "unused:9092", str(tmp_path / "quarantine"), str(tmp_path / "ck"), NOW))
    ticks = spark.read.parquet(f"{published}/market-ticker").collect()
    candles = spark.read.parquet(f"{published}/market-candle-1s").collect()
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted(bytes(r.key).decode() for r in ticks) == ["KRW-BTC", "USDT-BTC"]
    assert [bytes(r.key).decode() for r in candles] == ["USDC-BTC"]
    assert [(r.frame_id, r.reject_reason) for r in quarantine] == [(4, "bad_json")]


def test_replays_read_a_folder_table_like_one_file(spark, sf001, tmp_path):
    """A table of three files with mixed offsets gives the rows of one file."""
    from spikewatch.streaming import jobs
    one, three = str(tmp_path / "one"), str(tmp_path / "three")
    log = spark.read.parquet(f"{sf001}/ticker_log.parquet").limit(6000)
    log.coalesce(1).write.parquet(f"{one}/ticker_log.parquet")
    log.repartition(3).write.parquet(f"{three}/ticker_log.parquet")
    for job in (jobs.stream_price_bars_10s, jobs.stream_archive_ticks):
        a, b = (job(spark, d) for d in (one, three))
        assert a.count() == b.count() > 0 and a.exceptAll(b.select(a.columns)).count() == 0
    single = str(next((tmp_path / "one" / "ticker_log.parquet").glob("part-*.parquet")))
    assert read_log_stream(spark, single).isStreaming
