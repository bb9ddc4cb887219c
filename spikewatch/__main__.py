"""Command line: run a batch job over a data folder, or start continuous queries.

    python -m spikewatch batch spike_events --data /data/market --out /data/out/spike_events
    python -m spikewatch stream spike_events --bootstrap kafka:9092 \\
        --out /shared/spikes --checkpoint /shared/checkpoints/spikes --trigger "10 seconds"
    python -m spikewatch stream price_bars --log-folder /archive/ticker --out ... --checkpoint ...

Batch jobs are the functions of ``spikewatch.plans.jobs``; their result is
written as parquet. Streams read the tick and candle topics from Kafka, or a
log archive folder, and run until any of their queries stops.
"""

from __future__ import annotations

import argparse
import sys

STREAMS = ("archive_ticks", "normalize_feeds", "price_bars", "volume_bars", "spike_events",
           "confirmed_spikes", "return_gap", "minute_close",
           "late_report", "spike_decisions", "market_bars")


def _batch(args, spark) -> None:
    from spikewatch.plans import jobs
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        sys.exit(f"unknown batch job {args.job!r}")
    job(spark, args.data).write.mode("overwrite").parquet(args.out)


def _stream(args, spark) -> None:
    from spikewatch.sources import read_frame_stream, read_log_stream, read_topic_stream
    from spikewatch.streaming import decisions, lateness, market_bars
    from spikewatch.streaming import queries as q

    def topic(name, folder, glob):
        if args.bootstrap:
            start = args.starting_offsets or ("earliest" if args.job == "confirmed_spikes" else "latest")
            return read_topic_stream(spark, args.bootstrap, name, start)
        if not folder:
            sys.exit("give --bootstrap or the log folders")
        return read_log_stream(spark, folder, glob=glob)

    trigger = {"availableNow": True} if args.trigger == "available-now" else {"processingTime": args.trigger}
    ck, out = args.checkpoint.rstrip("/"), args.out.rstrip("/")
    ticks = lambda: topic(args.tick_topic, args.log_folder, args.log_glob)
    candles = lambda: topic(args.candle_topic, args.candle_folder, args.candle_glob)
    job = args.job
    if job == "archive_ticks":
        q.start_archive_ticks(ticks(), out, ck, trigger)
    elif job == "normalize_feeds":
        if not args.frames_folder:
            sys.exit("normalize_feeds reads captured frames: give --frames-folder")
        frames = read_frame_stream(spark, args.frames_folder, glob=args.frames_glob)
        if args.bootstrap:
            q.start_publish_feeds(frames, args.bootstrap, f"{out}/quarantine", ck, trigger,
                                  args.tick_topic, args.candle_topic)
        else:
            q.start_normalize_feeds(frames, out, ck, trigger)
    elif job == "price_bars":
        q.start_price_bars(ticks(), out, ck, trigger, args.tick_lateness or "30 seconds")
    elif job == "volume_bars":
        q.start_volume_bars(candles(), out, ck, trigger, args.candle_lateness or "30 seconds")
    elif job == "spike_events":
        from spikewatch.operators.decode import decode_candles, decode_ticks
        q.start_tap(decode_ticks(ticks()), None, f"{ck}/tap_ticks", trigger, fmt="console")
        q.start_tap(decode_candles(candles()), None, f"{ck}/tap_candles", trigger, fmt="console")
        q.start_spike_events(ticks(), candles(), out, f"{ck}/events", trigger,
                             tick_lateness=args.tick_lateness or "30 seconds",
                             candle_lateness=args.candle_lateness or "30 seconds",
                             th_return=args.th_return, use_range=not args.no_range, th_range=args.th_range,
                             report_rows=args.report_rows,
                             exchange=None if args.all_exchanges else "binance")
    elif job == "confirmed_spikes":
        from spikewatch.operators.decode import decode_candles, decode_ticks
        q.start_tap(decode_ticks(ticks()), None, f"{ck}/tap_ticks", trigger, fmt="console")
        q.start_tap(decode_candles(candles()), None, f"{ck}/tap_candles", trigger, fmt="console")
        q.start_confirmed_spikes(ticks(), candles(), out, f"{ck}/pairs", trigger, args.tick_lateness or "2 minutes",
                                 args.candle_lateness or "2 minutes")
    elif job == "return_gap":
        lateness = args.tick_lateness or "10 minutes"
        q.start_minute_close(ticks(), f"{out}/closes", f"{ck}/closes", trigger, lateness)
        q.start_return_gap(ticks(), f"{out}/gaps", f"{ck}/gaps", trigger, lateness)
    elif job == "minute_close":
        q.start_minute_close(ticks(), out, ck, trigger, args.tick_lateness or "10 minutes")
    elif job == "late_report":
        lateness.start_late_report(ticks(), out, ck, trigger)
    elif job == "spike_decisions":
        candidates = decisions.start_candidates(ticks(), out, f"{ck}/candidates", trigger, args.tick_lateness or "30 seconds")
        decisions.start_decisions(ticks(), candles(), candidates, out, f"{ck}/decisions", trigger,
                                  args.tick_lateness or "30 seconds", args.candle_lateness or "2 minutes")
    elif job == "market_bars":
        market_bars.start_market_bars(ticks(), candles(), out, ck, trigger)
    if args.trigger == "available-now":
        q.run_to_end(*spark.streams.active)
    else:
        q.run_until_any_stops(spark)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="spikewatch", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="mode", required=True)
    b = sub.add_parser("batch", help="run one batch job over a data folder")
    b.add_argument("job")
    b.add_argument("--data", required=True, help="folder holding the parquet tables")
    b.add_argument("--out", required=True, help="where to write the result as parquet")
    s = sub.add_parser("stream", help="start continuous queries")
    s.add_argument("job", choices=STREAMS)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True, help="shared folder for the queries' checkpoints")
    s.add_argument("--bootstrap", help="Kafka bootstrap servers")
    s.add_argument("--tick-topic", default="market-ticker")
    s.add_argument("--candle-topic", default="market-candle-1s")
    s.add_argument("--starting-offsets", help="earliest or latest (default: earliest for confirmed_spikes, else latest)")
    s.add_argument("--log-folder", help="tick log archive to replay instead of Kafka")
    s.add_argument("--candle-folder", help="candle log archive to replay instead of Kafka")
    s.add_argument("--frames-folder", help="captured frames archive (normalize_feeds)")
    s.add_argument("--log-glob", default="*.parquet", help="file name pattern of the tick archive")
    s.add_argument("--candle-glob", default="*.parquet", help="file name pattern of the candle archive")
    s.add_argument("--frames-glob", default="*.parquet", help="file name pattern of the frames archive")
    s.add_argument("--trigger", default="10 seconds", help='processing interval, or "available-now"')
    s.add_argument("--th-return", type=float, default=0.001, help="spike threshold on the 10 s return")
    s.add_argument("--th-range", type=float, default=None,
                   help="spike threshold on the 10 s range (default: as return)")
    s.add_argument("--no-range", action="store_true", help="select spike events by return only")
    s.add_argument("--all-exchanges", action="store_true", help="spike events of every exchange, not only binance")
    s.add_argument("--report-rows", type=int, default=50, help="newest events shown in each batch report")
    s.add_argument("--tick-lateness", help="watermark delay of the tick source (job default when omitted)")
    s.add_argument("--candle-lateness", help="watermark delay of the candle source (job default when omitted)")
    for sp in (b, s):
        sp.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = p.parse_args(argv)

    from pyspark.sql import SparkSession
    # The master and resources come from spark-submit or the environment; the
    # web UI stays off unless asked for.
    spark = (SparkSession.builder.appName(f"spikewatch-{args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    (_batch if args.mode == "batch" else _stream)(args, spark)


if __name__ == "__main__":
    main()
