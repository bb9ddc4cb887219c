"""The merged table of bars against one pass over all records."""

import os
import random

from helpers import candle_value, log_frame, tick_value
from spikewatch.plans import jobs
from spikewatch.sources.ranges import cut_into_ranges, read_range_stream
from spikewatch.streaming import jobs as stream_jobs
from spikewatch.streaming import queries as q
from spikewatch.streaming.market_bars import distinct_records, market_bar_table, market_bars, market_records, start_market_bars

NOW = {"availableNow": True}


def rounded(rows):
    return sorted(repr([round(v, 6) if isinstance(v, float) else v for v in r]) for r in rows)


def test_bars_of_stored_logs(spark, sf001):
    got = stream_jobs.stream_market_bars(spark, sf001)
    logs = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("ticker_log", "candle_log")]
    want = market_bars(distinct_records(market_records(*logs))).select(got.columns)
    assert rounded(got.collect()) == rounded(want.collect())
    prices = ["exchange", "asset", "market", "window_start", "first_price", "last_price", "min_price", "max_price"]
    assert rounded(got.where("tick_count > 0").select(prices).collect()) == rounded(jobs.price_bars_10s(spark, sf001).select(prices).collect())


def test_late_repeated_and_resumed(spark, tmp_path):
    pick = random.Random(2)
    ticks = [tick_value(pick.randrange(3_000_000), pick.choice((1.0, 2.0, 3.0, None)), asset=pick.choice(("BTC", None))) for _ in range(200)]
    candles = [candle_value(pick.randrange(3_000_000), 1.5, None, typ=pick.choice(("kline.1s", "kline.1m"))) for _ in range(200)]
    ticks, candles = [v + pick.choices(v, k=50) for v in (ticks, candles)]  # some are sent again
    out = str(tmp_path)
    for part in (slice(0, 150), slice(150, None)):
        for name, values in (("t", ticks), ("c", candles)):
            cut_into_ranges(log_frame(spark, values[part], start_offset=part.start), f"{out}/{name}", ranges=4)
        streams = [read_range_stream(spark, f"{out}/{name}", 1) for name in "tc"]
        q.run_to_end(start_market_bars(*streams, out, f"{out}/ckpt", NOW))
    want = market_bars(distinct_records(market_records(log_frame(spark, ticks), log_frame(spark, candles))))
    got = market_bar_table(spark, out)
    assert rounded(got.collect()) == rounded(want.select(got.columns).collect())
    # The last micro-batch runs again, as after a failure before its commit in the checkpoint.
    last = max(int(n) for n in os.listdir(f"{out}/ckpt/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{out}/ckpt/commits/{name}")
    q.run_to_end(start_market_bars(*streams, out, f"{out}/ckpt", NOW))
    assert rounded(market_bar_table(spark, out).collect()) == rounded(got.collect())
    slices = {d for v in os.listdir(f"{out}/bars/rows") for d in os.listdir(f"{out}/bars/rows/{v}") if d.startswith("slice=")}
    copies = sum(d.startswith("slice=") for v in os.listdir(f"{out}/bars/rows") for d in os.listdir(f"{out}/bars/rows/{v}"))
    assert copies <= 4 * len(slices)  # two for each of the two runs, of eight micro-batches


def test_minute_closes_stay_compact(spark, tmp_path):
    out = str(tmp_path)
    values = [tick_value(i * 20_000 + (i % 3) * 60_000, float(i)) for i in range(60)]
    cut_into_ranges(log_frame(spark, values), f"{out}/log", ranges=10)
    q.run_to_end(q.start_minute_close(read_range_stream(spark, f"{out}/log", 1), f"{out}/closes", f"{out}/ckpt", NOW))
    closes = {(r.exchange, r.minute_ts): r.close for r in q.minute_close_table(spark, f"{out}/closes").collect()}
    from spikewatch.operators import bars, decode
    want = bars.minute_close(decode.decode_ticks(log_frame(spark, values)))
    assert closes == {(r.exchange, r.minute_ts): r.close for r in want.collect()}
    kept = [d for v in os.listdir(f"{out}/closes/rows") for d in os.listdir(f"{out}/closes/rows/{v}") if d.startswith("slice=")]
    assert len(kept) == 2 and len([n for n in os.listdir(f"{out}/closes/commits") if n[0] != "."]) == 2
