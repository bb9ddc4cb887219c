"""Spike candidates announced at once, and decided when their minute's volume is known.

Two continuous queries share the work. The first publishes every price spike as
soon as its 10-second window closes, to ``events.spike_candidate``. The second
waits for each minute to close on both topics, looks up the candidates already
published for it and publishes a decision for each, to ``events.spike_decision``.
A decision is thus made from a published candidate and never precedes it.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions import epoch_date
from spikewatch.operators.bars import PAIR_KEYS, tumbling
from spikewatch.operators.decode import decode_candles, decode_ticks
from spikewatch.operators.signals import price_spike_flags

CANDIDATES, DECISIONS = "events.spike_candidate", "events.spike_decision"
CANDIDATE_COLUMNS = ["asset", "market", "minute_ts", "window_start", "window_end", "first_price", "last_price", "return_10s",
                     "direction"]
DECISION_COLUMNS = [*CANDIDATE_COLUMNS, "confirming_windows", "decision"]


def start_candidates(tick_records: DataFrame, out: str, checkpoint: str, trigger: dict, lateness: str = "30 seconds",
                     threshold: float = 0.003) -> StreamingQuery:
    """Publish every 10-second price move of at least ``threshold`` once its window closes."""
    flags = price_spike_flags(decode_ticks(tick_records).withWatermark("event_ts", lateness), threshold=threshold)
    rows = flags.where("price_spike").select(*CANDIDATE_COLUMNS, epoch_date(F.col("minute_ts")).alias("event_date"))
    return (rows.writeStream.format("parquet").partitionBy("event_date").option("path", f"{out}/{CANDIDATES}")
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def closed_minutes(ticks: DataFrame, candles: DataFrame, share: float = 0.3) -> DataFrame:
    """Per asset, market and minute: how many 10-second windows hold ``share`` of its candle volume.

    Ticks only make sure that a minute without candles has a row. Candles
    without an asset or market confirm nothing.
    """
    none = F.lit(None).cast("double")
    candles = candles.where("asset IS NOT NULL AND market IS NOT NULL")
    rows = ticks.select(*PAIR_KEYS, "event_ts", none.alias("vol")).unionByName(
        candles.select(*PAIR_KEYS, "event_ts", F.col("candle_acc_trade_volume").alias("vol")))
    bars = rows.where("event_ts IS NOT NULL").groupBy(*PAIR_KEYS, tumbling(10).alias("window")).agg(F.sum("vol").alias("vol"))
    minutes = bars.groupBy(*PAIR_KEYS, F.window(F.window_time("window"), "1 minute").alias("minute")).agg(
        F.collect_list("vol").alias("vols"), F.sum("vol").alias("total"))  # six windows at most
    confirming = F.size(F.filter("vols", lambda v: (F.col("total") > 0) & (v >= share * F.col("total"))))
    return minutes.select(*PAIR_KEYS, F.col("minute.start").alias("minute_ts"), confirming.cast("long").alias("confirming_windows"))


def _wait_until_published(candidates: StreamingQuery, end: datetime) -> None:
    """Return once ``candidates`` has published every window up to ``end``, or has read all its input."""
    while candidates.isActive:
        times = (candidates.lastProgress or {}).get("eventTime") or {}
        if datetime.fromisoformat(times.get("watermark", "1970-01-01T00:00:00Z")).timestamp() >= end.timestamp():
            return
        time.sleep(0.2)
    if candidates.exception() is not None:
        raise candidates.exception()


def start_decisions(tick_records: DataFrame, candle_records: DataFrame, candidates: StreamingQuery, out: str, checkpoint: str,
                    trigger: dict, tick_lateness: str = "30 seconds", candle_lateness: str = "2 minutes") -> StreamingQuery:
    """Confirm or cancel each published candidate once its minute can no longer change.

    ``candidates`` is the running query of :func:`start_candidates` with the
    same ``out``. A micro-batch that runs again replaces its decisions.
    """
    minutes = closed_minutes(decode_ticks(tick_records).withWatermark("event_ts", tick_lateness),
                             decode_candles(candle_records).withWatermark("event_ts", candle_lateness))

    def decide(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            first, last = batch.agg(F.min("minute_ts"), F.max("minute_ts")).first()
            if first is None:
                return
            _wait_until_published(candidates, datetime.fromtimestamp(last.timestamp() + 60))
            published = read_candidates(batch.sparkSession, out).where(
                F.col("event_date").between(*[epoch_date(F.lit(t)) for t in (first, last)])).alias("c")
            same = F.col("c.minute_ts") == F.col("m.minute_ts")
            for k in PAIR_KEYS:
                same = same & F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}"))
            decision = F.when(F.col("confirming_windows") > 0, "confirmed").otherwise("cancelled").alias("decision")
            rows = published.join(batch.alias("m"), same).select("c.*", "confirming_windows", decision)
            rows.select(*DECISION_COLUMNS).write.mode("overwrite").parquet(f"{out}/{DECISIONS}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return minutes.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(decide).start()


_TYPES = ("asset string, market string, minute_ts timestamp, window_start timestamp, window_end timestamp, first_price double, "
          "last_price double, return_10s double, direction string")


def read_candidates(spark: SparkSession, out: str) -> DataFrame:
    """The published candidates."""
    return spark.read.schema(f"{_TYPES}, event_date date").parquet(f"{out}/{CANDIDATES}")


def read_decisions(spark: SparkSession, out: str) -> DataFrame:
    """The published decisions."""
    return spark.read.schema(f"{_TYPES}, confirming_windows long, decision string").parquet(f"{out}/{DECISIONS}").select(*DECISION_COLUMNS)
