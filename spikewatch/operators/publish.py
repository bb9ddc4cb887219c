"""Publishing and archiving: topic records, the quarantine and the tick archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.functions import epoch_date
from spikewatch.operators.normalize import UNIFIED_OUT
from spikewatch.schemas import CANDLE_COLUMNS, CANDLE_FIELDS, TICK_COLUMNS, TICK_FIELDS


def publishable(classified: DataFrame) -> DataFrame:
    """Rows to publish from classified frames, tagged with their destination.

    Tick and candle records (``key`` = market, ``value`` = record JSON) go to
    ``market-ticker`` and ``market-candle-1s``; rejected frames, with payload
    and reason, to ``quarantine``. Dropped frames give no row.
    """
    kind = F.col("kind")
    tick_value = F.to_json(F.struct(*TICK_COLUMNS), {"ignoreNullFields": "false"})
    candle_value = F.to_json(F.struct(*CANDLE_COLUMNS), {"ignoreNullFields": "false"})
    return classified.filter(kind.isNotNull() | F.col("reject_reason").isNotNull()).select(
        F.when(kind == "tick", F.lit("market-ticker")).when(kind == "candle", F.lit("market-candle-1s"))
        .otherwise(F.lit("quarantine")).alias("destination"),
        "frame_id",
        F.when(kind.isNotNull(), F.col("market").cast("binary")).alias("key"),
        F.when(kind == "tick", tick_value).when(kind == "candle", candle_value).cast("binary").alias("value"),
        "feed", F.when(kind.isNull(), F.col("payload")).alias("payload"), "reject_reason")


def publish_normalized(classified: DataFrame, out_dir: str) -> None:
    """Publish one normalisation run in a single pass over the frames, as one
    table partitioned by destination (see :func:`publishable`)."""
    publishable(classified).write.mode("overwrite").partitionBy("destination").parquet(out_dir)


def published_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted records as they were published, decoded back to unified columns."""
    fields = dict(TICK_FIELDS)
    fields.update(dict(CANDLE_FIELDS))
    schema = T.StructType([T.StructField(n, t) for n, t in fields.items()])
    pub = spark.read.parquet(out_dir).filter(F.col("destination") != "quarantine")
    d = F.from_json(F.col("value").cast("string"), schema)
    kind = F.when(F.col("destination") == "market-ticker", F.lit("tick")).otherwise(F.lit("candle"))
    rows = pub.select("frame_id", kind.alias("kind"), d.alias("d"))
    tick = F.col("kind") == "tick"
    cols = []
    for name in UNIFIED_OUT[2:]:
        c = F.col("d")[name]
        if name == "timestamp":
            c = F.when(tick, F.col("d")["event_time_ms"]).otherwise(c)
        cols.append(c.alias(name))
    return rows.select("frame_id", "kind", *cols)


def write_tick_archive(ticks_df: DataFrame, path: str) -> None:
    """Write decoded ticks as a table partitioned by UTC event date, replacing
    what the folder held, so a rerun never duplicates rows."""
    (ticks_df.withColumn("event_date", epoch_date(F.col("event_ts")))
     .write.mode("overwrite").partitionBy("event_date").parquet(path))


def read_tick_archive(spark: SparkSession, path: str) -> DataFrame:
    """The tick archive read back with its exact column types."""
    schema = T.StructType([T.StructField("seq", T.LongType())] + [T.StructField(n, t) for n, t in TICK_FIELDS]
                          + [T.StructField("event_ts", T.TimestampType()), T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)
