"""Feed normalisation: captured exchange frames to canonical tick and candle records.

Each frame is parsed once into a variant; routing, field checks and the
canonical columns are then plain column expressions over that variant, so the
whole job is one projection followed by filters (no UDF, no join). Variant
paths are case-sensitive, which binance needs: its frames carry both ``e`` and
``E`` (event type and event time) and both ``q`` and ``Q``.

Routing (per the frame's feed):

* ``bad_json``: the payload is not valid JSON; ``not_object``: valid JSON but
  not an object.
* binance: the message is ``data`` when that is an object (``wrapped``), else
  the whole frame; ``e = 24hrTicker`` is a tick, ``e = kline`` a candle.
* upbit: ``type = ticker`` is a tick, ``type = candle.1s`` a candle.
* anything else is ``unknown`` and dropped without quarantine.

A tick or candle frame is rejected (quarantined) with the first reason that
applies: ``missing_field``, ``bad_number`` (a required number that is neither a
JSON number nor a string holding a finite decimal number), ``bad_symbol`` (an
upbit code without ``-``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.jsonfields import accept_repeated_names, json_value_sql
from spikewatch.functions.symbols import (
    binance_asset_sql, binance_market_sql, binance_quote_sql, upbit_asset_sql, upbit_quote_sql,
)
from spikewatch.functions.timefmt import iso_utc_minute_sql, iso_utc_sql, millis_ts

_OBJECT_PROBE = "struct<_object_probe:variant>"
_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

# Required fields per feed and route: text fields, numbers, and numbers that
# may be JSON null (upbit candles publish null volumes).
REQUIRED = {
    ("binance", "tick"): (["s"], ["c", "v", "P", "E"], []),
    ("binance", "candle"): (["s", "k", "k.i"], ["E", "k.o", "k.h", "k.l", "k.c", "k.v", "k.q"], []),
    ("upbit", "tick"): (["code"], ["trade_price", "acc_trade_volume_24h", "signed_change_rate", "timestamp"], []),
    ("upbit", "candle"): (["code"], ["timestamp"], ["opening_price", "high_price", "low_price", "trade_price",
                                                    "candle_acc_trade_volume", "candle_acc_trade_price"]),
}

TICK_OUT = ["exchange", "market", "asset", "price", "acc_vol_24h", "signed_change_rate", "event_time_ms",
            "event_time", "minute_ts"]
CANDLE_OUT = ["exchange", "type", "market", "asset", "opening_price", "high_price", "low_price", "trade_price",
              "candle_acc_trade_volume", "candle_acc_trade_price", "timestamp"]
UNIFIED_OUT = ["frame_id", "kind", "exchange", "market", "asset", "price", "acc_vol_24h", "signed_change_rate",
               "event_time_ms", "event_time", "minute_ts", "type", "opening_price", "high_price", "low_price",
               "trade_price", "candle_acc_trade_volume", "candle_acc_trade_price", "timestamp"]


def _col(path: str) -> str:
    return "f_" + path.replace(".", "_")


def _all_paths() -> list[str]:
    seen: dict[str, None] = {}
    for texts, numbers, nullable in REQUIRED.values():
        for path in texts + numbers + nullable:
            seen[path] = None
    return list(seen)


def _get(v: str, path: str, dtype: str) -> str:
    return f"try_variant_get({v}, '$.{path}', '{dtype}')"


def _is_object(v: str) -> str:
    return f"(try_variant_get({v}, '$', '{_OBJECT_PROBE}') IS NOT NULL)"


# A decimal number as text; SQL casts would also take type suffixes and hexadecimal floats.
_DECIMAL = r"^[ \\t\\r\\n]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \\t\\r\\n]*$"


def _number_ok(field: str, null_ok: bool) -> str:
    """A JSON number, or a string holding a finite decimal number."""
    kinds = ", ".join(f"'{k}'" for k in _NUMBER_KINDS)
    kind = f"schema_of_variant({field})"
    ok = (f"(({kind} IN ({kinds}) OR startswith({kind}, 'DECIMAL') OR {kind} = 'STRING') "
          f"AND ({kind} != 'STRING' OR try_variant_get({field}, '$', 'string') RLIKE '{_DECIMAL}') "
          f"AND abs(try_variant_get({field}, '$', 'double')) < double('inf'))")
    if null_ok:
        ok = f"({ok} OR is_variant_null({field}))"
    return f"coalesce({ok}, false)"


def classify_frames(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every frame with its route, reject reason, outcome and canonical columns.

    ``outcome`` is ``tick`` or ``candle`` for accepted frames, the reject
    reason for quarantined ones and ``dropped`` otherwise. Canonical columns are
    filled only for accepted frames.

    The work is staged so each JSON path is looked up once per frame: parse,
    unwrap, extract the fields, then route, check and emit from flat columns.
    Columns are written as SQL expressions, so a wide projection costs one call
    to build rather than one per operator. ``keep`` names frame columns (such
    as ``received_at``) to carry along.
    """
    paths = _all_paths()
    keep = list(keep)
    accept_repeated_names(frames.sparkSession)
    parsed = frames.selectExpr("frame_id", "feed", "payload", *keep, f"{json_value_sql('payload')} AS v")
    data = _get("v", "data", "variant")
    wrapped = f"coalesce(feed = 'binance' AND {_is_object('v')} AND {_is_object(data)}, false)"
    unwrapped = parsed.selectExpr(
        "frame_id", "feed", "payload", *keep, "v IS NULL AS bad_json", f"coalesce({_is_object('v')}, false) AS is_obj",
        f"{wrapped} AS wrapped", f"CASE WHEN {wrapped} THEN {data} ELSE v END AS msg")
    # The looked-up fields come out of a one-row inline. Filters on anything
    # derived from them (accepted, kind, reason) are then evaluated over these
    # columns instead of being pushed down and re-derived from the JSON text
    # once per use, which would parse each frame hundreds of times.
    lookups = [f"'e', {_get('msg', 'e', 'string')}", f"'msg_type', {_get('msg', 'type', 'string')}"]
    lookups += [f"'{_col(p)}', {_get('msg', p, 'variant')}" for p in paths]
    fields = unwrapped.selectExpr("frame_id", "feed", "payload", *keep, "bad_json", "is_obj", "wrapped",
                                  f"inline(array(named_struct({', '.join(lookups)})))")

    route = ("CASE WHEN bad_json THEN 'bad_json' WHEN NOT is_obj THEN 'not_object' "
             "WHEN feed = 'binance' AND e = '24hrTicker' THEN 'tick' "
             "WHEN feed = 'binance' AND e = 'kline' THEN 'candle' "
             "WHEN feed = 'upbit' AND msg_type = 'ticker' THEN 'tick' "
             "WHEN feed = 'upbit' AND msg_type = 'candle.1s' THEN 'candle' ELSE 'unknown' END")
    routed = fields.selectExpr("*", f"{route} AS route")

    # Field checks run only for frames of the feed and route they belong to.
    checks = []
    for i, ((fd, rt), (texts, numbers, nullable)) in enumerate(REQUIRED.items()):
        here = f"feed = '{fd}' AND route = '{rt}'"
        missing = " OR ".join(f"{_col(p)} IS NULL" for p in texts + numbers + nullable)
        bad = " OR ".join([f"NOT {_number_ok(_col(p), False)}" for p in numbers]
                          + [f"NOT {_number_ok(_col(p), True)}" for p in nullable])
        checks.append(f"CASE WHEN {here} THEN {missing} ELSE false END AS missing_{i}")
        checks.append(f"CASE WHEN {here} THEN {bad} ELSE false END AS bad_{i}")
    number_paths = sorted({p for _, nums, nl in REQUIRED.values() for p in nums + nl})
    checks += [f"try_variant_get({_col(p)}, '$', 'double') AS d_{_col(p)}" for p in number_paths]
    checks += [f"try_variant_get({_col(p)}, '$', 'string') AS s_{_col(p)}" for p in ("s", "code", "k.i")]
    # Event times are read as exact longs; a number beyond the long range gives NULL.
    checks += [f"coalesce(try_variant_get({_col(p)}, '$', 'bigint'), "
               f"try_cast(try_variant_get({_col(p)}, '$', 'double') AS BIGINT)) AS l_{_col(p)}"
               for p in ("E", "timestamp")]
    checked = routed.selectExpr("frame_id", "feed", "payload", *keep, "wrapped", "e", "msg_type", "route", *checks)

    reason = ["CASE WHEN route = 'bad_json' THEN 'bad_json'"]
    for i in range(len(REQUIRED)):
        reason.append(f"WHEN missing_{i} THEN 'missing_field' WHEN bad_{i} THEN 'bad_number'")
    reason.append("WHEN feed = 'upbit' AND route IN ('tick', 'candle') "
                  "AND NOT coalesce(contains(s_f_code, '-'), false) THEN 'bad_symbol' END")
    reason_sql = " ".join(reason)
    # The decision also comes out of a one-row inline, so that later filters on
    # it (accepted records of one kind, quarantined frames) stay plain column
    # tests and are not rewritten into the whole chain of checks.
    decision = (f"inline(array(named_struct('route_', route, 'reject_reason', {reason_sql}, "
               f"'kind', CASE WHEN route IN ('tick', 'candle') AND ({reason_sql}) IS NULL THEN route END)))")
    decided = checked.selectExpr(*[c for c in checked.columns if c != "route"], decision)

    def d(p):
        return f"d_{_col(p)}"
    b_tick, b_candle = "kind = 'tick' AND feed = 'binance'", "kind = 'candle' AND feed = 'binance'"
    u_tick, u_candle = "kind = 'tick' AND feed = 'upbit'", "kind = 'candle' AND feed = 'upbit'"
    b_any, u_any = "kind IS NOT NULL AND feed = 'binance'", "kind IS NOT NULL AND feed = 'upbit'"
    with_ms = decided.selectExpr(
        "*", f"CASE WHEN {b_any} THEN l_{_col('E')} WHEN {u_any} THEN l_{_col('timestamp')} END AS event_ms")

    def pick(b_cond, b_expr, u_cond, u_expr, name):
        return f"CASE WHEN {b_cond} THEN {b_expr} WHEN {u_cond} THEN {u_expr} END AS {name}"
    out = with_ms.selectExpr(
        "frame_id", "feed", "payload", *keep, "route_ AS route", "wrapped", "reject_reason",
        "coalesce(kind, reject_reason, 'dropped') AS outcome", "kind",
        pick(b_any, "s_f_s", u_any, "s_f_code", "symbol"),
        "CASE WHEN kind IS NOT NULL THEN feed END AS exchange",
        pick(b_any, binance_market_sql("s_f_s"), u_any, "s_f_code", "market"),
        pick(b_any, binance_asset_sql("s_f_s"), u_any, upbit_asset_sql("s_f_code"), "asset"),
        pick(b_tick, d("c"), u_tick, d("trade_price"), "price"),
        pick(b_tick, d("v"), u_tick, d("acc_trade_volume_24h"), "acc_vol_24h"),
        pick(b_tick, f"{d('P')} / 100.0D", u_tick, d("signed_change_rate"), "signed_change_rate"),
        "CASE WHEN kind = 'tick' THEN event_ms END AS event_time_ms",
        f"CASE WHEN kind = 'tick' THEN {iso_utc_sql('event_ms')} END AS event_time",
        f"CASE WHEN kind = 'tick' THEN {iso_utc_minute_sql('event_ms')} END AS minute_ts",
        pick(b_candle, "concat('kline.', s_f_k_i)", u_candle, "msg_type", "type"),
        pick(b_candle, d("k.o"), u_candle, d("opening_price"), "opening_price"),
        pick(b_candle, d("k.h"), u_candle, d("high_price"), "high_price"),
        pick(b_candle, d("k.l"), u_candle, d("low_price"), "low_price"),
        pick(b_candle, d("k.c"), u_candle, d("trade_price"), "trade_price"),
        pick(b_candle, d("k.v"), u_candle, d("candle_acc_trade_volume"), "candle_acc_trade_volume"),
        pick(b_candle, d("k.q"), u_candle, d("candle_acc_trade_price"), "candle_acc_trade_price"),
        "event_ms AS timestamp",
    )
    return out


def route_frames(classified: DataFrame) -> DataFrame:
    """Each frame's route and whether it came wrapped."""
    return classified.select("frame_id", "feed", "route", "wrapped")


def rejected_frames(classified: DataFrame) -> DataFrame:
    """Quarantined frames with their payload and reason."""
    return classified.filter(F.col("reject_reason").isNotNull()).select("frame_id", "feed", "payload", "reject_reason")


def accepted_records(classified: DataFrame, feed: str | None = None, kind: str | None = None) -> DataFrame:
    """Accepted frames, optionally of one feed and kind."""
    keep = F.col("kind").isNotNull()
    if feed is not None:
        keep = keep & (F.col("feed") == feed)
    if kind is not None:
        keep = keep & (F.col("kind") == kind)
    return classified.filter(keep)


def normalized_ticks(classified: DataFrame, feed: str | None = None) -> DataFrame:
    """Accepted tick frames as canonical ticks."""
    return accepted_records(classified, feed, "tick").select("frame_id", *TICK_OUT)


def normalized_candles(classified: DataFrame, feed: str | None = None) -> DataFrame:
    """Accepted candle frames as canonical candles."""
    return accepted_records(classified, feed, "candle").select("frame_id", *CANDLE_OUT)


def normalize_feeds(classified: DataFrame) -> DataFrame:
    """Accepted ticks and candles of both feeds in one table (the feeds' union)."""
    return accepted_records(classified).select(*UNIFIED_OUT)


def canonical_symbols(classified: DataFrame) -> DataFrame:
    """Each (exchange, symbol) of accepted frames with its market, quote and asset. Batch only."""
    counts = accepted_records(classified).groupBy("exchange", "symbol").agg(F.count(F.lit(1)).alias("frame_count"))
    binance = "exchange = 'binance'"
    return counts.selectExpr(
        "exchange", "symbol",
        f"CASE WHEN {binance} THEN {binance_market_sql('symbol')} ELSE symbol END AS market",
        f"CASE WHEN {binance} THEN {binance_quote_sql('symbol')} ELSE {upbit_quote_sql('symbol')} END AS quote",
        f"CASE WHEN {binance} THEN {binance_asset_sql('symbol')} ELSE {upbit_asset_sql('symbol')} END AS asset",
        "frame_count")


def match_symbol(exchange: Column, symbol: Column) -> Column:
    """A symbol as subscriptions and frames share it: binance symbols in upper case, upbit codes as written."""
    return F.when(exchange == "binance", F.upper(symbol)).otherwise(symbol)


def subscription_health(classified: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every symbol that is actively subscribed or arrives, with what it delivers.

    ``quiet_ms`` is the time from its last event to the newest of its exchange.
    Frames are combined to one row per symbol before anything is compared.
    Batch only.
    """
    symbol = match_symbol(F.col("exchange"), F.col("symbol")).alias("symbol")
    seen = accepted_records(classified).groupBy("exchange", symbol).agg(
        F.count_if(F.col("kind") == "tick").alias("tick_count"), F.count_if(F.col("kind") == "candle").alias("candle_count"),
        F.max(F.when(millis_ts(F.col("timestamp")).isNotNull(), F.col("timestamp"))).alias("last_ms"))
    seen = seen.withColumn("newest_ms", F.max("last_ms").over(Window.partitionBy("exchange"))).withColumn("seen", F.lit(True))
    active = subscriptions.where("active").select("exchange", symbol).distinct().withColumn("subscribed", F.lit(True))
    both = seen.join(active, ["exchange", "symbol"], "full")
    status = F.when(F.col("seen").isNull(), "silent").when(F.col("subscribed").isNull(), "unsubscribed").otherwise("delivering")
    return both.select("exchange", "symbol", status.alias("status"), F.coalesce("tick_count", F.lit(0)).alias("tick_count"),
                       F.coalesce("candle_count", F.lit(0)).alias("candle_count"), F.timestamp_millis("last_ms").alias("last_event_ts"),
                       (F.col("newest_ms") - F.col("last_ms")).alias("quiet_ms"))


def subscribed_records(classified: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Accepted records whose symbol is actively subscribed on the same exchange.

    Binance symbols match without regard to case, upbit codes exactly. A semi
    join keeps each frame once however many subscriptions match it.
    """
    subs = (subscriptions.filter(F.col("active"))
            .select(F.col("exchange").alias("sub_exchange"),
                    match_symbol(F.col("exchange"), F.col("symbol")).alias("sub_key")))
    acc = accepted_records(classified).withColumn("match_key", match_symbol(F.col("exchange"), F.col("symbol")))
    joined = acc.join(subs, (acc["exchange"] == subs["sub_exchange"]) & (acc["match_key"] == subs["sub_key"]),
                      "left_semi")
    return joined.select(*UNIFIED_OUT)


def quarantine_by_hour(classified: DataFrame) -> DataFrame:
    """Quarantined frames per feed, reject reason and UTC hour of capture.

    A sudden rise for one feed and reason shows an exchange changing its
    message format or a connection going bad. Needs ``received_at`` carried
    through :func:`classify_frames`. Batch only.
    """
    hour = F.window("received_at", "1 hour").start.alias("hour_ts")
    return (classified.filter(F.col("reject_reason").isNotNull())
            .groupBy("feed", "reject_reason", hour)
            .agg(F.count(F.lit(1)).alias("frame_count"), F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


def validation_summary(classified: DataFrame) -> DataFrame:
    """Frames per feed and outcome. Batch only."""
    return classified.groupBy("feed", "outcome").agg(F.count(F.lit(1)).alias("frame_count"))
