-- Decoded tick and candle logs (DuckDB). Bare NaN/Infinity, which Python
-- writers emit, are turned into null first; fields of the wrong JSON kind give
-- NULL. Defines the CTEs tick and candle.
tick_text AS (
  SELECT "offset" AS seq,
         regexp_replace(decode(value), ':\s*-?(NaN|Infinity)\b', ': null', 'g') AS t
  FROM ticker_log
), tick_fields AS (
  SELECT seq,
    CASE WHEN json_type(t, '$.exchange') = 'VARCHAR' THEN json_extract_string(t, '$.exchange') END AS exchange,
    CASE WHEN json_type(t, '$.market') = 'VARCHAR' THEN json_extract_string(t, '$.market') END AS market,
    CASE WHEN json_type(t, '$.asset') = 'VARCHAR' THEN json_extract_string(t, '$.asset') END AS asset,
    CASE WHEN json_type(t, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.price') AS DOUBLE) END AS price,
    CASE WHEN json_type(t, '$.acc_vol_24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.acc_vol_24h') AS DOUBLE) END AS acc_vol_24h,
    CASE WHEN json_type(t, '$.signed_change_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.signed_change_rate') AS DOUBLE) END AS signed_change_rate,
    CASE WHEN json_type(t, '$.event_time_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.event_time_ms') AS BIGINT) END AS event_time_ms,
    CASE WHEN json_type(t, '$.event_time') = 'VARCHAR' THEN json_extract_string(t, '$.event_time') END AS event_time,
    CASE WHEN json_type(t, '$.minute_ts') = 'VARCHAR' THEN json_extract_string(t, '$.minute_ts') END AS minute_ts
  FROM tick_text
  WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), tick AS (
  SELECT *, make_timestamp(event_time_ms * 1000) AS event_ts FROM tick_fields
), candle_text AS (
  SELECT "offset" AS seq,
         regexp_replace(decode(value), ':\s*-?(NaN|Infinity)\b', ': null', 'g') AS t
  FROM candle_log
), candle_fields AS (
  SELECT seq,
    CASE WHEN json_type(t, '$.exchange') = 'VARCHAR' THEN json_extract_string(t, '$.exchange') END AS exchange,
    CASE WHEN json_type(t, '$.type') = 'VARCHAR' THEN json_extract_string(t, '$.type') END AS type,
    CASE WHEN json_type(t, '$.market') = 'VARCHAR' THEN json_extract_string(t, '$.market') END AS market,
    CASE WHEN json_type(t, '$.asset') = 'VARCHAR' THEN json_extract_string(t, '$.asset') END AS raw_asset,
    CASE WHEN json_type(t, '$.opening_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.opening_price') AS DOUBLE) END AS opening_price,
    CASE WHEN json_type(t, '$.high_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.high_price') AS DOUBLE) END AS high_price,
    CASE WHEN json_type(t, '$.low_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.low_price') AS DOUBLE) END AS low_price,
    CASE WHEN json_type(t, '$.trade_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.trade_price') AS DOUBLE) END AS trade_price,
    CASE WHEN json_type(t, '$.candle_acc_trade_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.candle_acc_trade_volume') AS DOUBLE) END AS candle_acc_trade_volume,
    CASE WHEN json_type(t, '$.candle_acc_trade_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.candle_acc_trade_price') AS DOUBLE) END AS candle_acc_trade_price,
    CASE WHEN json_type(t, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.timestamp') AS BIGINT) END AS "timestamp"
  FROM candle_text
  WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), candle AS (
  SELECT seq, exchange, type, market,
         CASE WHEN strpos(market, '-') > 0 THEN substr(market, strpos(market, '-') + 1) ELSE raw_asset END AS asset,
         opening_price, high_price, low_price, trade_price, candle_acc_trade_volume, candle_acc_trade_price,
         "timestamp", "timestamp" AS event_time_ms, make_timestamp("timestamp" * 1000) AS event_ts
  FROM candle_fields
)
