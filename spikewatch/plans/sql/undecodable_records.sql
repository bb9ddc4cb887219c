-- Records that are not JSON objects, or decode without an event time.
, bad AS (
  SELECT 'tick' AS log, seq AS "offset", 'not_json' AS reason FROM tick_text
  WHERE NOT (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END)
  UNION ALL
  SELECT 'tick', seq, 'no_event_time' FROM tick WHERE event_ts IS NULL
  UNION ALL
  SELECT 'candle', seq, 'not_json' FROM candle_text
  WHERE NOT (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END)
  UNION ALL
  SELECT 'candle', seq, 'no_event_time' FROM candle WHERE event_ts IS NULL
), raw AS (
  SELECT 'tick' AS log, "offset", key, value FROM ticker_log
  UNION ALL
  SELECT 'candle', "offset", key, value FROM candle_log
)
SELECT b.log, b."offset", b.reason, decode(r.key) AS key, decode(r.value) AS value
FROM bad b JOIN raw r ON b.log = r.log AND b."offset" = r."offset"
