-- Records whose value bytes repeat a record with a smaller offset.
, t AS (
  SELECT 'tick' AS log, "offset", min("offset") OVER (PARTITION BY value) AS first_offset,
         count(*) OVER (PARTITION BY value) AS copies
  FROM ticker_log
  UNION ALL
  SELECT 'candle', "offset", min("offset") OVER (PARTITION BY value), count(*) OVER (PARTITION BY value)
  FROM candle_log
)
SELECT log, "offset", first_offset, copies FROM t WHERE "offset" > first_offset
