-- Return against the immediately preceding minute's usable close.
, closes AS (
  SELECT exchange, asset, event_time_ms - event_time_ms % 60000 AS m,
         last(price ORDER BY event_time_ms, seq) AS close
  FROM tick
  WHERE event_ts IS NOT NULL AND asset IS NOT NULL AND exchange IS NOT NULL
  GROUP BY ALL
)
SELECT c.exchange, c.asset, make_timestamp(c.m * 1000) AS minute_ts, c.close, p.close AS prev_close,
       c.close / p.close - 1 AS ret_1m
FROM closes c JOIN closes p ON c.exchange = p.exchange AND c.asset = p.asset AND p.m = c.m - 60000
WHERE p.close IS NOT NULL AND p.close <> 0
