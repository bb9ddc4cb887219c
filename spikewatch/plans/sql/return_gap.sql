-- Upbit minus binance one-minute return, in percentage points.
, closes AS (
  SELECT exchange, asset, event_time_ms - event_time_ms % 60000 AS m,
         last(price ORDER BY event_time_ms, seq) AS close
  FROM tick
  WHERE event_ts IS NOT NULL AND asset IS NOT NULL AND exchange IN ('upbit', 'binance')
  GROUP BY ALL
), rets AS (
  SELECT c.exchange, c.asset, c.m, c.close, c.close / p.close - 1 AS ret
  FROM closes c JOIN closes p ON c.exchange = p.exchange AND c.asset = p.asset AND p.m = c.m - 60000
  WHERE p.close IS NOT NULL AND p.close <> 0
)
SELECT u.asset, make_timestamp(u.m * 1000) AS minute_ts, u.ret AS upbit_ret_1m, b.ret AS binance_ret_1m,
       (u.ret - b.ret) * 100 AS ret_gap_pp, u.close AS upbit_close, b.close AS binance_close
FROM rets u JOIN rets b ON u.asset = b.asset AND u.m = b.m
WHERE u.exchange = 'upbit' AND b.exchange = 'binance'
