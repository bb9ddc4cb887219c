-- Ten-second returns of both exchanges joined at every shift.
, closes AS (
  SELECT exchange, asset, event_time_ms - event_time_ms % 10000 AS ws, last(price ORDER BY event_time_ms, seq) AS close
  FROM tick
  WHERE event_ts IS NOT NULL AND price > 0 AND ((exchange = 'binance' AND market = 'USDT-' || asset)
                                             OR (exchange = 'upbit' AND market = 'KRW-' || asset))
  GROUP BY ALL
), rets AS (
  SELECT a.exchange, a.asset, a.ws, a.close / b.close - 1 AS ret
  FROM closes a JOIN closes b ON a.exchange = b.exchange AND a.asset = b.asset AND a.ws = b.ws + 10000
), pairs AS (
  SELECT b.asset, CAST((u.ws - b.ws) // 1000 AS INT) AS lag_s, b.ret AS x, u.ret AS y
  FROM rets b JOIN rets u ON b.asset = u.asset AND u.ws BETWEEN b.ws - 60000 AND b.ws + 60000
  WHERE b.exchange = 'binance' AND u.exchange = 'upbit'
)
SELECT asset, lag_s, count(*) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY asset, lag_s
