-- Minute returns of every two markets of an exchange, joined by minute.
, closes AS (
  SELECT exchange, market, event_time_ms - event_time_ms % 60000 AS ms, last(price ORDER BY event_time_ms, seq) AS close
  FROM tick WHERE event_ts IS NOT NULL AND price > 0 AND exchange IS NOT NULL AND market IS NOT NULL GROUP BY ALL
), rets AS (
  SELECT a.exchange, a.market, a.ms, a.close / b.close - 1 AS ret
  FROM closes a JOIN closes b ON a.exchange = b.exchange AND a.market = b.market AND a.ms = b.ms + 60000
)
SELECT a.exchange, a.market AS market_a, b.market AS market_b, count(*) AS minute_count,
       CASE WHEN count(*) > 1 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM rets a JOIN rets b ON a.exchange = b.exchange AND a.ms = b.ms AND a.market < b.market
GROUP BY ALL
