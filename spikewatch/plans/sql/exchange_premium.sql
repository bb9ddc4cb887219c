-- Won closes joined to dollar closes of the same asset and minute, against the minute's median rate.
, closes AS (
  SELECT exchange, asset, market, event_time_ms - event_time_ms % 60000 AS ms, last(price ORDER BY event_time_ms, seq) AS close
  FROM tick
  WHERE event_ts IS NOT NULL AND asset IS NOT NULL AND exchange IS NOT NULL
  GROUP BY ALL
), pairs AS (
  SELECT u.asset, u.ms, u.close AS upbit_close, b.close AS binance_close, u.close / b.close AS krw_per_usdt
  FROM closes u JOIN closes b ON u.asset = b.asset AND u.ms = b.ms
  WHERE u.exchange = 'upbit' AND u.market = 'KRW-' || u.asset AND u.close > 0
    AND b.exchange = 'binance' AND b.market = 'USDT-' || b.asset AND b.close > 0
), rates AS (
  SELECT ms, median(krw_per_usdt) AS implied_rate, count(*) AS pair_count FROM pairs GROUP BY ms
)
SELECT asset, make_timestamp(ms * 1000) AS minute_ts, upbit_close, binance_close, krw_per_usdt, implied_rate,
       (krw_per_usdt / implied_rate - 1) * 100 AS premium_pct, pair_count
FROM pairs JOIN rates USING (ms)
