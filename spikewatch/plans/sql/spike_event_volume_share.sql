-- Binance spike events with their window's share of the same series' minute volume.
, bars AS (
  SELECT exchange, asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         first(price ORDER BY event_time_ms, seq) AS first_price,
         last(price ORDER BY event_time_ms, seq) AS last_price,
         min(price) AS min_price, max(price) AS max_price
  FROM tick
  WHERE event_ts IS NOT NULL AND price IS NOT NULL AND exchange = 'binance'
  GROUP BY ALL
), vols AS (
  SELECT exchange, asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         sum(candle_acc_trade_volume) AS vol
  FROM candle
  WHERE event_ts IS NOT NULL AND exchange = 'binance'
  GROUP BY ALL
), minutes AS (
  SELECT exchange, asset, market, event_time_ms - event_time_ms % 60000 AS ms,
         sum(candle_acc_trade_volume) AS minute_vol
  FROM candle
  WHERE event_ts IS NOT NULL AND exchange = 'binance'
  GROUP BY ALL
), feats AS (
  SELECT *, (last_price - first_price) / nullif(first_price, 0) AS ret,
         (max_price - min_price) / nullif(min_price, 0) AS rng
  FROM bars
)
SELECT f.exchange, f.market, f.asset,
       make_timestamp(f.ws * 1000) AS window_start, make_timestamp((f.ws + 10000) * 1000) AS window_end,
       CAST(round(CAST(CAST(ret * 100 AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS pct_10s_round,
       CASE WHEN ret >= 0 THEN 'UP' ELSE 'DOWN' END AS direction,
       coalesce(v.vol, 0.0) AS vol_10s, coalesce(m.minute_vol, 0.0) AS minute_vol,
       coalesce(v.vol, 0.0) / nullif(coalesce(m.minute_vol, 0.0), 0) AS vol_share
FROM feats f
LEFT JOIN vols v ON f.exchange = v.exchange AND f.asset = v.asset AND f.market = v.market AND f.ws = v.ws
LEFT JOIN minutes m ON f.exchange = m.exchange AND f.asset = m.asset AND f.market = m.market
                   AND f.ws - f.ws % 60000 = m.ms
WHERE abs(ret) >= 0.001 OR rng >= 0.001
