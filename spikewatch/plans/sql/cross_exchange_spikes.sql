-- Binance and upbit spike events on the same asset and window, paired.
, bars AS (
  SELECT exchange, asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         first(price ORDER BY event_time_ms, seq) AS first_price,
         last(price ORDER BY event_time_ms, seq) AS last_price,
         min(price) AS min_price, max(price) AS max_price
  FROM tick
  WHERE event_ts IS NOT NULL AND price IS NOT NULL
  GROUP BY ALL
), vols AS (
  SELECT exchange, asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         sum(candle_acc_trade_volume) AS vol, sum(candle_acc_trade_price) AS notional
  FROM candle
  WHERE event_ts IS NOT NULL
  GROUP BY ALL
), feats AS (
  SELECT *, (last_price - first_price) / nullif(first_price, 0) AS ret,
         (max_price - min_price) / nullif(min_price, 0) AS rng
  FROM bars
), events AS (
SELECT 'spike_ticker_10s' AS event_type, f.exchange, f.market, f.asset,
       make_timestamp(f.ws * 1000) AS window_start, make_timestamp((f.ws + 10000) * 1000) AS window_end,
       first_price, last_price, min_price, max_price,
       CAST(round(CAST(CAST(ret * 100 AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS pct_10s_round,
       CASE WHEN ret >= 0 THEN 'UP' ELSE 'DOWN' END AS direction,
       abs(ret) AS abs_return_10s, rng AS range_10s,
       coalesce(v.vol, 0.0) AS vol_10s, coalesce(v.notional, 0.0) AS notional_10s
FROM feats f LEFT JOIN vols v
  ON f.exchange = v.exchange AND f.asset = v.asset AND f.market = v.market AND f.ws = v.ws
WHERE abs(ret) >= 0.001 OR rng >= 0.001
)
SELECT b.asset, b.window_start, b.market AS binance_market, u.market AS upbit_market,
       b.pct_10s_round AS binance_pct, u.pct_10s_round AS upbit_pct, b.direction = u.direction AS same_direction
FROM events b JOIN events u ON b.asset = u.asset AND b.window_start = u.window_start
WHERE b.exchange = 'binance' AND u.exchange = 'upbit'
