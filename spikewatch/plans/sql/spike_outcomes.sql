-- The first positive price in the minute after each horizon, found among the ticks themselves.
, timed AS MATERIALIZED (
  SELECT * FROM tick WHERE event_ts IS NOT NULL
), feats AS (
  SELECT exchange, asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         first(price ORDER BY event_time_ms, seq) AS first_price, last(price ORDER BY event_time_ms, seq) AS last_price,
         (max(price) - min(price)) / nullif(min(price), 0) AS rng
  FROM timed
  WHERE price IS NOT NULL AND exchange = 'binance'
  GROUP BY ALL
), asked AS (
  SELECT *, (last_price - first_price) / nullif(first_price, 0) AS ret
  FROM feats CROSS JOIN (VALUES (60), (300), (600)) h(horizon_s)
), met AS (
  SELECT a.exchange, a.market, a.asset, a.ws, a.horizon_s, a.last_price, a.ret, a.rng,
         first(t.price ORDER BY t.event_time_ms, t.seq) FILTER (t.price IS NOT NULL) AS later_price
  FROM asked a LEFT JOIN timed t
    ON t.exchange = 'binance' AND t.price > 0 AND t.asset IS NOT DISTINCT FROM a.asset
    AND t.market IS NOT DISTINCT FROM a.market AND t.event_time_ms >= a.ws + 10000 + a.horizon_s * 1000
    AND t.event_time_ms < a.ws + 70000 + a.horizon_s * 1000
  WHERE abs(a.ret) >= 0.001 OR a.rng >= 0.001
  GROUP BY ALL
), judged AS (
  SELECT *, CASE WHEN ret >= 0 THEN 'UP' ELSE 'DOWN' END AS direction, later_price / nullif(last_price, 0) - 1 AS later_return
  FROM met
)
SELECT exchange, market, asset, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       horizon_s, direction, last_price, abs(ret) AS abs_return_10s, rng AS range_10s, later_price, later_return,
       CASE WHEN later_return IS NULL THEN NULL WHEN later_return = 0 THEN 'flat'
            WHEN (later_return > 0) = (direction = 'UP') THEN 'continued' ELSE 'reversed' END AS outcome
FROM judged
