-- Every ten-second price bar per asset and market with its 0.3% spike flag.
, bars AS (
  SELECT asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         first(price ORDER BY event_time_ms, seq) AS first_price,
         last(price ORDER BY event_time_ms, seq) AS last_price
  FROM tick WHERE event_ts IS NOT NULL
  GROUP BY ALL
), f AS (
  SELECT *, (last_price - first_price) / nullif(first_price, 0) AS ret FROM bars
)
SELECT asset, market, make_timestamp((ws - ws % 60000) * 1000) AS minute_ts,
       make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       first_price, last_price, ret AS return_10s, abs(ret) AS abs_return_10s, abs(ret) >= 0.003 AS price_spike,
       CAST(round(CAST(CAST(ret * 100 AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS pct_10s_round,
       CASE WHEN ret >= 0 THEN 'UP' ELSE 'DOWN' END AS direction
FROM f
