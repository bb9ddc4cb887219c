-- Median move over assets, each the median over its markets priced in money.
, bars AS (
  SELECT exchange, asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         first(price ORDER BY event_time_ms, seq) AS a, last(price ORDER BY event_time_ms, seq) AS b
  FROM tick
  WHERE event_ts IS NOT NULL AND price > 0 AND asset IS NOT NULL
    AND (starts_with(market, 'USDT-') OR starts_with(market, 'USDC-') OR starts_with(market, 'KRW-'))
  GROUP BY ALL
), assets AS (SELECT ws, asset, median((b - a) / a) AS ret FROM bars GROUP BY ALL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, count(*) AS asset_count,
       count(*) FILTER (ret >= 0.001) AS up_assets, count(*) FILTER (ret <= -0.001) AS down_assets, median(ret) AS market_return
FROM assets GROUP BY ws
