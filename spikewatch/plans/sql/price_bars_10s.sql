-- Ten-second price bars: first and last by (event time, seq), extremes.
SELECT exchange, asset, market,
       make_timestamp((event_time_ms - event_time_ms % 10000) * 1000) AS window_start,
       make_timestamp((event_time_ms - event_time_ms % 10000 + 10000) * 1000) AS window_end,
       first(price ORDER BY event_time_ms, seq) AS first_price,
       last(price ORDER BY event_time_ms, seq) AS last_price,
       min(price) AS min_price, max(price) AS max_price
FROM tick
WHERE event_ts IS NOT NULL AND price IS NOT NULL
GROUP BY exchange, asset, market, event_time_ms - event_time_ms % 10000
