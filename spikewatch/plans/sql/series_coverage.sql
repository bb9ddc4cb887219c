-- Tick and candle counts, event-time span and tick minutes per exchange and market.
, rows_ AS (
  SELECT exchange, market, event_time_ms, true AS is_tick FROM tick WHERE event_ts IS NOT NULL
  UNION ALL
  SELECT exchange, market, event_time_ms, false FROM candle WHERE event_ts IS NOT NULL
)
SELECT exchange, market, count(*) FILTER (WHERE is_tick) AS tick_count,
       count(*) FILTER (WHERE NOT is_tick) AS candle_count,
       make_timestamp(min(event_time_ms) * 1000) AS first_event_ts,
       make_timestamp(max(event_time_ms) * 1000) AS last_event_ts,
       count(DISTINCT event_time_ms - event_time_ms % 60000) FILTER (WHERE is_tick) AS tick_minutes
FROM rows_ GROUP BY exchange, market
