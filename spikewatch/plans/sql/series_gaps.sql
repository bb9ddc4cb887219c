-- Gaps of whole minutes without a tick inside each exchange and asset's span.
, present AS (
  SELECT DISTINCT exchange, asset, event_time_ms - event_time_ms % 60000 AS m
  FROM tick WHERE event_ts IS NOT NULL AND exchange IS NOT NULL AND asset IS NOT NULL
), following AS (
  SELECT *, lead(m) OVER (PARTITION BY exchange, asset ORDER BY m) AS n FROM present
)
SELECT exchange, asset, make_timestamp((m + 60000) * 1000) AS first_minute,
       make_timestamp((n - 60000) * 1000) AS last_minute, CAST((n - m) // 60000 - 1 AS BIGINT) AS minutes
FROM following WHERE n - m > 60000
