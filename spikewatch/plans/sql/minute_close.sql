-- Close per exchange, asset and minute: price of the last tick by (event time, seq).
SELECT exchange, asset, make_timestamp((event_time_ms - event_time_ms % 60000) * 1000) AS minute_ts,
       last(price ORDER BY event_time_ms, seq) AS close
FROM tick
WHERE event_ts IS NOT NULL AND asset IS NOT NULL AND exchange IS NOT NULL
GROUP BY exchange, asset, event_time_ms - event_time_ms % 60000
