-- Candles more than 30 s behind the newest event time of any earlier record.
, seen AS (
  SELECT seq, exchange, market, asset, event_ts, event_time_ms,
         max(event_time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_ms
  FROM candle WHERE event_ts IS NOT NULL
)
SELECT seq, exchange, market, asset, event_ts, make_timestamp(max_ms * 1000) AS max_seen_ts,
       max_ms - event_time_ms AS lateness_ms
FROM seen WHERE max_ms - event_time_ms > 30000
