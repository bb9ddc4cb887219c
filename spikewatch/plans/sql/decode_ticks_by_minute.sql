-- Ticks with event time, asset and exchange, with their UTC minute.
SELECT seq, exchange, market, asset, price, acc_vol_24h, signed_change_rate, event_time_ms, event_time, minute_ts, event_ts,
       make_timestamp((event_time_ms - event_time_ms % 60000) * 1000) AS minute_bucket
FROM tick WHERE event_ts IS NOT NULL AND asset IS NOT NULL AND exchange IS NOT NULL
