-- Ticks with both an event time and a price.
SELECT seq, exchange, market, asset, price, acc_vol_24h, signed_change_rate, event_time_ms, event_time, minute_ts, event_ts
FROM tick WHERE event_ts IS NOT NULL AND price IS NOT NULL
