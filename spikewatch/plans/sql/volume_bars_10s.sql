-- Ten-second candle volume and notional sums.
SELECT exchange, asset, market,
       make_timestamp((event_time_ms - event_time_ms % 10000) * 1000) AS window_start,
       make_timestamp((event_time_ms - event_time_ms % 10000 + 10000) * 1000) AS window_end,
       sum(candle_acc_trade_volume) AS vol_10s, sum(candle_acc_trade_price) AS notional_10s
FROM candle
WHERE event_ts IS NOT NULL
GROUP BY exchange, asset, market, event_time_ms - event_time_ms % 10000
