-- One-minute candle volume and notional per asset and market.
SELECT asset, market, make_timestamp((event_time_ms - event_time_ms % 60000) * 1000) AS minute_ts,
       sum(candle_acc_trade_volume) AS baseline_vol_1m, sum(candle_acc_trade_price) AS baseline_notional_1m
FROM candle WHERE event_ts IS NOT NULL
GROUP BY asset, market, event_time_ms - event_time_ms % 60000
