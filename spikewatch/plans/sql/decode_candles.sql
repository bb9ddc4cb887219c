SELECT seq, exchange, type, market, asset, opening_price, high_price, low_price, trade_price,
       candle_acc_trade_volume, candle_acc_trade_price, "timestamp", event_ts
FROM candle
