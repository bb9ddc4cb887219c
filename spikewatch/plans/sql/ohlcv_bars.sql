-- Candles rolled up to four bar sizes straight from the records, repeated records counted once.
, once AS (
  SELECT min("offset") AS seq FROM candle_log GROUP BY value
), sizes(bar_size, ms) AS (
  VALUES ('1m', 60000), ('5m', 300000), ('15m', 900000), ('1h', 3600000)
), placed AS (
  SELECT c.*, bar_size, ms, event_time_ms - event_time_ms % ms AS ws
  FROM candle c JOIN once USING (seq) CROSS JOIN sizes
  WHERE event_ts IS NOT NULL AND type IN ('kline.1s', 'candle.1s')
)
SELECT exchange, asset, market, bar_size, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + ms) * 1000) AS window_end,
       first(opening_price ORDER BY event_time_ms, seq) FILTER (opening_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(trade_price ORDER BY event_time_ms, seq) FILTER (trade_price IS NOT NULL) AS close_price,
       sum(candle_acc_trade_volume) AS volume, sum(candle_acc_trade_price) AS notional,
       sum(candle_acc_trade_price) FILTER (candle_acc_trade_volume IS NOT NULL)
         / nullif(sum(candle_acc_trade_volume) FILTER (candle_acc_trade_price IS NOT NULL), 0) AS vwap,
       count(*) AS candle_count
FROM placed
GROUP BY exchange, asset, market, bar_size, ws, ms
