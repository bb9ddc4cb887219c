-- Spike events joined into episodes, then ticks and candles looked up by time span.
, named_tick AS MATERIALIZED (
  SELECT *, coalesce(asset, '?') || '|' || coalesce(market, '?') AS series FROM tick
  WHERE event_ts IS NOT NULL AND price IS NOT NULL AND exchange = 'binance'
), named_candle AS MATERIALIZED (
  SELECT *, coalesce(asset, '?') || '|' || coalesce(market, '?') AS series FROM candle
  WHERE event_ts IS NOT NULL AND exchange = 'binance'
), bars AS (
  SELECT series, event_time_ms - event_time_ms % 10000 AS ws, first(price ORDER BY event_time_ms, seq) AS a,
         last(price ORDER BY event_time_ms, seq) AS b, min(price) AS low, max(price) AS high
  FROM named_tick GROUP BY ALL
), events AS (
  SELECT series, ws, coalesce(ws - lag(ws) OVER (PARTITION BY series ORDER BY ws) > 20000, true) AS opens
  FROM bars WHERE abs((b - a) / nullif(a, 0)) >= 0.001 OR (high - low) / nullif(low, 0) >= 0.001
), numbered AS (
  SELECT series, ws, sum(opens::INT) OVER (PARTITION BY series ORDER BY ws) AS k FROM events
), episodes AS (
  SELECT series, k, min(ws) AS s, max(ws) + 10000 AS e, count(*) AS n FROM numbered GROUP BY ALL
), prices AS (
  SELECT p.series, p.k, first(price ORDER BY event_time_ms, seq) AS a, last(price ORDER BY event_time_ms, seq) AS b,
         min(price) AS low, max(price) AS high
  FROM episodes p JOIN named_tick t ON p.series = t.series AND t.event_time_ms >= s AND t.event_time_ms < e AND price > 0
  GROUP BY ALL
), volumes AS (
  SELECT p.series, p.k, sum(candle_acc_trade_volume) AS vol, sum(candle_acc_trade_price) AS notional
  FROM episodes p JOIN named_candle c ON p.series = c.series AND c.event_time_ms >= s AND c.event_time_ms < e GROUP BY ALL
), names AS (SELECT DISTINCT series, exchange, asset, market FROM named_tick)
SELECT exchange, asset, market, make_timestamp(s * 1000) AS episode_start, make_timestamp(e * 1000) AS episode_end, n AS event_count,
       a AS first_price, b AS last_price, low AS min_price, high AS max_price, (b - a) / a AS episode_return,
       (high - low) / low AS episode_range, coalesce(vol, 0.0) AS volume, coalesce(notional, 0.0) AS notional
FROM episodes p JOIN names USING (series) LEFT JOIN prices USING (series, k) LEFT JOIN volumes USING (series, k)
