-- Spike events of all records against those of the records that are at most 30 s late.
, ticks AS (
  SELECT *, coalesce(max(event_time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - event_time_ms > 30000, false) AS late
  FROM tick WHERE event_ts IS NOT NULL
), candles AS (
  SELECT *, coalesce(max(event_time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - event_time_ms > 30000, false) AS late
  FROM candle WHERE event_ts IS NOT NULL
), versions AS (SELECT unnest(['full', 'on_time']) AS version)
, bars AS (
  SELECT version, exchange, asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         first(price ORDER BY event_time_ms, seq) AS first_price, last(price ORDER BY event_time_ms, seq) AS last_price,
         min(price) AS min_price, max(price) AS max_price
  FROM ticks, versions
  WHERE price IS NOT NULL AND exchange = 'binance' AND (version = 'full' OR NOT late)
  GROUP BY ALL
), vols AS (
  SELECT version, exchange, asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         sum(candle_acc_trade_volume) AS vol, sum(candle_acc_trade_price) AS notional
  FROM candles, versions WHERE version = 'full' OR NOT late GROUP BY ALL
), feats AS (
  SELECT b.*, (last_price - first_price) / nullif(first_price, 0) AS ret, (max_price - min_price) / nullif(min_price, 0) AS rng,
         coalesce(vol, 0.0) AS vol, coalesce(notional, 0.0) AS notional
  FROM bars b LEFT JOIN vols v ON b.version = v.version AND b.exchange = v.exchange AND b.asset = v.asset
                              AND b.market = v.market AND b.ws = v.ws
), events AS (
  SELECT *, CAST(round(CAST(CAST(ret * 100 AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS pct
  FROM feats WHERE abs(ret) >= 0.001 OR rng >= 0.001
), paired AS (
  SELECT coalesce(f.exchange, o.exchange) AS exchange, coalesce(f.market, o.market) AS market,
         coalesce(f.asset, o.asset) AS asset, coalesce(f.ws, o.ws) AS ws, f, o
  FROM (SELECT * FROM events WHERE version = 'full') f FULL JOIN (SELECT * FROM events WHERE version = 'on_time') o
    ON f.exchange = o.exchange AND f.market IS NOT DISTINCT FROM o.market AND f.asset IS NOT DISTINCT FROM o.asset AND f.ws = o.ws
)
SELECT CASE WHEN o.ws IS NULL THEN 'added' WHEN f.ws IS NULL THEN 'removed' ELSE 'changed' END AS change,
       exchange, market, asset, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       f.first_price AS first_price, f.last_price AS last_price, f.min_price AS min_price, f.max_price AS max_price,
       f.pct AS pct_10s_round, CASE WHEN f.ws IS NOT NULL THEN CASE WHEN f.ret >= 0 THEN 'UP' ELSE 'DOWN' END END AS direction,
       abs(f.ret) AS abs_return_10s, f.rng AS range_10s, f.vol AS vol_10s, f.notional AS notional_10s,
       o.pct AS old_pct_10s_round, o.vol AS old_vol_10s
FROM paired
WHERE o.ws IS NULL OR f.ws IS NULL OR f.first_price <> o.first_price OR f.last_price <> o.last_price
   OR f.min_price <> o.min_price OR f.max_price <> o.max_price
   OR abs(f.vol - o.vol) > 1e-9 * greatest(abs(f.vol), abs(o.vol))
   OR abs(f.notional - o.notional) > 1e-9 * greatest(abs(f.notional), abs(o.notional))
