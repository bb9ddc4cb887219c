-- Confirmed-spike pairs per asset and market by outcome.
, pbars AS (
  SELECT asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         first(price ORDER BY event_time_ms, seq) AS first_price,
         last(price ORDER BY event_time_ms, seq) AS last_price
  FROM tick WHERE event_ts IS NOT NULL
  GROUP BY ALL
), vbars AS (
  SELECT asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         sum(candle_acc_trade_volume) AS vol_10s, sum(candle_acc_trade_price) AS notional_10s
  FROM candle WHERE event_ts IS NOT NULL
  GROUP BY ALL
), base AS (
  SELECT asset, market, event_time_ms - event_time_ms % 60000 AS ms,
         sum(candle_acc_trade_volume) AS bv, sum(candle_acc_trade_price) AS bn
  FROM candle WHERE event_ts IS NOT NULL
  GROUP BY ALL
), conf AS (
  SELECT v.*, coalesce(b.bv, 0.0) AS baseline_vol_1m, coalesce(b.bn, 0.0) AS baseline_notional_1m,
         coalesce(b.bv, 0.0) > 0 AND v.vol_10s >= 0.3 * coalesce(b.bv, 0.0) AS volume_confirm
  FROM vbars v JOIN base b ON v.asset = b.asset AND v.market = b.market AND v.ws - v.ws % 60000 = b.ms
), feats AS (
  SELECT *, (last_price - first_price) / nullif(first_price, 0) AS ret FROM pbars
), pairs AS (
SELECT p.asset, p.market, make_timestamp((p.ws - p.ws % 60000) * 1000) AS minute_ts,
       make_timestamp(p.ws * 1000) AS window_start, make_timestamp((p.ws + 10000) * 1000) AS window_end,
       p.first_price, p.last_price, p.ret AS return_10s, abs(p.ret) AS abs_return_10s,
       abs(p.ret) >= 0.003 AS price_spike,
       CAST(round(CAST(CAST(p.ret * 100 AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS pct_10s_round,
       CASE WHEN p.ret >= 0 THEN 'UP' ELSE 'DOWN' END AS direction,
       make_timestamp(c.ws * 1000) AS volume_window_start, make_timestamp((c.ws + 10000) * 1000) AS volume_window_end,
       c.vol_10s, c.notional_10s, c.baseline_vol_1m, c.baseline_notional_1m, c.volume_confirm,
       (abs(p.ret) >= 0.003) AND c.volume_confirm AS is_spike
FROM feats p JOIN conf c
  ON p.asset = c.asset AND p.market = c.market AND p.ws - p.ws % 60000 = c.ws - c.ws % 60000
)
SELECT asset, market, count(*) AS pair_count, count(*) FILTER (WHERE is_spike) AS spike_true,
       count(*) FILTER (WHERE NOT is_spike) AS spike_false, count(*) FILTER (WHERE is_spike IS NULL) AS spike_null,
       count(*) FILTER (WHERE is_spike AND volume_window_start = window_start) AS same_window_true
FROM pairs GROUP BY asset, market
