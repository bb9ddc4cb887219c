-- Each ten-second volume bar (keys asset, market) against its minute's volume.
, vbars AS (
  SELECT asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         sum(candle_acc_trade_volume) AS vol_10s, sum(candle_acc_trade_price) AS notional_10s
  FROM candle WHERE event_ts IS NOT NULL
  GROUP BY ALL
), base AS (
  SELECT asset, market, event_time_ms - event_time_ms % 60000 AS ms,
         sum(candle_acc_trade_volume) AS bv, sum(candle_acc_trade_price) AS bn
  FROM candle WHERE event_ts IS NOT NULL
  GROUP BY ALL
)
SELECT v.asset, v.market, make_timestamp((v.ws - v.ws % 60000) * 1000) AS minute_ts,
       make_timestamp(v.ws * 1000) AS window_start, make_timestamp((v.ws + 10000) * 1000) AS window_end,
       v.vol_10s, v.notional_10s, coalesce(b.bv, 0.0) AS baseline_vol_1m, coalesce(b.bn, 0.0) AS baseline_notional_1m,
       coalesce(b.bv, 0.0) > 0 AND v.vol_10s >= 0.3 * coalesce(b.bv, 0.0) AS volume_confirm
FROM vbars v LEFT JOIN base b ON v.asset = b.asset AND v.market = b.market AND v.ws - v.ws % 60000 = b.ms
