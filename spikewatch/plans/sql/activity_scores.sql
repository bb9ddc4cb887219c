-- Each bar against the bars and volumes of its series in the hour before, by self-joins.
, bars AS (
  SELECT exchange, asset, market, event_time_ms - event_time_ms % 10000 AS ws,
         first(price ORDER BY event_time_ms, seq) AS a, last(price ORDER BY event_time_ms, seq) AS b
  FROM tick WHERE event_ts IS NOT NULL AND price > 0 GROUP BY ALL
), moves AS (
  SELECT exchange, asset, market, ws, (b - a) / a AS ret, coalesce(exchange, '?') || '|' || coalesce(asset, '?') || '|' || coalesce(market, '?') AS series
  FROM bars
), vols AS (
  SELECT coalesce(exchange, '?') || '|' || coalesce(asset, '?') || '|' || coalesce(market, '?') AS series,
         event_time_ms - event_time_ms % 10000 AS ws, sum(candle_acc_trade_volume) AS vol
  FROM candle WHERE event_ts IS NOT NULL GROUP BY ALL
), past_moves AS (
  SELECT m.series, m.ws, count(*) AS n, sqrt(avg(p.ret * p.ret)) AS usual
  FROM moves m JOIN moves p ON m.series = p.series AND p.ws BETWEEN m.ws - 3600000 AND m.ws - 10000 GROUP BY ALL
), past_vols AS (
  SELECT m.series, m.ws, avg(p.vol) AS usual
  FROM moves m JOIN vols p ON m.series = p.series AND p.ws BETWEEN m.ws - 3600000 AND m.ws - 10000 GROUP BY ALL
)
SELECT exchange, asset, market, make_timestamp(m.ws * 1000) AS window_start, make_timestamp((m.ws + 10000) * 1000) AS window_end,
       ret AS return_10s, coalesce(pm.n, 0) AS past_bars, pm.usual AS usual_move, abs(ret) / nullif(pm.usual, 0) AS move_score,
       v.vol AS vol_10s, pv.usual AS usual_vol, v.vol / nullif(pv.usual, 0) AS vol_score
FROM moves m LEFT JOIN past_moves pm ON m.series = pm.series AND m.ws = pm.ws
             LEFT JOIN vols v ON m.series = v.series AND m.ws = v.ws
             LEFT JOIN past_vols pv ON m.series = pv.series AND m.ws = pv.ws
