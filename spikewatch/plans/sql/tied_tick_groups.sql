-- Series-milliseconds holding two or more ticks.
SELECT exchange, asset, market, event_time_ms, count(*) AS tick_count, count(DISTINCT price) AS distinct_prices,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM tick WHERE event_ts IS NOT NULL AND price IS NOT NULL
GROUP BY exchange, asset, market, event_time_ms
HAVING count(*) >= 2
