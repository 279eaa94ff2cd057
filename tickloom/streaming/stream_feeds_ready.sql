-- The hours in which both feeds delivered.
SELECT exchange, timezone('UTC', date_trunc('hour', timezone('UTC', emitted_at))) AS period_start,
    min(emitted_at) FILTER (feed = 'bitcoin') AS bitcoin_at, min(emitted_at) FILTER (feed = 'gold') AS gold_at,
    greatest(bitcoin_at, gold_at) AS ready_at
FROM feed_events WHERE exchange IS NOT NULL
GROUP BY exchange, period_start
HAVING bitcoin_at IS NOT NULL AND gold_at IS NOT NULL
