-- Daily means weighted by how long each price stood.
WITH polls AS (
    SELECT exchange, create_at_bi AS polled_at, max(usd) AS price
    FROM raw_bitcoin WHERE exchange IS NOT NULL AND usd > 0 GROUP BY ALL
),
spans AS (
    SELECT exchange, price, timezone('Asia/Bangkok', polled_at) AS since,
        lead(timezone('Asia/Bangkok', polled_at)) OVER (PARTITION BY exchange ORDER BY polled_at) AS till
    FROM polls
),
days AS (
    SELECT *, unnest(generate_series(since::DATE::TIMESTAMP, till, INTERVAL 1 DAY)) AS midnight FROM spans
),
pieces AS (
    SELECT *, epoch_us(least(till, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(since, midnight)) AS length FROM days
)
SELECT exchange, midnight::DATE AS price_date, sum(length) / 1e6 AS covered_seconds,
    sum(price * length) / sum(length) AS mean_price
FROM pieces WHERE length > 0
GROUP BY ALL
