-- Runs of loads with one and the same quote that last over two hours.
WITH loads AS (
    SELECT symbol, create_at_bi, timestamp, price FROM raw_gold
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, create_at_bi ORDER BY timestamp DESC, price DESC) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY create_at_bi)
        - row_number() OVER (PARTITION BY symbol, timestamp, price ORDER BY create_at_bi) AS run
    FROM loads
)
SELECT symbol, min(create_at_bi) AS first_loaded_at, max(create_at_bi) AS last_loaded_at,
    count(*) AS load_count, to_timestamp(timestamp) AS quoted_at, price
FROM runs
GROUP BY symbol, timestamp, price, run
HAVING last_loaded_at > first_loaded_at + INTERVAL 2 HOUR
