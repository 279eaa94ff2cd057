-- Runs of at least three bars in one direction.
WITH bars AS (
    SELECT exchange, date_trunc('hour', timezone('Asia/Bangkok', create_at_bi)) AS hr, max(usd) AS price
    FROM raw_bitcoin WHERE exchange IS NOT NULL AND usd > 0 GROUP BY ALL
),
steps AS (
    SELECT *, lag(price) OVER (PARTITION BY exchange ORDER BY hr) AS previous FROM bars
),
trends AS (
    SELECT *, printf('%.15g', (price - previous) / previous * 100)::DOUBLE AS change,
        CASE WHEN change >= 0.005 THEN 'up' WHEN change <= -0.005 THEN 'down' ELSE 'flat' END AS direction
    FROM steps WHERE previous IS NOT NULL
),
streaks AS (
    SELECT *, row_number() OVER (PARTITION BY exchange ORDER BY hr)
        - row_number() OVER (PARTITION BY exchange, direction ORDER BY hr) AS streak
    FROM trends
)
SELECT exchange, min(hr) AS first_hour, max(hr) AS last_hour, direction, count(*) AS bar_count,
    first(previous ORDER BY hr) AS from_price, last(price ORDER BY hr) AS to_price
FROM streaks
GROUP BY exchange, direction, streak
HAVING bar_count >= 3
