-- The gaps between the hours in which a series was loaded.
WITH ticks AS (
    SELECT 'btc' AS type, exchange AS series, usd AS price, create_at_bi AS quoted_at, create_at_bi
    FROM raw_bitcoin WHERE exchange IS NOT NULL
    UNION ALL
    SELECT 'gold', symbol, price, to_timestamp(timestamp), create_at_bi
    FROM raw_gold WHERE symbol IS NOT NULL
),
covered AS (
    SELECT DISTINCT type, series, floor(epoch(create_at_bi) / 3600)::BIGINT AS hr FROM ticks
),
steps AS (
    SELECT *, lead(hr) OVER (PARTITION BY type, series ORDER BY hr) AS next_hr FROM covered
)
SELECT type, series, to_timestamp((hr + 1) * 3600) AS first_missing,
    to_timestamp((next_hr - 1) * 3600) AS last_missing, next_hr - hr - 1 AS missing_hours
FROM steps WHERE next_hr > hr + 1
