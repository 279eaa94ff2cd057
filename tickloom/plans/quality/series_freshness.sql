-- The newest load and quote of every series.
WITH ticks AS (
    SELECT 'btc' AS type, exchange AS series, usd AS price, create_at_bi AS quoted_at, create_at_bi
    FROM raw_bitcoin WHERE exchange IS NOT NULL
    UNION ALL
    SELECT 'gold', symbol, price, to_timestamp(timestamp), create_at_bi
    FROM raw_gold WHERE symbol IS NOT NULL
)
SELECT type, series, max(create_at_bi) AS max_loaded_at, max(quoted_at) AS max_quoted_at,
    if(max_loaded_at >= TIMESTAMPTZ '2024-03-05 09:10:00+00' - INTERVAL 2 HOUR, 'pass', 'warn') AS load_status,
    if(max_quoted_at >= TIMESTAMPTZ '2024-03-05 09:10:00+00' - INTERVAL 2 HOUR, 'pass', 'warn') AS quote_status
FROM ticks
GROUP BY type, series
