-- The 24 hours of bars up to the newest hour of both assets.
WITH ticks AS (
    SELECT 'btc' AS type, exchange AS series, usd AS price, create_at_bi AS quoted_at, create_at_bi
    FROM raw_bitcoin WHERE exchange IS NOT NULL
    UNION ALL
    SELECT 'gold', symbol, price, to_timestamp(timestamp), create_at_bi
    FROM raw_gold WHERE symbol IS NOT NULL
),
bars AS (
    SELECT type, series, date_trunc('hour', timezone('Asia/Bangkok', quoted_at)) AS hr, max(price) AS price,
        if(type = 'btc', TIMESTAMP '2024-03-05 07:00:00', TIMESTAMP '2024-03-05 03:00:00') AS anchor
    FROM ticks WHERE quoted_at IS NOT NULL GROUP BY ALL
),
reached AS (
    SELECT min(newest) AS cutoff FROM (SELECT max(hr) AS newest FROM bars GROUP BY type) HAVING count(*) = 2
)
SELECT type, series, hr AS rounded_timestamp, price, cutoff
FROM bars JOIN reached ON hr <= cutoff AND hr > cutoff - INTERVAL 24 HOUR
