-- The card of every exchange and symbol.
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY type, series ORDER BY hr DESC) AS place FROM bars
),
bases AS (
    SELECT * FROM bars WHERE hr <= anchor
    QUALIFY row_number() OVER (PARTITION BY type, series ORDER BY hr DESC) = 1
),
cards AS (
    SELECT c.type, c.series, c.anchor AS anchor_time,
        b.price AS base_price, b.hr AS base_price_timestamp,
        c.price AS current_price, c.hr AS current_price_timestamp,
        p.price AS prev_hr_price, p.hr AS prev_hr_price_timestamp,
        TRY_CAST(printf('%.15g', (c.price - b.price) / nullif(b.price, 0) * 100) AS DECIMAL(5, 2)) AS one_day_change,
        TRY_CAST(printf('%.15g', (c.price - p.price) / nullif(p.price, 0) * 100) AS DECIMAL(5, 2)) AS one_hr_change
    FROM ranked c
    JOIN ranked p ON c.type IS NOT DISTINCT FROM p.type AND c.series IS NOT DISTINCT FROM p.series
    JOIN bases b ON c.type IS NOT DISTINCT FROM b.type AND c.series IS NOT DISTINCT FROM b.series
    WHERE c.place = 1 AND p.place = 2
)
SELECT * FROM cards
