-- Every series' newest bar against the one before.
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
steps AS (
    SELECT type, series, hr AS rounded_timestamp, price,
        lag(price) OVER w AS prev_hr_price, lag(hr) OVER w AS prev_hr_price_timestamp
    FROM bars WINDOW w AS (PARTITION BY type, series ORDER BY hr)
)
SELECT *,
    TRY_CAST(printf('%.15g', (price - prev_hr_price) / nullif(prev_hr_price, 0) * 100) AS DECIMAL(5, 2))
        AS one_hr_change,
    CASE sign(one_hr_change) WHEN 1 THEN '#188038' WHEN -1 THEN '#D93025' ELSE '#5F6368' END AS hr_font_color,
    CASE sign(one_hr_change) WHEN 1 THEN '#E6F4EA' WHEN -1 THEN '#FCE8E6' ELSE '#F1F3F4' END AS hr_bg_color
FROM steps
QUALIFY rounded_timestamp = max(rounded_timestamp) OVER (PARTITION BY type, series)
