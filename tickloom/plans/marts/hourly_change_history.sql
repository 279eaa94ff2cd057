-- Every gold bar against the one before.
WITH bars AS (
    SELECT symbol, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS hr, max(price) AS price
    FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT symbol, hr AS rounded_timestamp, price,
        lag(price) OVER w AS prev_hr_price, lag(hr) OVER w AS prev_hr_price_timestamp
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY hr)
)
SELECT *,
    TRY_CAST(printf('%.15g', (price - prev_hr_price) / nullif(prev_hr_price, 0) * 100) AS DECIMAL(5, 2))
        AS one_hr_change,
    CASE sign(one_hr_change) WHEN 1 THEN '#188038' WHEN -1 THEN '#D93025' ELSE '#5F6368' END AS hr_font_color,
    CASE sign(one_hr_change) WHEN 1 THEN '#E6F4EA' WHEN -1 THEN '#FCE8E6' ELSE '#F1F3F4' END AS hr_bg_color
FROM steps
