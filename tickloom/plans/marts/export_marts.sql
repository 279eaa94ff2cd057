-- The verdict on each entry of the export list, and the size of its mart.
WITH all_bars AS (
    SELECT 'btc' AS asset, 'USD' AS currency, date_trunc('hour', timezone('Asia/Bangkok', create_at_bi)) AS hr,
        max(usd) AS price, TIMESTAMP '2024-03-05 07:00:00' AS anchor
    FROM raw_bitcoin GROUP BY hr
    UNION ALL
    SELECT 'gold', currency, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS hr,
        max(price), TIMESTAMP '2024-03-05 03:00:00'
    FROM raw_gold GROUP BY currency, hr
),
bars AS (
    SELECT * FROM all_bars WHERE hr IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY asset, currency ORDER BY hr DESC) AS place FROM bars
),
bases AS (
    SELECT * FROM bars WHERE hr <= anchor
    QUALIFY row_number() OVER (PARTITION BY asset, currency ORDER BY hr DESC) = 1
),
cards AS (
    SELECT c.asset, c.currency,
        b.price AS base_price, b.hr AS base_price_timestamp,
        c.price AS current_price, c.hr AS current_price_timestamp,
        p.price AS prev_hr_price, p.hr AS prev_hr_price_timestamp,
        TRY_CAST(printf('%.15g', (c.price - b.price) / nullif(b.price, 0) * 100) AS DECIMAL(5, 2)) AS one_day_change,
        TRY_CAST(printf('%.15g', (c.price - p.price) / nullif(p.price, 0) * 100) AS DECIMAL(5, 2)) AS one_hr_change
    FROM ranked c
    JOIN ranked p ON c.asset IS NOT DISTINCT FROM p.asset AND c.currency IS NOT DISTINCT FROM p.currency
    JOIN bases b ON c.asset IS NOT DISTINCT FROM b.asset AND c.currency IS NOT DISTINCT FROM b.currency
    WHERE c.place = 1 AND p.place = 2
),
marts(name, row_count) AS (
    VALUES ('btc_and_gold_price', (SELECT count(*) FROM raw_bitcoin) + (SELECT count(*) FROM raw_gold)),
        ('btc_price_hr', (SELECT count(*) FROM all_bars WHERE asset = 'btc')),
        ('gold_price_hr', (SELECT count(*) FROM all_bars WHERE asset = 'gold')),
        ('btc_price_day_and_hr_change', (SELECT count(*) FROM cards WHERE asset = 'btc')),
        ('gold_price_day_and_hr_change', (SELECT count(*) FROM cards WHERE asset = 'gold'))
),
classified AS (
    SELECT table_name, sheet_name, row_count,
        CASE WHEN coalesce(table_name, '') = '' OR coalesce(sheet_name, '') = '' THEN 'incomplete'
            WHEN name IS NULL THEN 'unknown_table'
            WHEN count(name) OVER (PARTITION BY sheet_name) > 1 THEN 'conflict'
            ELSE 'exported' END AS status
    FROM (SELECT DISTINCT * FROM export_list) LEFT JOIN marts ON name = table_name
)
SELECT table_name, sheet_name, status, if(status = 'exported', row_count, NULL) AS row_count FROM classified
