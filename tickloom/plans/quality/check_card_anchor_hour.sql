-- Cards whose base bar is not in the anchor's hour of the day.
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
cards AS (
    SELECT type, series, max(hr) AS current_hr, max(hr, 2)[2] AS previous_hr, max(hr) FILTER (hr <= anchor) AS base_hr
    FROM bars GROUP BY type, series
    HAVING count(*) > 1 AND base_hr IS NOT NULL
)
SELECT type, series, base_hr AS base_price_timestamp,
    hour(if(type = 'btc', timezone('UTC', timezone('Asia/Bangkok', base_hr)), base_hr))::INTEGER AS found_hour,
    if(type = 'btc', 0, 3) AS expected_hour, 'warn' AS severity
FROM cards WHERE found_hour <> expected_hour
