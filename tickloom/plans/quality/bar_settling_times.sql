-- When each bar's highest price was first loaded, in whole hours after the bar's own.
WITH highest AS (
    SELECT symbol, floor(timestamp / 3600)::BIGINT AS hr, create_at_bi
    FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY price = max(price) OVER (PARTITION BY symbol, hr)
),
waits AS (
    SELECT greatest(epoch_us(min(create_at_bi)) // 3600000000 - hr, 0) AS hours_waited
    FROM highest GROUP BY symbol, hr
)
SELECT hours_waited, count(*) AS bar_count,
    (SELECT avg((o.hours_waited <= w.hours_waited)::INTEGER) FROM waits o) AS settled_share
FROM waits w
GROUP BY hours_waited
