-- The correlation of the two assets' hourly returns on each exchange.
WITH bars AS (
    SELECT 'btc' AS asset, exchange, date_trunc('hour', timezone('Asia/Bangkok', create_at_bi)) AS hr, max(usd) AS price
    FROM raw_bitcoin WHERE usd > 0 GROUP BY ALL
    UNION ALL
    SELECT 'gold', exchange, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))), max(price)
    FROM raw_gold WHERE price > 0 AND metal = 'XAU' AND currency = 'USD' GROUP BY ALL
),
moves AS (
    SELECT b.asset, b.exchange, b.hr, ln(b.price / e.price) AS change
    FROM bars b JOIN bars e ON b.asset = e.asset AND b.exchange = e.exchange AND b.hr = e.hr + INTERVAL 1 HOUR
)
SELECT exchange, count(*) AS hour_count,
    if(hour_count >= 3 AND count(DISTINCT b.change) > 1 AND count(DISTINCT g.change) > 1,
        corr(b.change, g.change), NULL) AS correlation
FROM moves b JOIN moves g USING (exchange, hr)
WHERE b.asset = 'btc' AND g.asset = 'gold'
GROUP BY exchange
