-- Statistics of the 24 hours that end with each bar.
WITH bars AS (
    SELECT symbol, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS hr, max(price) AS price
    FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT b.symbol, b.hr AS rounded_timestamp, b.price, count(*)::INTEGER AS bar_count, avg(t.price) AS mean_price,
    min(t.price) AS min_price, max(t.price) AS max_price, stddev_samp(t.price) AS stddev_price
FROM bars b JOIN bars t ON b.symbol = t.symbol AND t.hr BETWEEN b.hr - INTERVAL 23 HOUR AND b.hr
GROUP BY ALL
