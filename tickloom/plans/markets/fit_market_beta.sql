-- Each exchange's regression on the median return.
WITH bars AS (
    SELECT exchange, date_trunc('hour', timezone('Asia/Bangkok', create_at_bi)) AS hr, max(usd) AS price
    FROM raw_bitcoin WHERE exchange IS NOT NULL AND usd > 0 GROUP BY ALL
),
moves AS (
    SELECT b.exchange, b.hr, ln(b.price / e.price) AS own
    FROM bars b JOIN bars e ON b.exchange = e.exchange AND b.hr = e.hr + INTERVAL 1 HOUR
),
hours AS (
    SELECT hr, median(own) AS market FROM moves GROUP BY hr HAVING count(*) >= 3
),
lines AS (
    SELECT exchange, count(*) AS hour_count, regr_slope(own, market) AS slope, regr_r2(own, market) AS explained,
        hour_count >= 10 AND count(DISTINCT own) > 1 AND count(DISTINCT market) > 1 AS fits
    FROM moves JOIN hours USING (hr) GROUP BY exchange
)
SELECT exchange, hour_count, if(fits, slope, NULL) AS beta, if(fits, explained, NULL) AS r_squared FROM lines
