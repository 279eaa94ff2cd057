-- Bitcoin over gold for each exchange and hour that has both.
WITH btc AS (
    SELECT exchange, date_trunc('hour', timezone('Asia/Bangkok', create_at_bi)) AS rounded_timestamp,
        max(usd) AS btc_price
    FROM raw_bitcoin WHERE usd > 0 GROUP BY ALL
),
gold AS (
    SELECT exchange, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS rounded_timestamp,
        max(price) AS gold_price
    FROM raw_gold WHERE price > 0 AND metal = 'XAU' AND currency = 'USD' GROUP BY ALL
)
SELECT *, btc_price / gold_price AS ounces_per_btc FROM btc JOIN gold USING (exchange, rounded_timestamp)
