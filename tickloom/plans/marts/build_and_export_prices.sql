-- All ticks that pass the error checks.
WITH ticks AS (
    SELECT 'btc' AS type, usd AS price, 'USD' AS currency, '/1 btc' AS unit,
        timezone('Asia/Bangkok', create_at_bi) AS timestamp
    FROM raw_bitcoin
    UNION ALL
    SELECT 'gold' AS type, price, currency, '/oz' AS unit,
        timezone('Asia/Bangkok', to_timestamp(timestamp)) AS timestamp
    FROM raw_gold
)
SELECT * FROM ticks WHERE price IS NOT NULL AND timestamp IS NOT NULL AND (type = 'btc' OR price >= 0)
