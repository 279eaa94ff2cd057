-- Ticks without a price, and ticks without a time.
WITH ticks AS (
    SELECT 'btc' AS type, usd AS price, 'USD' AS currency,
        timezone('Asia/Bangkok', create_at_bi) AS timestamp, create_at_bi
    FROM raw_bitcoin
    UNION ALL
    SELECT 'gold', price, currency, timezone('Asia/Bangkok', to_timestamp(timestamp)), create_at_bi FROM raw_gold
)
SELECT type, 'price' AS column_name, * EXCLUDE (type) FROM ticks WHERE price IS NULL
UNION ALL
SELECT type, 'timestamp', * EXCLUDE (type) FROM ticks WHERE timestamp IS NULL
