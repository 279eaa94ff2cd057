-- Quotes more than a tenth away from their hour's median.
SELECT symbol, metal, currency, to_timestamp(timestamp) AS quoted_at, price,
    median(price) OVER peers AS median_price, count(*) OVER peers AS peer_count, price / median_price AS price_ratio
FROM raw_gold
WHERE metal IS NOT NULL AND currency IS NOT NULL AND timestamp IS NOT NULL AND price > 0
WINDOW peers AS (PARTITION BY metal, currency, floor(timestamp / 3600))
QUALIFY peer_count >= 3 AND (price_ratio > 1.1 OR price_ratio < 0.9)
