-- The preferred row of each quote.
SELECT symbol, timestamp, timezone('Asia/Bangkok', to_timestamp(timestamp))::DATE AS quote_date, price, create_at_bi,
    count(*) OVER quote AS row_count, count(DISTINCT price) OVER quote AS price_versions
FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
WINDOW quote AS (PARTITION BY symbol, timestamp)
QUALIFY row_number() OVER (quote ORDER BY price IS NULL, create_at_bi DESC, price DESC) = 1
