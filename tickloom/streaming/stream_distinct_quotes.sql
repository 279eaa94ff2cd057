-- Each quote once.
SELECT DISTINCT symbol, timestamp, price
FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL
