-- Daily low, high and last gram price of each karat.
WITH grams AS (
    UNPIVOT (FROM raw_gold WHERE metal = 'XAU' AND symbol IS NOT NULL AND timestamp IS NOT NULL)
    ON COLUMNS('price_gram_.*') INTO NAME field VALUE gram
)
SELECT symbol, timezone('Asia/Bangkok', to_timestamp(timestamp))::DATE AS price_date,
    regexp_extract(field, '[0-9]+')::INTEGER AS karat, min(gram) AS low_price, max(gram) AS high_price,
    last(gram ORDER BY timestamp, create_at_bi, gram) AS last_price
FROM grams WHERE gram > 0
GROUP BY ALL
