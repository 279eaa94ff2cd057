-- Every hour of a symbol's life with its latest bar.
WITH bars AS (
    SELECT symbol, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS hr, max(price) AS price
    FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price > 0 GROUP BY ALL
),
hours AS (
    SELECT symbol, unnest(generate_series(min(hr), max(hr), INTERVAL 1 HOUR)) AS rounded_timestamp
    FROM bars GROUP BY symbol
)
SELECT h.symbol, rounded_timestamp, price, hr AS source_timestamp, hr <> rounded_timestamp AS is_filled
FROM hours h ASOF JOIN bars b ON h.symbol = b.symbol AND rounded_timestamp >= hr
