-- The bars of all quotes, whenever they arrived.
SELECT symbol, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS rounded_timestamp,
    max(price) AS price, count(*) AS tick_count
FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
