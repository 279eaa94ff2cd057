-- Gold ticks priced below zero.
SELECT symbol, price, currency, timezone('Asia/Bangkok', to_timestamp(timestamp)) AS timestamp, create_at_bi
FROM raw_gold WHERE price < 0
