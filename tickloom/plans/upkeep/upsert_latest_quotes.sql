-- Each symbol's newest quote over all loads.
SELECT symbol, to_timestamp(timestamp) AS quoted_at, price, bid, ask, create_at_bi
FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price >= 0
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY timestamp DESC, create_at_bi DESC, price DESC, bid DESC NULLS LAST, ask DESC NULLS LAST) = 1
