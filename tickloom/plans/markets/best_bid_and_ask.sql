-- The best of the exchanges' last quotes in each hour.
WITH last_quotes AS (
    SELECT metal, currency, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS rounded_timestamp,
        exchange, bid, ask
    FROM raw_gold
    WHERE metal IS NOT NULL AND currency IS NOT NULL AND exchange IS NOT NULL AND timestamp IS NOT NULL
        AND bid > 0 AND ask >= bid
    QUALIFY row_number() OVER (
        PARTITION BY metal, currency, rounded_timestamp, exchange
        ORDER BY timestamp DESC, create_at_bi DESC, bid DESC, ask) = 1
)
SELECT metal, currency, rounded_timestamp, count(*) AS exchange_count,
    max(bid) AS best_bid, first(exchange ORDER BY bid DESC, exchange) AS bid_exchange,
    min(ask) AS best_ask, first(exchange ORDER BY ask, exchange) AS ask_exchange
FROM last_quotes
GROUP BY ALL
