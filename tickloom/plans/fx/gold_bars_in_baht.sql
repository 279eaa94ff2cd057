-- Each bar at the rates last published before its hour ends.
WITH entries AS (
    SELECT base, timestamp, create_at_bi, unnest(rates, recursive := true) FROM fx_snapshots
),
rates AS (
    SELECT * FROM entries
    WHERE base IS NOT NULL AND timestamp IS NOT NULL AND currency IS NOT NULL AND rate > 0
),
published AS (
    SELECT currency, to_timestamp(timestamp) AS published_at, last(rate ORDER BY create_at_bi, rate) AS rate
    FROM rates WHERE base = 'USD' GROUP BY ALL
),
bars AS (
    SELECT symbol, currency, to_timestamp((floor(timestamp / 3600) + 1) * 3600) AS hour_end, max(price) AS price
    FROM raw_gold
    WHERE symbol IS NOT NULL AND currency IS NOT NULL AND timestamp IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT symbol, b.currency, timezone('Asia/Bangkok', hour_end) - INTERVAL 1 HOUR AS rounded_timestamp, price,
    own.rate AS currency_rate, baht.rate AS baht_rate, price / own.rate * baht.rate AS price_baht
FROM bars b
ASOF LEFT JOIN published own ON b.currency = own.currency AND hour_end > own.published_at
ASOF LEFT JOIN (FROM published WHERE currency = 'THB') baht ON hour_end > baht.published_at
